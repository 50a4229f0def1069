"""Toxicity of texts by a support vector machine with a subsequence string kernel.

The kernel compares two words by the sequences of three and of five letters they share in
order, where up to ``GAPS`` other characters may stand in between at a discount for each. So ``id.iot`` or
``idxiot`` still resembles ``idiot``, and inflected forms resemble their stem. Nyström's
method maps words to their kernel values with a set of landmark words, in which a linear
machine is trained.

Labels are known for whole texts only: a toxic text has at least one toxic word, a clean
text has none. Training therefore alternates between picking the most toxic word of each
toxic text and fitting the machine to those words against the words of clean texts.

The trained machine is a weighted sum of kernel values, hence also one weight per
letter sequence. Scoring uses that table, which gives the same values without visiting landmarks.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.batches import map_slices, record, texts

TRAINING_TEXTS = 1000  # at most so many toxic and twice as many clean texts
LANDMARKS = 320
TOXIC_COST, CLEAN_COST = 20.0, 10.0  # of a word on the wrong side of the margin
BIAS = -1.0  # a word unlike any landmark is clean
EXAMPLES = 6000  # at most so many words of clean texts are trained against
DECAY = 0.6
WORD_CHARS = 24  # longer words are scored in overlapping windows of this length
CODES = 64  # 0 is any character that is no letter; 1 and 2 are the start and end of a word
CACHED_WORDS = 150_000
SPACED = re.compile(r"(?<!\S)[^\W\d_](?:\s+[^\W\d_]){2,}(?!\w)")

# For subsequences of 3 and of 5 letters: the places of their letters after the first, and
# their weight. Up to 2 other characters may stand in between.
GAPS = 2
PATTERNS = [
    ((0, *rest), weight * DECAY ** (rest[-1] - letters + 1))
    for letters, weight in ((3, 1.0), (5, 2.0))
    for rest in combinations(range(1, letters + GAPS), letters - 1)
]
REACH = 4 + GAPS
SHORT = CODES**3  # numbers of triples come first, then hashed numbers of longer ones
NUMBERS = SHORT + (1 << 20)


def letter_codes(words: list[str]) -> np.ndarray:
    """Codes by place and word; words are lower-case and at most ``WORD_CHARS`` long. A
    word ends after its last letter, so punctuation that follows it makes no difference."""
    width = max(map(len, words), default=0)
    points = np.array(words, f"<U{max(width, 1)}").view(np.uint32).reshape(len(words), -1)
    latin = (points >= 97) & (points <= 122)
    # letters beyond a to z share the remaining codes; signs and digits have none
    other = (points >= 0xAA) & (points != 0xD7) & (points != 0xF7)
    letters = np.where(latin, points - 94, np.where(other, 29 + points % (CODES - 29), 0))
    codes = np.zeros((2 + points.shape[1] + REACH, len(words)), np.int64)
    codes[0] = 1
    codes[1 : points.shape[1] + 1] = letters.T
    last = np.where(letters > 0, np.arange(1, points.shape[1] + 1), 0).max(axis=1)
    codes[last + 1, np.arange(len(words))] = np.where(last > 0, 2, 0)
    return codes


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, float]]:
    """For each place and pattern: the subsequence's number for every word (0: none)."""
    codes = letter_codes(words)
    for i in range(len(codes) - REACH):
        for places, weight in PATTERNS:
            if i + places[-1] >= len(codes) - REACH:
                continue
            letters = [codes[i + k] for k in places]
            number, there = letters[0], letters[0] > 0
            for letter in letters[1:]:
                number, there = number * CODES + letter, there & (letter > 0)
            if len(places) > 3:
                number = SHORT + ((number * 0x9E3779B1 >> 11) & ((1 << 20) - 1))
            yield number * there, weight


def kernel_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of the kernel's feature map: word, subsequence, value. Rows are divided
    by the length they have if no subsequence repeats."""
    rows, numbers, values = [], [], []
    for number, weight in subsequences(words):
        there = np.flatnonzero(number)
        rows.append(there)
        numbers.append(number[there])
        values.append(np.full(len(there), weight))
    row, number, value = map(np.concatenate, (rows, numbers, values))
    norm = np.sqrt(np.maximum(np.bincount(row, value**2, len(words)), 1e-9))
    return row, number, value / norm[row]


@dataclass(frozen=True)
class ToxicWords:
    """Weight of each subsequence, and the slope and shift that turn
    the largest value among a text's words into a chance."""

    weights: np.ndarray
    slope: float
    shift: float

    def values(self, words: list[str]) -> np.ndarray:
        """The machine's value for each word; long words count by their worst window."""
        cut, of = [], []
        for i, word in enumerate(words):
            for at in range(0, max(len(word) - WORD_CHARS // 2, 1), WORD_CHARS // 2):
                cut.append(word[at : at + WORD_CHARS])
                of.append(i)
        best = np.full(len(words), -np.inf)
        order = sorted(range(len(cut)), key=lambda i: len(cut[i]))
        for at in range(0, len(order), 8192):
            part = order[at : at + 8192]
            total, square = np.zeros(len(part)), np.zeros(len(part))
            for number, weight in subsequences([cut[i] for i in part]):
                total += self.weights[number] * weight
                square += (number > 0) * weight**2
            np.maximum.at(best, np.array([of[i] for i in part]), total / np.sqrt(np.maximum(square, 1e-9)) + BIAS)
        return best

    def chance(self, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * value + self.shift, -50, 50)))


NOTHING_TOXIC = ToxicWords(np.zeros(NUMBERS, np.float32), 5.0, 0.0)


def nystroem(words: list[str], texts_with: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int], tuple]:
    """Features whose products approximate the kernel between ``words``, the landmarks'
    own features, and the landmarks.

    Each landmark is the word that those before it explain worst (pivoted Cholesky
    factor). Half of them come from the toxic words, which are the first and have the
    number of toxic texts with them in ``texts_with``; frequent ones are preferred.
    """
    first = len(texts_with)
    sparse = row, number, value = kernel_features(words)
    order = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[order], np.arange(len(words) + 1))
    features = np.zeros((len(words), LANDMARKS))
    left, chosen = np.bincount(row, value**2, len(words)), []
    dense = np.zeros(NUMBERS)
    for k in range(LANDMARKS):
        among = left[:first] * texts_with if k < LANDMARKS // 2 and left[:first].max() > 0.05 else left
        best = int(among.argmax())
        if left[best] < 0.01:
            break
        own = order[ends[best] : ends[best + 1]]
        np.add.at(dense, number[own], value[own])
        column = np.bincount(row, dense[number] * value, len(words))
        dense[number[own]] = 0
        column -= features[:, :k] @ features[best, :k]
        if column[best] <= 1e-6:
            left[best] = 0
            continue
        features[:, k] = column / np.sqrt(column[best])
        left = np.maximum(left - features[:, k] ** 2, 0)
        left[best] = 0
        chosen.append(best)
    used = np.flatnonzero(np.abs(features).sum(axis=0))
    features = features[:, used]
    return features, features[chosen], chosen, sparse


def fit_machine(words: list[str], texts_with: np.ndarray, rounds: int = 30) -> ToxicWords:
    """A linear machine with squared hinge loss on the Nyström features of ``words``, of
    which the toxic ones come first; see ``nystroem``."""
    features, corner, chosen, (row, number, value) = nystroem(words, texts_with)
    toxic = np.arange(len(words)) < len(texts_with)
    target = np.where(toxic, 1.0, -1.0) - BIAS
    cost = np.where(toxic, TOXIC_COST, CLEAN_COST)

    def missed(reached: np.ndarray) -> np.ndarray:
        return np.where(toxic, np.maximum(target - reached, 0), np.maximum(reached - target, 0))

    weights = np.zeros(features.shape[1])
    loss = float(cost @ missed(features @ weights) ** 2)
    for _ in range(rounds):  # Newton steps, shortened until they gain
        inside = missed(features @ weights) > 0
        own = features[inside] * cost[inside][:, None]
        step = np.linalg.solve(np.eye(len(weights)) + own.T @ features[inside], own.T @ target[inside]) - weights
        for _ in range(12):
            new = weights + step
            now = float(new @ new + cost @ missed(features @ new) ** 2)
            if now < loss:
                break
            step = step / 2
        if now >= loss * (1 - 1e-5):
            break
        weights, loss = new, now
    share = np.zeros(len(words))
    share[chosen] = np.linalg.solve(corner.T, weights)
    table = np.bincount(number, share[row] * value, NUMBERS).astype(np.float32)
    return ToxicWords(table, 1.0, 0.0)


def calibrate(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the largest values of labelled texts."""
    x, theta = np.column_stack([best, np.ones(len(best))]), np.array([2.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -50, 50)))
        slope = x.T @ (toxic - chance) - 1e-2 * theta
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta = theta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(theta[0]), 1e-3), float(theta[1])


def without_copies(bags: list[list[str]], ordinary: Counter) -> list[list[str]]:
    """The texts that share at most half of their unusual words with an earlier one."""
    kept, having = [], {}
    for bag in bags:
        unusual = [word for word in bag if word[:WORD_CHARS] not in ordinary]
        common = Counter(i for word in unusual for i in having.get(word, ()))
        if not common or max(common.values()) <= max(len(unusual) / 2, 2):
            for word in unusual:
                having.setdefault(word, []).append(len(kept))
            kept.append(bag)
    return kept


def fit_words(bags: list[list[str]], toxic: np.ndarray, rounds: int = 4) -> ToxicWords:
    """Train on texts given as lists of their distinct words."""
    if not toxic.any() or toxic.all():
        return NOTHING_TOXIC
    in_clean = Counter(word[:WORD_CHARS] for bag, bad in zip(bags, toxic, strict=True) if not bad for word in bag)
    originals = without_copies([bag for bag, bad in zip(bags, toxic, strict=True) if bad], in_clean)
    in_toxic = Counter(word[:WORD_CHARS] for bag in originals for word in bag)
    share = len(originals) / (~toxic).sum()

    def odds(word: str) -> float:
        return (in_toxic[word[:WORD_CHARS]] - 0.5) / (in_clean[word[:WORD_CHARS]] + 0.5) / share

    # begin with words that many toxic texts share and clean ones lack (a word of both kinds
    # of text misses this many clean ones once in a million times)
    enough = max(3.0, 14 * share)
    shared = [word for word, count in in_toxic.items() if count >= enough and odds(word) >= 10]
    picked = shared or [max(bag, key=odds) for bag in originals if bag]
    harmless = {word for word in in_clean if in_toxic[word] < enough or odds(word) < 10}
    clean = sorted(harmless, key=lambda w: (-in_clean[w], w))
    step = max(1, 4 * len(clean) // EXAMPLES)
    against = list(dict.fromkeys(clean[: EXAMPLES // 4] + clean[::step]))[: EXAMPLES // 2]
    positions = np.cumsum([0, *map(len, bags)])
    every = sorted({word for bag in bags for word in bag})
    place = {word: i for i, word in enumerate(every)}
    flat = np.array([place[word] for bag in bags for word in bag], np.int64)
    filled = np.flatnonzero(np.diff(positions) > 0)
    is_clean = np.array([word[:WORD_CHARS] in harmless for word in every])
    known = set(shared)
    unexplained = [i for i in np.flatnonzero(toxic) if known.isdisjoint(bags[i])]
    model = NOTHING_TOXIC
    for _ in range(rounds):
        words = sorted({word[:WORD_CHARS] for word in picked} - harmless)
        if not words:
            return NOTHING_TOXIC
        model = fit_machine(words + against, np.array([max(in_toxic[word], 1) for word in words], float))
        values = model.values(every)
        # words of clean texts that look toxic join the examples against
        hard = np.flatnonzero(is_clean & (values > -0.5))
        hard = hard[np.argsort(-values[hard], kind="stable")]
        against = list(dict.fromkeys([*(every[i][:WORD_CHARS] for i in hard[: EXAMPLES // 4]), *against]))[:EXAMPLES]
        picked = list(shared)
        for i in unexplained:
            own = flat[positions[i] : positions[i + 1]]
            own = own[~is_clean[own]]
            if len(own) and values[best := own[values[own].argmax()]] > 0:
                picked.append(every[best])
    values = model.values(every)
    best = np.full(len(bags), -3.0)
    best[filled] = np.maximum.reduceat(values[flat], positions[:-1][filled])
    slope, shift = calibrate(best, toxic.astype(float))
    return ToxicWords(model.weights, slope, shift)


def distinct_words(text: str) -> set[str]:
    """The words of a text, and each run of single letters (``i d i o t``) as one word."""
    lower = text.lower()
    return {*lower.split(), *("".join(run.split()) for run in SPACED.findall(lower))}


def train_toxic_words(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicWords:
    """Train on at most ``most`` toxic and ``2 * most`` clean texts, picked by a hash of
    their ids. ``labels`` has ``doc_id`` and ``toxic`` (null rows are skipped). Without
    both kinds nothing counts as toxic."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = [known.where(f"toxic = {t}").orderBy(*order).limit(n) for t, n in ((1, most), (0, 2 * most))]
    sample = documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [" ".join(sorted(distinct_words(text))) for text in texts(batch, 1)]
        return record(toxic=batch.column(0).cast(pa.int32()), words=pa.array(words, pa.string()))

    found = map_slices(sample.select("toxic", "text"), "text", lambda: work, "toxic int, words string").toArrow()
    bags = [words.split() for words in found["words"].to_pylist()]
    return fit_words(bags, np.array(found["toxic"].to_pylist(), bool))


@lru_cache(maxsize=1)
def known_values(run: str) -> dict[str, float]:
    """Values of words met so far in this worker process."""
    return {}


def text_scores(batch: list[str], model: ToxicWords, known: dict[str, float]) -> np.ndarray:
    """Chance that each text is toxic, by its most toxic word; no words are as harmless as
    the most harmless ones."""
    bags = [distinct_words(text) for text in batch]
    new = list({word for bag in bags for word in bag if word not in known})
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = list({word for bag in bags for word in bag})
    known.update(zip(new, model.values(new).tolist(), strict=True))
    return model.chance(np.array([max(map(known.__getitem__, bag), default=-3.0) for bag in bags]))


def scorer(documents: DataFrame, model: ToxicWords) -> Callable[[list[str]], np.ndarray]:
    """A function that tasks use to score texts; it carries the model as a broadcast."""
    shared, run = documents.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    return lambda batch: text_scores(batch, shared.value, known_values(run))


def score_documents(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row. Null texts score as empty ones;
    columns other than ``doc_id`` and ``text`` are left out."""
    score = scorer(documents, model)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return record(doc_id=batch.column(0), score=score(texts(batch, 1)))

    return map_slices(rows, "text", lambda: work, "doc_id long, score double")


def drop_toxic_documents(documents: DataFrame, model: ToxicWords, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that score below ``limit``."""
    score, at = scorer(documents, model), documents.columns.index("text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(score(texts(batch, at)) < limit))

    return map_slices(documents, "text", lambda: work, documents.schema)
