"""Document quality by line labelling.

Each text is a sequence of lines. A linear-chain conditional random field gives every
line one of two labels, content or boilerplate (tables, shouting, symbol noise, loops of
one word), from measures of the line and from the label of its neighbour; the Viterbi
algorithm finds the best labelling of the whole text. Documents whose content lines hold
too small a share of the characters are rejected, as are very short and very
repetitive ones.

The field is trained on a bounded sample of documents with a known quality. Only whole
documents are labelled, so a simpler classifier first decides which lines of the poor
documents are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.batches import map_slices, record, slices, texts

SPACES = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 3000
TRAINING_LINES = 32  # training sequences are cut after so many lines

FEATURES = ("constant", "symbols", "capitals", "exclamations", "digits", "loops", "repeated", "short", "long words")


def flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


IS_SPACE, IS_SYMBOL = flags(SPACES), flags(SYMBOLS)
IS_CAPITAL, IS_DIGIT = flags(bytes(range(65, 91))), flags(b"0123456789")


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that sums of them behave as random numbers."""
    x = hashes.view(np.uint64) if hashes.dtype == np.int64 else hashes
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(words: np.ndarray, width: int = REPEAT_WORDS) -> int:
    """Number of words inside runs of ``width`` words that occur more than once."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(words) + 1, np.int64)
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    starts = np.flatnonzero(found)
    np.add.at(twice, starts, 1)
    np.add.at(twice, starts + width, -1)
    return int((np.cumsum(twice) > 0).sum())


@dataclass
class Lines:
    """Counts of each text in a slice, and the measures of its lines."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    first_line: np.ndarray  # of each text, and the number of lines at the end
    features: np.ndarray
    size: np.ndarray  # bytes of each line that are not white space


def measure(batch: list[str]) -> Lines:
    """Measure all texts of a slice at once."""
    encoded = [text.encode() for text in batch]
    joined = b"\n".join(encoded)
    data = np.frombuffer(joined + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    lines = len(ends)
    text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    first_line = np.searchsorted(ends, text_starts)

    def per_line(positions: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(ends, positions), minlength=lines).astype(float)

    space = IS_SPACE[data]
    word_starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    hashes = mixed(np.fromiter(map(hash, joined.split()), np.int64, len(word_starts)))
    line_of_word = np.searchsorted(ends, word_starts)
    words = np.bincount(line_of_word, minlength=lines).astype(float)
    filled = np.concatenate(([0], np.cumsum(~space)))
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = (filled[ends] - filled[starts]).astype(float)
    loops = np.flatnonzero((hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1]))
    symbols = np.flatnonzero(IS_SYMBOL[data])
    symbols_by_line = per_line(symbols)

    text_of_word = np.searchsorted(word_starts, text_starts)
    symbols_before = np.searchsorted(symbols, text_starts)
    dup_lines, repeats, again = [], [], np.zeros(lines)
    for i, text in enumerate(batch):
        repeats.append(repeated_words(hashes[text_of_word[i] : text_of_word[i + 1]]))
        own = text.split("\n")
        seen: set[str] = set()
        count = 0
        if len(own) > 1:
            for k, line in enumerate(own):
                if line in seen:
                    if words[first_line[i] + k]:
                        count += 1
                        again[first_line[i] + k] = 1
                else:
                    seen.add(line)
        dup_lines.append(count)

    per_word, per_byte = 1 / np.maximum(words, 1), 1 / np.maximum(size, 1)
    features = np.column_stack(
        [
            np.ones(lines),
            np.minimum(symbols_by_line * per_word, 1),
            per_line(np.flatnonzero(IS_CAPITAL[data])) * per_byte,
            np.minimum(per_line(np.flatnonzero(data == 33)) * per_word, 1),
            per_line(np.flatnonzero(IS_DIGIT[data])) * per_byte,
            np.bincount(line_of_word[loops], minlength=lines) * per_word,
            again,
            1 / (1 + words),
            np.minimum(size * per_word / 40, 1),
        ]
    )
    return Lines(
        n_words=np.diff(text_of_word),
        word_chars=np.array([len(t) - sum(map(t.count, SPACES.decode())) for t in batch], np.int64),
        n_symbols=np.diff(symbols_before),
        n_dup_lines=np.array(dup_lines, np.int64),
        n_repeat_words=np.array(repeats, np.int64),
        first_line=first_line,
        features=features,
        size=size,
    )


# --- the field -------------------------------------------------------------------------


@dataclass(frozen=True)
class LineField:
    """Weights of a two-label chain; label 1 is content. ``unary`` scores content against
    boilerplate for a line, ``switch[a, b]`` scores label b after label a."""

    unary: np.ndarray
    switch: np.ndarray

    def viterbi(self, scores: list[float]) -> list[int]:
        """The best labelling of one text, given each line's score for content. Ties go to
        content."""
        (stay0, to1), (to0, stay1) = self.switch.tolist()
        zero, one, back = 0.0, scores[0], []
        for score in scores[1:]:
            from1_0, from1_1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
            back.append((from1_0, from1_1))
            zero, one = (
                one + to0 if from1_0 else zero + stay0,
                (one + stay1 if from1_1 else zero + to1) + score,
            )
        label = int(one >= zero)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return labels[::-1]

    def content_shares(self, lines: Lines) -> list[float]:
        """Share of each text's characters that stand in content lines; 1 for no text."""
        scores = (lines.features @ self.unary).tolist()
        shares = []
        for a, b in zip(lines.first_line[:-1].tolist(), lines.first_line[1:].tolist(), strict=True):
            size = lines.size[a:b]
            total = size.sum()
            shares.append(float(size @ np.array(self.viterbi(scores[a:b])) / total) if total else 1.0)
        return shares


ALL_CONTENT = LineField(np.eye(len(FEATURES))[0], np.zeros((2, 2)))


def fit_lines(features: np.ndarray, labels: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Logistic regression with both labels weighted equally."""
    weights = np.zeros(features.shape[1])
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (balance * (labels - chance)) - 1e-4 * weights
        curve = (features * (balance * chance * (1 - chance))[:, None]).T @ features + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_field(sequences: list[np.ndarray], labels: list[np.ndarray], start: np.ndarray, rounds: int = 150) -> LineField:
    """Maximise the likelihood of the labelled chains by gradient steps on sums from the
    forward and backward passes, all chains in step."""
    longest, count = max(map(len, sequences)), len(sequences)
    x = np.zeros((longest, count, len(start)))
    y = np.full((longest, count), -1)
    for i, (own, marks) in enumerate(zip(sequences, labels, strict=True)):
        x[: len(own), i], y[: len(own), i] = own, marks
    there = y >= 0
    unary, switch = start.copy(), np.zeros((2, 2))
    known = np.array([[((y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    speed_u, speed_s = np.full_like(unary, 1e-8), np.full_like(switch, 1e-8)
    for _ in range(rounds):
        score = np.stack([np.zeros((longest, count)), x @ unary], axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[t - 1][:, :, None] + switch, axis=1) + score[t]
            forward[t] = np.where(there[t][:, None], step, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(switch + (score[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(there[t + 1][:, None], step, 0)
        whole = np.logaddexp.reduce(forward[-1], axis=1)
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - whole)
        pair = np.exp(
            forward[:-1, :, :, None] + switch + (score[1:] + backward[1:])[:, :, None, :] - whole[:, None, None]
        )
        slope_u = np.einsum("tnf,tn->f", x, np.where(there, (y == 1) - chance, 0)) / count - 1e-3 * unary
        slope_s = (known - (pair * there[1:, :, None, None]).sum(axis=(0, 1))) / count - 1e-3 * switch
        speed_u += slope_u**2
        speed_s += slope_s**2
        unary = unary + 0.5 * slope_u / np.sqrt(speed_u)
        switch = switch + 0.5 * slope_s / np.sqrt(speed_s)
    return LineField(unary, switch)


def train_line_field(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on at most ``most`` documents of each quality, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; null rows are skipped).
    Without documents of both kinds every line counts as content.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for q in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows = sample.select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                lines = measure(texts(part, 1))
                cut = zip(lines.first_line[:-1], lines.first_line[1:], strict=True)
                values = [lines.features[a:b].astype("<f4").tobytes() for a, b in cut]
                yield record(quality=part.column(0).cast(pa.int32()), features=pa.array(values, pa.binary()))

    found = rows.mapInArrow(run, "quality int, features binary").toArrow()
    width = len(FEATURES)
    chains, good = [], []
    for quality, features in zip(found["quality"].to_pylist(), found["features"].to_pylist(), strict=True):
        own = np.frombuffer(features, "<f4").reshape(-1, width).astype(float)
        for at in range(0, len(own), TRAINING_LINES):
            chains.append(own[at : at + TRAINING_LINES])
            good.append(quality)
    if len(set(good)) < 2:
        return ALL_CONTENT
    every, of = np.concatenate(chains), np.repeat(good, [len(c) for c in chains])
    weights = fit_lines(every, of)
    # lines of poor documents that look like those of good ones are content
    marks = [np.ones(len(c), int) if q else (c @ weights > 0).astype(int) for c, q in zip(chains, good, strict=True)]
    return fit_field(chains, marks, weights)


# --- the rules -------------------------------------------------------------------------


def verdicts(lines: Lines, field_: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: whether it fails the base rules, its content share, whether it stays."""
    failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEATED_PERCENT * lines.n_words)
    shares = np.array(field_.content_shares(lines))
    return failed, shares, ~failed & (shares >= MIN_CONTENT_SHARE)


def judge_documents(documents: DataFrame, field_: LineField) -> DataFrame:
    """One row per document with its counts, content share and verdict.

    Null and empty texts have no words, so they fail the base rules. Repeated rows are
    judged alike; columns other than ``doc_id`` and ``text`` are left out.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = measure(texts(batch, 1))
        failed, shares, kept = verdicts(lines, field_)
        return record(
            doc_id=batch.column(0),
            n_words=lines.n_words,
            word_chars=lines.word_chars,
            n_symbols=lines.n_symbols,
            n_dup_lines=lines.n_dup_lines,
            n_repeat_words=lines.n_repeat_words,
            base_failed=failed,
            kept=kept,
            content_share=shares,
        )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    )
    return map_slices(rows, "text", lambda: work, schema)


def keep_good_documents(documents: DataFrame, field_: LineField) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that the rules keep."""
    at = documents.columns.index("text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(verdicts(measure(texts(batch, at)), field_)[2]))

    return map_slices(documents, "text", lambda: work, documents.schema)
