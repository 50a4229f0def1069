"""Repeated passages, collocations and source vocabularies, each compared with a plain-Python
statement of the rules on small texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.llm import collocations, divergence, frequent, repeats
from loglens.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n long, score double"
rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(60)] + ["Ünlü", "İx", "日本", "don't", "a\u0085b"]
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(n))


PASSAGE = prose(30)
ROWS = [(i, prose(rng.randint(0, 60)) + rng.choice(["", PASSAGE]) + prose(20), rng.choice(["en", "de", None]),
         rng.choice(["a", "b", "c", None])) for i in range(120)]
ROWS += [(200, None, "en", "only null"), (201, "", "none", "x"), (202, " \n", None, None), (203, PASSAGE, "en", "a")]
ROWS += [(204, PASSAGE, "en", "a")] * 2 + [(205, prose(30_000), "de", "long"), (None, PASSAGE, "en", "no id")]
ROWS += [(206, "one two", "none", "y"), (-5, PASSAGE[:80], "en", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, None, 1.0) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_repeated_passages(docs):
    first = {}
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in ROWS]
    for (doc_id, *_), own in zip(ROWS, words, strict=True):
        for k in range(len(own) - 12):
            if doc_id is not None:
                key = tuple(own[k : k + 13])
                first[key] = min(first.get(key, doc_id), doc_id)
    wanted = []
    for (doc_id, *_), own in zip(ROWS, words, strict=True):
        gone = set()
        for k in range(len(own) - 12):
            if doc_id is not None and first[tuple(own[k : k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        wanted.append((doc_id, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    got = [tuple(r) for r in repeats.without_repeats(docs).collect()]
    assert Counter(got) == Counter(wanted)
    assert sum(r[2] for r in got) > 1000
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_collocations(spark, docs):
    least, total, counts = 8, Counter(), Counter()
    for _, text, lang, _ in ROWS:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            own = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(own)
            for n in range(1, 6):
                counts.update((lang or "und", tuple(own[i : i + n])) for i in range(len(own) - n + 1))
    frequent_ones = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    covered = {
        (lang, phrase[i : i + n])
        for (lang, phrase), a in frequent_ones.items() for n in range(2, len(phrase)) for i in range(len(phrase) - n + 1)
        if counts[lang, phrase[i : i + n]] <= a
    }
    wanted = set()
    for (lang, phrase), a in frequent_ones.items():
        if (lang, phrase) not in covered:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            wanted.add((lang, " ".join(phrase), a, *cuts[k], total[lang], score))
    found = collocations.collocations(docs, new_run_dir(spark, "test-collocations"), least=least)
    assert {tuple(r) for r in found.collect()} == wanted and len(wanted) > 20
    best = collocations.best_collocations(found, 3).collect()
    for lang in {r.lang for r in best}:
        ordered = sorted((r for r in wanted if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:3]
        assert [r.phrase for r in sorted((r for r in best if r.lang == lang), key=lambda r: r.rank)] == [r[1] for r in ordered]
    assert collocations.collocations(docs.limit(0), new_run_dir(spark, "test-collocations")).count() == 0


def test_source_divergence(spark, docs, monkeypatch):
    # several shards, tiles and rounds, even of this small vocabulary
    monkeypatch.setattr(divergence, "SHARD_TERMS", 16)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", 500)
    documents, counts, most = defaultdict(Counter), defaultdict(Counter), 5
    for _, text, lang, source in ROWS:
        own = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
        documents[lang or ""].update(set(own))
        counts[lang or "", source or ""].update(own)
    whole = defaultdict(Counter)
    for (lang, _), own in counts.items():
        whole[lang].update(own)
    kept = {lang: [t for t, n in c.items() if n >= 3] for lang, c in documents.items()}

    def shares(own, terms):
        total = sum(own[t] for t in terms) + len(terms)
        return [1 + 10**9 * (own[t] + 1) // total for t in terms]

    wanted = set()
    for (lang, source), own in counts.items():
        p, q = shares(own, kept[lang]), shares(whole[lang], kept[lang])
        others = {s: shares(c, kept[lang]) for (name, s), c in counts.items() if name == lang and s != source}
        pairs = sorted((-sum((a - b) ** 2 // b for a, b in zip(p, o, strict=True)), s.encode()) for s, o in others.items())
        terms = sorted((-((a - b) ** 2 // b), t.encode()) for a, b, t in zip(p, q, kept[lang], strict=True) if own[t] and a > b)
        for part, rows in (("pair", pairs), ("term", terms[:most])):
            wanted |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(rows, 1)}
    found = divergence.source_divergence(docs, new_run_dir(spark, "test-divergence"), most=most)
    assert {tuple(r) for r in found.collect()} == wanted
    assert divergence.source_divergence(docs.limit(0), new_run_dir(spark, "test-divergence")).count() == 0


def test_rare_terms_take_little_room_in_counts(spark):
    names = ["".join(chr(97 + k // 26**i % 26) for i in range(3)) for k in range(3000)]
    rows = [("en", f"s{k % 50}", " ".join(names[k // 3 * 20 : k // 3 * 20 + 20]).encode()) for k in range(450)]
    rows = spark.createDataFrame(rows, "lang string, source string, text binary")
    shards = divergence.build_shards(divergence.frequent_terms(rows, 3))
    counts = divergence.count_terms(rows, shards).collect()
    assert len(counts) == 50 and sum(r.n for r in counts) == 450 * 20
    # each source has 180 of 3,000 terms, which would take 24,000 bytes as plain numbers
    assert max(len(r.counts) for r in counts) < 2000


def test_shares_stay_exact_for_large_counts():
    counts, terms = [0, 3 * 10**13, 7 * 10**14], 5
    total = sum(counts)
    assert divergence.shares(np.array(counts), total, terms).tolist() == [1 + 10**9 * (n + 1) // (total + terms) for n in counts]


def test_perfect_hash_is_minimal():
    for size in (1, 2, 500):
        terms = [f"term {k}".encode() for k in range(size)]
        assert sorted(divergence.perfect_hash(terms)[1].tolist()) == list(range(size))


def test_summary_keeps_every_frequent_item():
    items = np.array([k for k in range(40) for _ in range(10 * (k % 4) + 1)] + list(range(100, 900)))
    rng.shuffle(order := items.tolist())
    summary = frequent.Summary(len(order) // 20 + 1)
    for part in np.array_split(np.array(order), 30):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    kept = summary.reaching(20)
    assert set(range(2, 40, 4)) | set(range(3, 40, 4)) <= set(kept.tolist()) and len(kept) <= len(order) // 20 + 1
