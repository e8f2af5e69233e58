"""Phrases and their scores against a brute-force version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aqmart.llm import collocations


def brute_force(rows, longest, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            own = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(own)
            for i in range(len(own)):
                for m in range(1, min(longest, len(own) - i) + 1):
                    counts.setdefault(lang, Counter())[tuple(own[i : i + m])] += 1
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in held.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and b >= a and inside(q) for q, b in held.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    common = ["New York City", "as well as", "the", "of", "É", "e\x1cf", "a a a a a a a", "x.y", "日本", "in spite of the"]
    rare = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    join = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "])
    made = lambda: "".join((rng.choice(common) if rng.random() < 0.7 else rare()) + join() for _ in range(rng.randrange(60)))
    return [(rng.choice(["en", "de", None]), made()) for _ in range(200)] + [("en", None), ("fr", ""), ("en", "the of " * 3000)]


@pytest.mark.parametrize("seed, gathered, bits", [(1, 1_000_000, 1 << 28), (2, 50, 64)])
def test_phrases_equal_brute_force(spark, monkeypatch, seed, gathered, bits):
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    monkeypatch.setattr(collocations, "MOST_BITS", bits)
    monkeypatch.setattr(collocations, "LEAST_BITS", min(bits, 1 << 16))
    rows = texts(seed)
    docs = spark.createDataFrame(rows, "lang string, text string").select("*", F.lit(1).alias("n"), F.lit("own").alias("word")).repartition(4)
    found = collocations.find_collocations(docs, longest=5, least=8, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 8, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**13 + 7, 10**15 + 3, 10**14 + 1, 10**13 + 9
    table = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert table.select(collocations.cut_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_windows_end_at_the_first_rare_triple():
    """Every pair of these six words is frequent, but hardly a triple is."""
    words = random.Random(3).choices("abcdef", k=2000)
    found = collocations.Texts(pa.RecordBatch.from_pydict({"lang": ["en"], "content": [" ".join(words).encode()]}))

    def table(size, least):
        keys, n = np.unique(found.phrase_keys(np.arange(len(words) - size + 1), size), return_counts=True)
        held = np.zeros(1 << 14, np.uint64)
        for at in (keys[n >= least] & np.uint64(64 * len(held) - 1)).tolist():
            held[at >> 6] |= np.uint64(1 << (at & 63))
        return held

    starts = list(found.starts([table(1, 30), table(2, 30), table(3, 30)], 5))
    assert [len(at) for at in starts] == [1999, 0, 0, 0]
