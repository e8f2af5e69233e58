"""Distributed helpers against brute force on small made-up data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aqmart.functions.quantiles import lower_median
from aqmart.functions.ranking import ranked


def test_lower_median_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 5, 64, 999])
        spread = rng.choice([3, 10**6, 10**12])
        rows += [(f"g{g}", rng.randint(-spread, spread)) for _ in range(n)]
    rows += [("hot", 5)] * 300 + [("hot", -(2**40))] * 299  # one heavy group with ties
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for gg, v in rows if gg == g)
        expected[g] = values[(len(values) + 1) // 2 - 1]
    assert got == expected


def test_ranked_is_consecutive_and_ordered(spark):
    rows = [(f"id{i:03d}", i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    out = sorted(ranked(df, [F.asc("v"), F.desc("k")]).collect(), key=lambda r: r.rank_no)
    assert [r.rank_no for r in out] == list(range(1, 201))
    assert [(r.v, r.k) for r in out] == sorted(((v, k) for k, v in rows), key=lambda t: (t[0], [-ord(c) for c in t[1]]))
    top = ranked(df, [F.asc("v"), F.desc("k")], n=3).orderBy("rank_no").collect()
    assert [r.k for r in top] == [r.k for r in out[:3]]


def test_interval_seconds_of_odd_texts(spark):
    from aqmart.functions.time import interval_seconds

    texts = {"01:00:00": 3600, "00:00:30": 30, "00:00:00": None, "1 hour": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", interval_seconds(F.col("t")))
    assert dict(map(tuple, rows.collect())) == texts


def test_large_shuffles_get_more_partitions(spark):
    """A task's share of a shuffle stays small, however few partitions the session names."""
    small = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        assert spark.range(200_000).groupBy("id").count().rdd.getNumPartitions() > 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
