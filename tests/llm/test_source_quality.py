"""Shares of hosts and paths against plain Python, and verdicts on unseen texts. All rows are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aqmart.llm import source_quality


def plain_worth(groups):
    """``groups``: for each group above, the (labels, clean labels) of the groups in it."""
    between = scale = inner = total = 0.0
    for inside in groups:
        n, clean = (sum(x) for x in zip(*inside))
        mean = (clean + 1) / (n + 2)
        between += sum(k * (c / k - clean / n) ** 2 for k, c in inside) - (len(inside) - 1) * mean * (1 - mean)
        scale += n - sum(k * k for k, _ in inside) / n
        inner += n * mean * (1 - mean)
        total += n
    return min(max(inner / total / max(between / max(scale, 1e-9), 1e-9) - 1, 1.0), 1e6)


def test_sparse_paths_lean_on_their_host(spark):
    rng = random.Random(3)
    rows = []
    # Hosts differ much, the paths of one host hardly; one path has a single label.
    for host, share in (("good", 0.95), ("mixed", 0.5), ("bad", 0.1), (None, 0.7)):
        rows += [(host, f"p{k}", rng.random() < share + k / 100) for k in range(5) for _ in range(40 * k + 20)]
    rows.append(("good", "new", False))
    hosts, paths = source_quality.group_log_odds(spark.createDataFrame(rows, "host string, path string, clean boolean"))
    hosts = {r.host: r.host_odds for r in hosts.collect()}
    paths = {(r.host, r.path): r.path_odds for r in paths.collect()}

    counts = defaultdict(lambda: [0, 0])
    for host, path, clean in rows:
        for key in (host, (host, path)):
            counts[key][0] += 1
            counts[key][1] += clean
    names = [k for k in counts if not isinstance(k, tuple)]
    inside = {h: [tuple(counts[k]) for k in counts if isinstance(k, tuple) and k[0] == h] for h in names}
    mean = (sum(r[2] for r in rows) + 1) / (len(rows) + 2)
    odds = lambda share: math.log(share / (1 - share)) - math.log(mean / (1 - mean))
    host_worth, path_worth = plain_worth([[tuple(counts[h]) for h in names]]), plain_worth(inside.values())
    for host in names:
        n, clean = counts[host]
        share = (clean + host_worth * mean) / (n + host_worth)
        assert hosts[host] == pytest.approx(odds(share))
        for (h, path), (k, c) in ((x, counts[x]) for x in counts if isinstance(x, tuple)):
            if h == host:
                assert paths[h, path] == pytest.approx(odds((c + path_worth * share) / (k + path_worth)))
    # One bad label does not make a new path of a good host look worse than a mixed host.
    assert path_worth > host_worth and paths["good", "new"] > hosts["mixed"]


def test_unseen_documents_are_judged(spark):
    rng = random.Random(8)
    common, rude = [f"word{i}" for i in range(300)], ["nasty", "vile", "horrid"]
    rows, labels = [], []
    for i in range(900):
        own = rng.choices(common, k=rng.randrange(20, 80))
        kind = i % 3
        if kind == 1:
            own = [w for w in own[:10] for _ in range(6)]  # stutters
        if kind == 2:
            own[5:5] = rng.sample(rude, 2)
        rows.append((i, " ".join(own), "a" if i % 2 else "b", "en", kind))
        if i < 600:
            labels.append((i, int(kind != 1), int(kind == 2)))
    rows += [(1000, None, "a", "en", 0), (1001, "", None, None, 0), (None, " ".join(common[:50]), "a", "en", 0), (None, " ".join(common[:50]), "a", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kind int").withColumn("host", F.lit("own"))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    judged = source_quality.classify_quality(docs, known).collect()
    assert len(judged) == len(rows)
    unseen = [r for r in judged if r.doc_id is None or r.doc_id >= 600]
    right = [r.kept == (r.doc_id is None or r.doc_id >= 1000 or r.doc_id % 3 == 0) for r in unseen]
    assert sum(right) >= 0.97 * len(right)

    # Nothing to learn from: everything stays. Nothing to judge: nothing comes back.
    assert all(r.kept for r in source_quality.classify_quality(docs, known.limit(0)).collect())
    assert source_quality.classify_quality(docs.limit(0), known).count() == 0
