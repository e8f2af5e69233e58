"""Quality classification that shares evidence between documents of one source.

Three pieces of evidence are combined, as log odds that a document is clean:

* its own words and text statistics, weighted by two naive Bayes classifiers, clean
  against poor and clean against toxic, each keeping only features that differ
  significantly between its two classes; the less favourable one counts;
* the share of clean labels under its path (a section of a host), shrunk toward
* the share on its host, itself shrunk toward the share over all labels.

How strongly a sparse host or path is shrunk is estimated from the data, by comparing
how much shares differ between groups with what chance alone would give.

A null or empty text has no evidence of its own and is judged by its host and path. A
null host or path is a group like any other; groups without labels take the share of
the level above. Without labels of both kinds every document is kept. Rows are judged
one by one.
"""

from __future__ import annotations

import math
import zlib
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.llm.rule_forest import RATES, calibrated_threshold, text_statistics
from aqmart.llm.words import as_bytes, groups

BINS = 1 << 18
#: Hosts and paths are joined in this many slices, so that a source that holds a
#: large share of all documents is no single join key.
SLICES = 64
TEMPER = 8.0
_SPACES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def document_features(column: pa.Array) -> list[np.ndarray]:
    """Distinct hashed features of each text: lower-case words, their first four bytes
    (for inflected and disguised forms), and coarse text statistics: among them how many
    words were used before, and how many just before."""
    stats = text_statistics(column)
    rates = [stats[c] for c in RATES] + [stats["n_repeat_words"] / np.maximum(stats["n_words"], 1)]
    owns = [text.translate(_SPACES).split() for text in column.to_pylist()]
    some = np.array([max(len(own), 1) for own in owns])
    rates.append(np.array([len(own) - len(set(own)) for own in owns]) / some)
    rates.append(np.array([sum(map(eq, own, own[1:])) for own in owns]) / some)
    steps = np.column_stack([np.minimum(np.floor(4 * np.log1p(4 * x)), 99) for x in rates]).astype(int)
    out = []
    for own, row in zip(owns, steps):
        words = set(own)
        words.update([b"^" + w[:4] for w in words])
        words.update(b"%d:%d" % pair for pair in enumerate(row))
        out.append(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BINS)
    return out


def feature_weights(docs: DataFrame, labels: DataFrame, sample_labels: int, significance: float) -> np.ndarray:
    """Log odds of each feature for clean against poor and against toxic, 0 where it says
    nothing; learned from about ``sample_labels`` labels."""
    share = sample_labels / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))

    def count(batches):
        for batch in groups(batches, "content"):
            kind = batch.column("kind").to_numpy()
            found = document_features(batch.column("content"))
            # The last bin counts documents.
            bins = np.concatenate([*found, np.full(len(found), BINS)])
            kinds = np.concatenate([np.repeat(kind, [len(x) for x in found]), kind])
            keys, n = np.unique(bins * 3 + kinds, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    counted = as_bytes(labelled, "kind").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(3 * (BINS + 1))
    n[counted["key"].to_numpy()] = counted["n"].to_numpy()
    clean, *unwanted = n.reshape(-1, 3).T
    weights = np.zeros((BINS, 2))
    for k, bad in enumerate(unwanted):
        if clean[-1] and bad[-1]:
            both = clean + bad
            rate = both[:-1] / both[-1]
            chance = rate * (1 - rate) * (1 / bad[-1] + 1 / clean[-1])
            z = (bad[:-1] / bad[-1] - clean[:-1] / clean[-1]) / np.sqrt(np.maximum(chance, 1e-12))
            odds = np.log((clean[:-1] + 0.5) / (clean[-1] + 1)) - np.log((bad[:-1] + 0.5) / (bad[-1] + 1))
            weights[:, k] = np.where((np.abs(z) >= significance) & (both[:-1] >= 5), odds, 0.0)
    return weights


def _worth(groups_: DataFrame, above: list[str]) -> float:
    """How many labels of its own the level above is worth to a group.

    Groups are compared with the share of the group ``above`` them, so that differences
    between hosts do not count as differences between their paths.
    """
    inner = lambda clean, n: (clean + 1) * (n - clean + 1) / ((n + 2) * (n + 2))
    row = (
        groups_.groupBy(*above)
        .agg(
            F.sum("n").alias("n"),
            F.sum("clean").alias("clean"),
            F.sum(F.col("n") * F.col("n")).alias("squares"),
            F.sum(F.col("clean") * F.col("clean") / F.col("n")).alias("spread"),
            F.count("*").alias("k"),
        )
        .withColumn("inner", inner(F.col("clean"), F.col("n")))
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * F.col("inner")).alias("inner"),
            # Spread between the groups beyond what their sizes explain (method of moments).
            F.sum(F.expr("spread - clean * clean / n - (k - 1) * inner")).alias("between"),
            F.sum(F.expr("n - squares / n")).alias("scale"),
        )
        .first()
    )
    if not row["n"]:
        return 1.0
    variance = row["between"] / max(row["scale"], 1e-9)
    return min(max(row["inner"] / row["n"] / max(variance, 1e-9) - 1, 1.0), 1e6)


def group_log_odds(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log odds of clean labels relative to all labels: per host, and per host and path."""
    paths = labelled.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(F.col("clean").cast("long")).alias("clean"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("clean").alias("clean"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("clean").alias("clean")).first()
    mean = ((total["clean"] or 0) + 1) / ((total["n"] or 0) + 2)
    host_worth, path_worth = _worth(hosts, []), _worth(paths, ["host"])
    base = math.log(mean / (1 - mean))
    odds = lambda share: F.log(share / (1 - share)) - base
    hosts = hosts.select("host", ((F.col("clean") + host_worth * mean) / (F.col("n") + host_worth)).alias("host_share"))
    paths = paths.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h"))).select(
        "host", "path", odds((F.col("clean") + path_worth * F.col("host_share")) / (F.col("n") + path_worth)).alias("path_odds")
    )
    return hosts.select("host", odds(F.col("host_share")).alias("host_odds")), paths


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "source",
    path_col: str = "lang",
    sample_labels: int = 20_000,
    significance: float = 4.5,
    max_good_dropped: float = 0.01,
) -> DataFrame:
    """``doc_id``, ``evidence`` (log odds of its own text), ``prior`` (of host and path),
    ``score`` (0 to 1: how clean it looks) and ``kept``.

    The score tempers the text's evidence, as words of one text are not independent. The limit
    below which documents go separates the labels best while it drops at most
    ``max_good_dropped`` of the clean ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a clean document has quality
    over 0 and is not toxic; a null toxic label counts as not toxic.
    """
    spark = docs.sparkSession
    clean = (F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = labels.where("quality is not null and doc_id is not null")
    kind = F.when(clean, 0).when(F.coalesce("toxic", F.lit(0)) == 0, 1).otherwise(2)
    labels = labels.select(F.col("doc_id").alias("labelled_id"), clean.alias("clean"), kind.cast("long").alias("kind"))
    named = docs.select("doc_id", "text", F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"))
    weights = spark.sparkContext.broadcast(feature_weights(named, labels, sample_labels, significance))

    def weigh(batches):
        for batch in groups(batches, "content"):
            found = document_features(batch.column("content"))
            evidence = np.array([weights.value[x].sum(axis=0).min() for x in found])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(evidence)], ["doc_id", "host", "path", "evidence"]
            )

    source = as_bytes(named, "doc_id", "host", "path")
    kind = dict(source.dtypes)["doc_id"]
    weighed = source.mapInArrow(weigh, f"doc_id {kind}, host string, path string, evidence double")
    joined = named.select("doc_id", "host", "path").join(labels, F.col("doc_id") == F.col("labelled_id"))
    hosts, paths = group_log_odds(joined)
    base = joined.agg(F.avg(F.col("clean").cast("double"))).first()[0]
    base = math.log(base / (1 - base)) if base and base < 1 else 20.0
    sliced = weighed.withColumn("slice", F.pmod(F.xxhash64("doc_id", "evidence"), F.lit(SLICES)))
    every = lambda df: df.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))
    hosts = every(hosts.withColumnRenamed("host", "h"))
    paths = every(paths.withColumnsRenamed({"host": "h", "path": "p"}))
    prior = F.coalesce("path_odds", "host_odds", F.lit(0.0)) + base
    scored = (
        sliced.join(paths, (sliced["slice"] == paths["slice"]) & F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left")
        .select("doc_id", "host", "evidence", "path_odds", sliced["slice"])
        .join(hosts.withColumnRenamed("slice", "s"), (F.col("slice") == F.col("s")) & F.col("host").eqNullSafe(F.col("h")), "left")
        .select("doc_id", "evidence", prior.alias("prior"))
        .withColumn("score", 1 / (1 + F.exp(-(F.col("evidence") / TEMPER + F.col("prior")))))
        .withColumn("anomaly", 1 - F.col("score"))
        .checkpoint()
    )
    known = labels.select(F.col("labelled_id").alias("doc_id"), F.col("clean").cast("int").alias("quality"))
    limit = calibrated_threshold(scored, known, max_good_dropped)
    return scored.withColumn("kept", F.col("anomaly") < limit).drop("anomaly")
