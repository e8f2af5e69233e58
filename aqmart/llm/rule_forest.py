"""Quality rules: fixed limits on text statistics, then an isolation forest over them.

Every document gets the statistics that quality rules are usually written on. An
isolation forest (random splits on random statistics; documents that are alone
after few splits are anomalous) turns them into one score, and labelled documents
set the score above which a document is dropped: the threshold that separates bad
from good labels best while it drops at most ``max_good_dropped`` of the good ones.

Null and empty texts have no words and fail the base rules. Without labels of both
kinds the forest drops nothing. Rows are judged one by one, so repeated rows and
repeated or null ids are kept as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.llm.words import Words, as_bytes, find_words, groups, mix, per_text

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the forest splits on. Repetition is left to the base rules: good long texts
# repeat lines too, and would be the first to stand alone.
RATES = ["symbol_rate", "upper_rate", "mark_rate", "mean_word"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """True where an equal key stands earlier."""
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(keys), bool)
    found[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return found


def _repeat_words(words: Words, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Per text: words that lie in an 8-word window found twice or more in it."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(len(words.offsets) - 1, np.int64)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x2545F4914F6CDD1D) + hashes[k : k + n]
    whole = np.flatnonzero(texts[:n] == texts[WINDOW - 1 :])
    hit = whole[_repeated(mix(window[whole] + mix(texts[whole].astype(np.uint64))))]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + WINDOW, -1)
    return per_text(np.cumsum(edges[:-1]) > 0, words.bounds)


def _duplicate_lines(words: Words) -> np.ndarray:
    """Per text: lines with a word that are equal to an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    ends = np.minimum(
        np.append(breaks, len(words.data))[np.searchsorted(breaks, starts)],
        words.offsets[np.searchsorted(words.offsets, starts, side="right")],
    )
    used = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[used], ends[used]
    bounds = np.searchsorted(starts, words.offsets)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    keys = mix(words.range_hashes(starts, ends, fold_case=False) + mix(texts))
    return per_text(_later_copies(keys), bounds)


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and rates of each text of a binary column."""
    words = find_words(column)
    texts = words.texts_of_words()
    hashes = words.hashes(fold_case=False)
    n = np.diff(words.bounds)
    inside = per_text(words.ends - words.starts, words.bounds)
    count = lambda table: per_text(table[words.data], words.offsets)
    out = {
        "n_words": n,
        "word_chars": inside - count(_CONTINUATION),
        "n_symbols": count(_SYMBOLS),
        "n_dup_lines": _duplicate_lines(words),
        "n_repeat_words": _repeat_words(words, hashes, texts),
    }
    some = np.maximum(n, 1)
    return out | {
        "symbol_rate": out["n_symbols"] / some,
        "upper_rate": count(_UPPER) / np.maximum(inside, 1),
        "mark_rate": count(_MARK) / some,
        "mean_word": out["word_chars"] / some,
    }


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and its statistics."""
    source = as_bytes(docs, F.col(id_col).alias("doc_id"), text_col=text_col)
    schema = f"doc_id {dict(source.dtypes)['doc_id']}, " + ", ".join(
        [f"{c} long" for c in COUNTS] + [f"{c} double" for c in RATES]
    )

    def measure(batches):
        for batch in groups(batches, "content"):
            found = text_statistics(batch.column("content"))
            columns = [pa.array(found[c], pa.int64()) for c in COUNTS]
            columns += [pa.array(found[c], pa.float64()) for c in RATES]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *COUNTS, *RATES])

    return source.mapInArrow(measure, schema)


def _mean_path(n: float) -> float:
    """Expected depth at which a search for one of n points ends."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


class IsolationForest:
    """Random trees over samples of points; scores near 1 are anomalous."""

    def __init__(self, points: np.ndarray, trees: int, sample: int, seed: int):
        rng = np.random.default_rng(seed)
        self.size = min(sample, len(points))
        depth = int(np.ceil(np.log2(max(self.size, 2))))
        self.trees = []
        for _ in range(trees if self.size else 0):
            chosen = points[rng.choice(len(points), self.size, replace=False)]
            nodes: list[list[float]] = []
            self._grow(chosen, depth, 0, rng, nodes)
            self.trees.append(np.array(nodes))

    def _grow(self, points, depth, at, rng, nodes) -> int:
        """A node is (feature, limit, left, right, path length); leaves have feature -1."""
        here = len(nodes)
        nodes.append([-1, 0, here, here, at + _mean_path(len(points))])
        spread = np.flatnonzero(np.ptp(points, axis=0) > 0) if len(points) > 1 else []
        if at < depth and len(spread):
            k = rng.choice(spread)
            limit = rng.uniform(points[:, k].min(), points[:, k].max())
            left = points[:, k] <= limit
            nodes[here][:2] = [k, limit]
            nodes[here][2] = self._grow(points[left], depth, at + 1, rng, nodes)
            nodes[here][3] = self._grow(points[~left], depth, at + 1, rng, nodes)
        return here

    def score(self, points: np.ndarray) -> np.ndarray:
        if not self.trees:
            return np.zeros(len(points))
        length = np.zeros(len(points))
        rows = np.arange(len(points))
        for tree in self.trees:
            at = np.zeros(len(points), np.int64)
            feature, left, right = (tree[:, k].astype(np.int64) for k in (0, 2, 3))
            while (feature[at] >= 0).any():
                low = points[rows, feature[at]] <= tree[at, 1]
                at = np.where(low, left[at], right[at])
            length += tree[at, 4]
        return 2.0 ** (-length / len(self.trees) / max(_mean_path(self.size), 1e-9))


def calibrated_threshold(scored: DataFrame, labels: DataFrame, max_good_dropped: float) -> float:
    """The score over which to drop, from all labelled documents.

    Only the counts per thousandth of score reach the driver.
    """
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    rows = (
        scored.join(labels, F.col("doc_id") == F.col("labelled_id"))
        .where("label is not null")
        .groupBy(F.floor(F.col("anomaly") * 1000).cast("int").alias("step"))
        .agg(F.sum((F.col("label") > 0).cast("long")), F.count("*"))
        .collect()
    )
    good, bad = np.zeros(1002), np.zeros(1002)
    for step, n_good, n in rows:
        good[step], bad[step] = n_good, n - n_good
    if not good.sum() or not bad.sum():
        return 1.001  # above every score
    over = lambda x: np.cumsum(x[::-1])[::-1] / x.sum()
    gain = np.where(over(good) <= max_good_dropped, over(bad) - over(good), -1.0)
    return float(np.argmax(gain)) / 1000 if gain.max() > 0 else 1.001


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    sample: int = 256,
    max_good_dropped: float = 0.005,
    seed: int = 1,
) -> DataFrame:
    """Statistics of each document, ``anomaly`` (0 to 1), ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (over 0: good). The trees are grown on
    about ``trees * sample`` documents that pass the base rules, chosen by hash.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = rule_statistics(docs).withColumn("base_failed", failed).checkpoint()
    passing = stats.where("not base_failed")
    share = trees * sample / max(passing.count(), 1)
    chosen = passing.where(F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1_000_000)) < share * 1_000_000)
    points = np.array([list(r) for r in chosen.select(*RATES).collect()]).reshape(-1, len(RATES))
    forest = spark.sparkContext.broadcast(IsolationForest(points, trees, sample, seed))

    def score(batches):
        for batch in batches:
            table = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in RATES])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(forest.value.score(table))], [*batch.schema.names, "anomaly"]
            )

    schema = ", ".join(f"{name} {kind}" for name, kind in stats.dtypes) + ", anomaly double"
    scored = stats.mapInArrow(score, schema)
    threshold = calibrated_threshold(scored.where("not base_failed"), labels, max_good_dropped)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))
