"""Scores texts with a word-pair model whose counts live in a log-frequency Bloom filter.

A pair of neighbouring words that occurs c times is stored as 1 + floor(log2(c)) entries
(pair, 1), (pair, 2), ...; a pair's count is read back by probing for one level after
the other until a probe fails. The filter is built in segments: all entries of a pair
lie in the segment that its hash names, so each segment is built by one task from one
shuffle of the pairs. A segment's size follows the number of its entries, so the share of
false hits (at most about one in forty) does not depend on the size of the corpus. A filter
of up to ``MAX_BROADCAST_BYTES`` is broadcast; a larger one stays distributed, and the pairs
to look up are sent to its segments.

The probability of a word mixes the pair count with the word's own smoothed frequency:
``(count(pair) + mass * p(word)) / (count(previous word) + mass)``.

Word counts are exact. They reach the documents without a broadcast: documents are dealt
into blocks, each block asks for the counts of its own distinct words, and is scored
together with the answer. Null and empty texts have only their end token. Rows are
scored one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqmart.llm.words import as_bytes, find_words, groups, mix, per_text

MAX_BROADCAST_BYTES = 1 << 26
PROBES = 4
#: At least; a segment's size is rounded up to a power of two.
BITS_PER_ENTRY = 8
BLOCK_BYTES = 16 << 20
SMOOTHING = 0.1
#: Hash of the token that ends every text; no word has it.
END = np.uint64(1)


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, each text closed by its end token, and where each starts."""
    words = find_words(column)
    hashes = words.hashes(fold_case=True) | np.uint64(2)
    return np.insert(hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def pair_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; a text's first token follows an end token."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    before[starts[:-1]] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def by_segment(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts hashes by segment, the segments that occur, and where each starts in that order."""
    segment = (hashes & np.uint64(segments - 1)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    names, first = np.unique(segment[order], return_index=True)
    return order, names, first


class CountFilter:
    """``parts``: the bytes of each segment, a power of two.

    The low bits of a pair's hash name its segment, the high half tells pairs in it apart.
    """

    def __init__(self, parts: list[bytes]):
        self.flat = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(x) * 8 for x in parts], np.uint64)
        self.bases = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes

    @staticmethod
    def probes(marks: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and step of the bits that hold an entry."""
        start = mix(marks + np.uint64(level << 40))
        return start, (start >> np.uint64(32)) | np.uint64(1)

    @classmethod
    def segment(cls, marks: np.ndarray, counts: np.ndarray) -> bytes:
        """One segment that holds these pairs."""
        entries = len(counts) + int(np.log2(np.maximum(counts, 1)).astype(np.int64).sum())
        size = max(64, _power_of_two(entries * BITS_PER_ENTRY))
        bits, level = np.zeros(size, bool), 1
        while len(marks):
            often = counts >= 2 ** (level - 1)
            marks, counts = marks[often], counts[often]
            start, step = cls.probes(marks, level)
            for k in range(PROBES):
                bits[(start + np.uint64(k) * step) & np.uint64(size - 1)] = True
            level += 1
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """How many entries each pair has."""
        segment = (pairs & np.uint64(len(self.sizes) - 1)).astype(np.int64)
        base, last = self.bases[segment], self.sizes[segment] - np.uint64(1)
        marks = pairs >> np.uint64(32)
        out, at, level = np.zeros(len(pairs), np.uint8), np.arange(len(pairs)), 1
        while len(at):
            start, step = self.probes(marks[at], level)
            for k in range(PROBES):
                place = base[at] + ((start + np.uint64(k) * step) & last[at])
                hit = (self.flat[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                at, start, step = at[hit], start[hit], step[hit]
            out[at] = level
            level += 1
        return out


def middle_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that so many entries stand for; 0 without entries."""
    return np.where(levels > 0, 0.75 * 2.0**levels - 0.5, 0.0)


def _power_of_two(x: float) -> int:
    return 1 << max(0, math.ceil(math.log2(max(x, 1))))


def learn_pairs(training: DataFrame, segments: int) -> DataFrame:
    """A row per segment: its part of the filter (``bits``), its tokens (``n``) and distinct tokens."""

    def deal(pairs, tokens):
        """Hashes by segment: pairs as their high halves, and distinct tokens with the number of all."""
        tokens, n = np.unique(tokens, return_counts=True)
        for kind, hashes, held in (("pair", pairs, (pairs >> np.uint64(32)).astype("<u4")), ("token", tokens, tokens)):
            order, names, first = by_segment(hashes, segments)
            parts = np.split(held[order], first[1:]) if len(names) else []
            total = np.add.reduceat(n[order], first) if kind == "token" and len(names) else np.zeros(len(names), int)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([kind] * len(names), pa.string()), pa.array([x.tobytes() for x in parts], pa.binary()), pa.array(total)],
                ["segment", "kind", "hashes", "n"],
            )

    def read(batches):
        held, n = [], 0
        for batch in groups(batches, "content"):
            tokens, starts = text_tokens(batch.column("content"))
            held.append((pair_keys(tokens, starts), tokens))
            n += len(tokens)
            if n > 1 << 21:
                yield from deal(*map(np.concatenate, zip(*held)))
                held, n = [], 0
        if held:
            yield from deal(*map(np.concatenate, zip(*held)))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        joined = lambda kind: b"".join(frame["hashes"][frame["kind"] == kind])
        marks, counts = np.unique(np.frombuffer(joined("pair"), "<u4"), return_counts=True)
        bits = CountFilter.segment(marks.astype(np.uint64), counts)
        distinct = len(np.unique(np.frombuffer(joined("token"), np.uint64)))
        return pd.DataFrame({"segment": [frame["segment"].iloc[0]], "bits": [bits], "n": [frame["n"].sum()], "distinct": [distinct]})

    return (
        as_bytes(training)
        .mapInArrow(read, "segment long, kind string, hashes binary, n long")
        .groupBy("segment")
        .applyInPandas(build, "segment long, bits binary, n long, distinct long")
    )


def look_up_pairs(blocked: DataFrame, built: DataFrame, segments: int) -> DataFrame:
    """``block``, ``segment`` and ``levels``: a byte for each distinct pair of the block in that
    segment, in the order of ``by_segment``. Each pair is sent to its segment once per block."""

    def ask(table: pa.Table) -> pa.Table:
        pairs = distinct_pairs(table)
        order, names, first = by_segment(pairs, segments)
        parts = [x.tobytes() for x in np.split(pairs[order], first[1:])]
        return pa.table({"segment": names, "block": np.full(len(names), table["block"][0].as_py()), "pairs": pa.array(parts, pa.binary())})

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        # The other segments are not here, so this one stands for all.
        part = CountFilter([held["bits"][0].as_py() if held.num_rows else bytes(8)])
        pairs = [np.frombuffer(x, np.uint64) for x in asked["pairs"].to_pylist()]
        found = np.split(part.levels(np.concatenate(pairs)), np.cumsum([len(x) for x in pairs])[:-1]) if pairs else []
        return pa.table({"block": asked["block"], "segment": asked["segment"], "levels": pa.array([x.tobytes() for x in found], pa.binary())})

    asked = blocked.groupBy("block").applyInArrow(ask, "segment long, block long, pairs binary")
    held = built.select("segment", "bits").groupBy("segment")
    return asked.groupBy("segment").cogroup(held).applyInArrow(answer, "block long, segment long, levels binary")


def distinct_pairs(table: pa.Table) -> np.ndarray:
    """The distinct pairs of a block, sorted."""
    return np.unique(np.concatenate([np.unique(pair_keys(*text_tokens(b.column("content")))) for b in groups(table.to_batches(), "content")]))


def score_documents(
    docs: DataFrame, training: Column, mass: float = 100.0, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (each word by its
    own frequency) and ``score`` (by the word before it as well), both log10 probabilities.

    ``training`` says which rows the model learns from; null counts as false.
    """
    spark = docs.sparkSession
    source = as_bytes(docs.withColumn("training", F.coalesce(training, F.lit(False))), "doc_id", "training")
    text_bytes = source.agg(F.sum(F.octet_length("content") + 6)).first()[0] or 0
    segments = _power_of_two(text_bytes / 6 / (1 << 20))
    built = learn_pairs(source.where("training").withColumnRenamed("content", "text"), segments).checkpoint()
    filter_bytes, n_tokens, n_distinct = (
        x or 0 for x in built.agg(F.sum(F.octet_length("bits")), F.sum("n"), F.sum("distinct")).first()
    )
    model = None
    if filter_bytes <= max_broadcast_bytes:
        parts = {r["segment"]: bytes(r["bits"]) for r in built.select("segment", "bits").collect()}
        model = spark.sparkContext.broadcast(CountFilter([parts.get(k, bytes(8)) for k in range(segments)]))
    whole = n_tokens + SMOOTHING * (n_distinct + 1)
    blocks = max(1, math.ceil(text_bytes / BLOCK_BYTES))
    blocked = source.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        """The distinct words of a block, with their number in its training texts."""
        words, counts = [], []
        for batch in groups(table.to_batches(), "content"):
            tokens, starts = text_tokens(batch.column("content"))
            weight = np.repeat(batch.column("training").to_numpy(zero_copy_only=False), np.diff(starts))
            found, at = np.unique(tokens, return_inverse=True)
            words.append(found)
            counts.append(np.bincount(at, weight, len(found)))
        found, at = np.unique(np.concatenate(words), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
        block = np.full(len(found), table["block"][0].as_py())
        return pa.table({"block": block, "word": found.view(np.int64), "n": n})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        looked_up = answers.filter(pc.is_valid(answers["levels"])).sort_by("segment")
        answers = answers.filter(pc.is_null(answers["levels"]))
        words = answers["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, counts = words[order], answers["n"].to_numpy()[order]
        if model is None:
            known = distinct_pairs(table)
            levels = np.empty(len(known), np.uint8)
            levels[by_segment(known, segments)[0]] = np.frombuffer(b"".join(looked_up["levels"].to_pylist()), np.uint8)
        ends = counts[np.searchsorted(words, END)] if len(words) else 0
        out = []
        for batch in groups(table.to_batches(), "content"):
            tokens, starts = text_tokens(batch.column("content"))
            n = counts[np.searchsorted(words, tokens)]
            before = np.concatenate([[ends], n[:-1]])
            before[starts[:-1]] = ends
            alone = (n + SMOOTHING) / whole
            pairs = pair_keys(tokens, starts)
            entries = model.value.levels(pairs) if model else levels[np.searchsorted(known, pairs)]
            pairs = np.minimum(middle_counts(entries), np.minimum(n, before))
            both = (pairs + mass * alone) / (before + mass)
            out.append(
                pa.table(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_tokens": np.diff(starts),
                        "n_known": per_text(n > 0, starts),
                        "train_tokens": np.full(batch.num_rows, n_tokens),
                        "base_score": [x.sum() for x in np.split(np.log10(alone), starts[1:-1])],
                        "score": [x.sum() for x in np.split(np.log10(both), starts[1:-1])],
                    }
                )
            )
        return pa.concat_tables(out)

    kind = dict(source.dtypes)["doc_id"]
    asked = blocked.groupBy("block").applyInArrow(ask, "block long, word long, n long")
    answers = asked.select("block", "word", F.sum("n").over(Window.partitionBy("word")).alias("n"))
    answers = answers.withColumns({"segment": F.lit(None).cast("long"), "levels": F.lit(None).cast("binary")})
    if model is None:
        answers = answers.unionByName(look_up_pairs(blocked, built, segments), allowMissingColumns=True)
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
