"""Packs tokenized documents into training sequences of a fixed length.

Which pieces share a sequence depends on their lengths alone, so the bin packing
is solved on the number of pieces of each length: at most ``capacity`` numbers,
however many documents there are. First the dominance reduction of Martello and
Toth fixes sequences that no other choice can beat, then best fit places the rest.
The result says how often each combination of lengths occurs; pieces are dealt to
combinations by their rank among the pieces of the same length.

A null or empty text is packed as its end mark alone. Repeated rows are packed
each on its own. An empty table gives no rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqmart.llm.tokens import WordEncoder, word_encoder
from aqmart.llm.words import as_bytes, groups

__all__ = ["WordEncoder", "cut_documents", "pack_documents", "packed_sequences", "place_pieces", "plan_sequences"]

END_ID = 2


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, keep_ids: bool = False, end_id: int = END_ID
) -> DataFrame:
    """Pieces of at most ``capacity`` ids; only the first of a longer document may be shorter.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    source = as_bytes(docs, "doc_id")
    kind = dict(source.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    names = ["piece", "start", "length", "ids_crc32", "part", "nth"]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = word_encoder(tokenizer_path)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in groups(batches, "content"):
            all_ids, bounds = encoder.encode_column(batch.column("content"))
            all_ids = memoryview(all_ids.astype("<u4").tobytes())
            rows, owners, ids = [], [], []
            for i in range(batch.num_rows):
                tokens = bytes(all_ids[4 * bounds[i] : 4 * bounds[i + 1]]) + end
                n = len(tokens) // 4
                stops = range(n - (n - 1) // capacity * capacity, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    held = tokens[4 * start : 4 * stop]
                    rows.append((piece, start, stop - start, zlib.crc32(held), part, seen[stop - start]))
                    owners.append(i)
                    if keep_ids:
                        ids.append(held)
                    seen[stop - start] += 1
                    start = stop
            table = np.array(rows, np.int64).T
            columns = [pa.array(c, pa.int32() if n in ("piece", "part") else pa.int64()) for n, c in zip(names, table)]
            columns = [batch.column("doc_id").take(pa.array(owners)), *columns]
            columns += [pa.array(ids, pa.binary())] if keep_ids else []
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names] + ["ids"] * keep_ids)

    return source.mapInArrow(cut, schema + ", ids binary" * keep_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each at most ``capacity`` together, and how often each is used."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            left[length] -= times
        plan.append((lengths, times))

    # Dominance reduction, from the longest piece down.
    for length in range(capacity, 0, -1):
        while left[length]:
            room = capacity - length
            fits = np.flatnonzero(left[: room + 1])
            if length <= room and left[length] == 1:
                fits = fits[fits != length]
            if not len(fits):  # nothing fits beside it
                use((length,), int(left[length]))
                continue
            best = int(fits[-1])
            # A partner that fills the sequence, or the longest where no two fit, dominates.
            smallest = int(fits[0])
            second = smallest if left[smallest] > 1 + (smallest == length) else int(fits[1]) if len(fits) > 1 else room
            if best == room or smallest + second > room:
                times = int(left[length] // 2 if best == length else min(left[length], left[best]))
                use((length, best), times)
                continue
            break
    # Best fit for the rest: open a sequence with the longest piece left and keep
    # adding the longest that fits, preferring a pair that fills the gap exactly.
    while (there := np.flatnonzero(left)).size:
        chosen, room = [int(there[-1])], capacity - int(there[-1])
        while room:
            taken = np.bincount(chosen, minlength=capacity + 1)
            free = np.flatnonzero((left - taken)[: room + 1] > 0)
            if not len(free):
                break
            add = [int(free[-1])]
            if add[0] != room:
                pairs = free[(left - taken)[room - free] > (room - free == free)]
                add = [int(pairs[-1]), room - int(pairs[-1])] if len(pairs) else add
            chosen += add
            room -= sum(add)
        need = np.bincount(chosen, minlength=capacity + 1)
        used = np.flatnonzero(need)
        use(tuple(chosen), int((left[used] // need[used]).min()))
    return plan


def slots_of_plan(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """For each length: rows (first rank, first sequence, offset) by rank; ranks within
    a row follow each other in successive sequences."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    rank, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((int(rank[length]), sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the pieces of ``cut_documents``."""
    spark = pieces.sparkSession
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(slots_of_plan(plan_sequences(counts, capacity), capacity))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            out = np.zeros((2, len(rank)), np.int64)
            for value in np.unique(length):
                table, at = slots.value[int(value)], np.flatnonzero(length == value)
                row = table[np.searchsorted(table[:, 0], rank[at], side="right") - 1]
                out[0, at] = row[:, 1] + rank[at] - row[:, 0]
                out[1, at] = row[:, 2]
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(out[0]), pa.array(out[1])],
                [*kept, "sequence_id", "offset"],
            )

    ranked = pieces.join(base, ["part", "length"]).withColumn("rank", F.col("base") + F.col("nth"))
    ranked = ranked.drop("base", "nth", "part")
    schema = ", ".join(f"{n} {k}" for n, k in ranked.dtypes if n != "rank") + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """One row per piece: where it was cut from its document and where it is placed."""
    return place_pieces(cut_documents(docs, tokenizer_path, capacity).checkpoint(), capacity)


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``doc_ids`` in order, and ``ids`` (32-bit, little-endian)."""
    pieces = cut_documents(docs, tokenizer_path, capacity, keep_ids=True).checkpoint()
    entry = F.struct("offset", "doc_id", "ids")
    return (
        place_pieces(pieces, capacity)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("held"))
        .select("sequence_id", F.col("held.doc_id").alias("doc_ids"), F.expr("aggregate(held.ids, X'', (a, x) -> a || x)").alias("ids"))
    )
