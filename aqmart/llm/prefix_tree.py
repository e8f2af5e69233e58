"""The tree of prefixes that conversations share, and what storing each prefix once saves.

Every conversation is read turn by turn, in order, and each prefix gets a digest that
continues that of the prefix before it. A count-min sketch of all digests, built by every
task for its own rows and merged, tells which prefixes may be shared. It never counts too
few: where its estimate is one, the prefix belongs to a single conversation, and so does
every longer one. Such tails are finished where they are. Only prefixes that may be
shared are shuffled and grouped exactly.

A subtree is summed over conversations, not over its nodes: each conversation owns the
nodes of which it is the smallest member, always a tail end of its own path. What lies
before that is saved by sharing.

Turns are ordered by ``turn``, null first, then role and text; a null role or text counts as
empty, and repeated rows as turns of their own. Rows without a conversation id are left
out. Texts and conversations may be of any length, as no more than one batch of turns is
held at a time. An empty table gives an empty tree. Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.llm.words import byte_view

ROOT = bytes(16)
#: Cells in each of the sketch's two rows: about eight for each prefix, within these bounds.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 25
SEGMENT = 1 << 12
#: A prefix with more than this share of all rows is looked up without a shuffle; there are at most as many.
COMMON = 10_000


def _digests(column: pa.Array) -> np.ndarray:
    return byte_view(column)[0].view(np.uint64).reshape(-1, 2)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from 0: ``node`` and ``parent`` (digests), ``chars`` of
    the last turn, ``before`` (characters of all earlier ones) and whether the conversation ends there."""
    names = ["conv_id", "depth", "node", "parent", "chars", "before", "last"]

    def chain(batches):
        at: list | None = None
        for batch in batches:
            out = []
            for conv_id, said, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "role", "text"))):
                if at is None or at[0] != conv_id:
                    out += [[*at, True]] if at else []
                    at = [conv_id, 0, ROOT, None, 0, 0]
                if said:
                    out.append([*at, False])
                    digest = hashlib.blake2b(at[2], digest_size=16)
                    digest.update(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"))
                    at = [conv_id, at[1] + 1, digest.digest(), at[2], len(text), at[5] + at[4]]
            if out:
                yield _rows(out)
        if at:
            yield _rows([[*at, True]])

    def _rows(rows):
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    empty = F.lit("")
    rows = turns.select("conv_id", F.lit(True).alias("said"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().select("conv_id", F.lit(False), F.lit(None), empty, empty)
        rows = rows.union(silent)
    rows = rows.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, depth int, node binary, parent binary, chars long, before long, last boolean"
    return ordered.mapInArrow(chain, schema)


def shared_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """A bit for each cell of a count-min sketch: whether its count is two or more."""

    def count(batches):
        counts = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for k, marks in enumerate(_digests(batch.column("node")).T):
                at, n = np.unique(marks % np.uint64(cells), return_counts=True)
                at = at.astype(np.int64) + k * cells
                counts[at] = np.minimum(counts[at] + np.minimum(n, 2), 2)
        parts = counts.reshape(-1, SEGMENT)
        filled = np.flatnonzero(parts.any(axis=1))
        for some in np.array_split(filled, len(filled) // 1000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([parts[i].tobytes() for i in some], pa.binary())], ["segment", "counts"])

    def merge(batches):
        at, total = None, None
        for batch in batches:
            done = []
            for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts").to_pylist()):
                if segment != at:
                    done += [(at, np.packbits(total > 1).tobytes())] if total is not None else []
                    at, total = segment, np.zeros(SEGMENT, np.uint8)
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
            yield _bits(done)
        yield _bits([(at, np.packbits(total > 1).tobytes())] if total is not None else [])

    def _bits(rows):
        segments, bits = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(segments, pa.int64()), pa.array(bits, pa.binary())], ["segment", "bits"])

    counted = prefixes.select("node").mapInArrow(count, "segment long, counts binary")
    merged = counted.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment long, bits binary")
    bits = np.zeros(2 * cells // 8, np.uint8)  # at most 8 MB
    for row in merged.collect():
        bits[row.segment * SEGMENT // 8 :][: SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def screen(prefixes: DataFrame) -> DataFrame:
    """Adds ``alone`` and ``parent_alone``: the sketch proves that no other conversation has the prefix."""
    cells = 1 << int(np.clip(8 * prefixes.count(), LEAST_CELLS, MOST_CELLS) - 1).bit_length()
    bits = prefixes.sparkSession.sparkContext.broadcast(shared_cells(prefixes, cells))

    def alone(column: pa.Array) -> np.ndarray:
        counted_once = np.zeros(len(column), bool)
        for k, marks in enumerate(_digests(column).T):
            at = (marks % np.uint64(cells)).astype(np.int64) + k * cells
            counted_once |= bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 0
        return counted_once

    def judge(batches):
        for batch in batches:
            parents = batch.column("parent").fill_null(ROOT)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(alone(batch.column("node"))), pa.array(alone(parents))],
                [*batch.schema.names, "alone", "parent_alone"],
            )

    schema = ", ".join(f"{n} {k}" for n, k in prefixes.dtypes)
    return prefixes.mapInArrow(judge, schema + ", alone boolean, parent_alone boolean")


def _with_parent(nodes: DataFrame, grouped: DataFrame, rows: int) -> DataFrame:
    """Adds ``parent_conv_id``. A parent of very many nodes is looked up without a shuffle."""
    parents = grouped.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    common = F.broadcast(parents.where(F.col("n_convs") * COMMON > rows).drop("n_convs").checkpoint())
    found = F.col("parent") == F.col("above")
    near = nodes.join(common, found)
    far = nodes.join(common, found, "left_anti").join(parents.drop("n_convs"), found, "left")
    return near.unionByName(far).drop("above")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the ``conv_id`` of every conversation that ends at a ``node``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names further
    ``conv_id`` without turns, which end at the root. A node has ``node`` (its digest),
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_ends``,
    ``n_children``, ``n_leaves`` and ``saved_chars`` (over its subtree, itself included).
    """
    prefixes = screen(conversation_prefixes(turns, conversations).checkpoint()).checkpoint()
    shared, tails = prefixes.where("not alone"), prefixes.where("alone")
    one = lambda condition: F.when(condition, 1).otherwise(0)
    grouped = (
        shared.groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.first(c).alias(c) for c in ("depth", "parent", "before", "parent_alone")),
            F.count("*").alias("n_convs"),
            F.sum(one(F.col("last"))).alias("n_ends"),
        )
        .checkpoint()
    )
    # Where the part of its path begins that each conversation owns, and whether a leaf does.
    never = F.lit(2**31 - 1)
    first = F.struct("depth", "before")
    starts = (
        tails.where("not parent_alone or parent is null").select("conv_id", first.alias("own"), F.lit(1).alias("leaf"))
        .union(grouped.select("conv_id", first, one(F.col("n_ends") == F.col("n_convs"))))
        .union(shared.where("last").select("conv_id", F.struct(never, F.col("before") + F.col("chars")), F.lit(0)))
    )
    owned = starts.groupBy("conv_id").agg(F.min("own").alias("own"), F.max("leaf").alias("leaf"))
    sums = (
        shared.select("conv_id", "node", "depth", "before", "last")
        .join(owned, "conv_id")
        .groupBy("node")
        .agg(
            F.sum(one(~F.col("last") & (F.col("own.depth") <= F.col("depth") + 1))).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.col("own.before") - F.col("before"), F.lit(0))).alias("saved_chars"),
        )
    )
    columns = ["node", "conv_id", "depth", "parent", "n_convs", "n_ends", "n_children", "n_leaves", "saved_chars"]
    single = tails.select(
        "node", "conv_id", "depth", "parent", F.lit(1).alias("n_convs"), one(F.col("last")).alias("n_ends"),
        one(~F.col("last")).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_chars"), "parent_alone",
    )
    # A prefix may look shared though the one before it is not; both then belong to one conversation.
    joined = grouped.join(sums, "node").select(*columns, "parent_alone").unionByName(single).checkpoint()
    placed = _with_parent(joined.where("not parent_alone").select(*columns), grouped, shared.count())
    inner = joined.where("parent_alone").select(*columns, F.when(F.col("parent").isNotNull(), F.col("conv_id")).alias("parent_conv_id"))
    nodes = placed.unionByName(inner).drop("parent")
    counts = [F.col(c).cast("long").alias(c) for c in ("depth", "parent_conv_id", *columns[4:])]
    return nodes.select("node", "conv_id", *counts), prefixes.where("last").select("node", "conv_id")


def list_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id``, ascending and comma-joined.

    Ids close to each other are joined first, so a node where very many conversations end
    sends few rows, and these are read one after the other.
    """

    def digest(batches):
        node, total = None, None
        for batch in batches:
            done = []
            for here, ids in zip(batch.column("of").to_pylist(), batch.column("ids").to_pylist()):
                if here != node:
                    done += [(node, total.hexdigest())] if total else []
                    node, total = here, hashlib.sha256(ids.encode())
                else:
                    total.update(f",{ids}".encode())
            yield _rows(done)
        yield _rows([(node, total.hexdigest())] if total else [])

    def _rows(rows):
        nodes, sums = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sums, pa.string())], ["of", "ends_sha256"])

    near = ends.groupBy(F.col("node").alias("of"), F.shiftright("conv_id", 12).alias("range"))
    joined = near.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = joined.repartition("of").sortWithinPartitions("of", "range")
    return ordered.select("of", "ids").mapInArrow(digest, "of binary, ends_sha256 string")
