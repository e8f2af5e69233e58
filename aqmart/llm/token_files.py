"""Stores the token ids of documents as ORC files, in the order of their ids.

Documents are sorted into ranges of ``doc_id``, one file each. ORC packs the token ids
as runs of small integers, keeps the least and greatest ``doc_id`` of every stripe and row
group, and a Bloom filter on it, so readers take stripes in parallel and skip those
without the documents they want. Where a document's ids start is stored relative to its
file; reading adds the length of the files before it.

A null or empty text is its end mark alone. Null ids come first. Documents that share an id
lie in one file, next to each other. An empty table gives no rows. Texts may be of any
length that fits in a row, and further columns are left out.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.llm.tokens import word_encoder
from aqmart.llm.words import as_bytes, groups

END_ID = 2
#: Rows between two index entries within a stripe.
INDEX_ROWS = 1000
STRIPE_BYTES = 64 << 20


def encode_sorted(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``file``, ``start`` (ids before it in the file), ``n_tokens`` and ``ids``, sorted."""
    source = as_bytes(docs, "doc_id")
    kind = dict(source.dtypes)["doc_id"]

    def encode(batches):
        encoder, file, before = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in groups(batches, "content"):
            ids, bounds = encoder.encode_column(batch.column("content"))
            ids = np.insert(ids, bounds[1:], end_id).view(np.int32)
            bounds = bounds + np.arange(len(bounds))
            columns = [
                batch.column("doc_id"),
                pa.array(np.full(batch.num_rows, file, np.int32)),
                pa.array(before + bounds[:-1]),
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
            ]
            before += int(bounds[-1])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "start", "n_tokens", "ids"])

    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "content")
    return ordered.mapInArrow(encode, f"doc_id {kind}, file int, start long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Write ``docs`` to the new folder ``path``."""
    (
        encode_sorted(docs, tokenizer_path, end_id)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.stripe.size", STRIPE_BYTES)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Conditions on ``doc_id`` are checked against the files' indexes and Bloom filters.
    """
    stored = spark.read.orc(path)
    # One row per file; only the column of lengths is read for it.
    sizes = stored.groupBy(F.col("file").alias("of")).agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("of", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")).checkpoint()
    placed = stored.join(sized_broadcast(sizes), F.col("file") == F.col("of"))
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def id_checksums(documents: DataFrame, *columns: str) -> DataFrame:
    """The named columns and ``ids_crc32``, the checksum of ``ids`` as little-endian 32-bit numbers."""

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            held = memoryview(np.ascontiguousarray(lists.flatten().to_numpy().astype("<i4", copy=False)).view(np.uint8))
            bounds = (4 * (offsets.astype(np.int64) - offsets[0])).tolist()
            sums = [zlib.crc32(held[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sums, pa.int64())], [*columns, "ids_crc32"])

    kinds = dict(documents.dtypes)
    return documents.select(*columns, "ids").mapInArrow(check, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", ids_crc32 long")
