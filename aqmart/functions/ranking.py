"""Ordered listings with consecutive rank numbers, without a single-task sort.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task. For a bounded top-k the engine takes the k rows with a
distributed ordered take and numbers only those. For a full listing it sorts
with range partitioning, freezes the result with ``checkpoint()`` (so every
later read sees the same partitions), numbers rows inside each partition and
adds the row counts of the partitions before it, which is a table with one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def ranked(
    df: DataFrame,
    order: list[Column],
    n: int | None = None,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Rows of ``df`` in ``order`` with ``rank_col`` = 1, 2, ...; the first ``n`` if given.

    ``order`` must be a total order for the result to be reproducible.
    """
    if n is not None:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

    frozen = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    pos = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    located = frozen.withColumn("_pid", pid).withColumn("_pos", pos)
    sizes = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sort: a size bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = located.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return numbered.drop("_row_id", "_pid", "_pos", "_offset")
