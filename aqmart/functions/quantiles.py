"""Exact per-group order statistics without gathering a group in one task.

``percentile``-style aggregates keep every distinct value of a group in one
buffer, so a sensor holding a third of all rows would land in one task. Here
the k-th smallest value is found digit by digit (radix selection): each pass
counts the rows of every group per 16-bit digit, which Spark aggregates
map-side, and a window over at most 65,536 digit counts per group picks the
digit that holds rank k. Four passes cover any 64-bit range; fewer are run
when the values span less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast

_DIGIT_BITS = 16
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def lower_median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group, the lower median of a non-null ``long`` column: rank ``(n + 1) div 2``.

    ``df`` is checkpointed once so that every pass reads the same rows.
    Returns ``group_cols`` plus ``median`` (long); groups without values are absent.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).alias("_v")
    )
    values = values.checkpoint(eager=True)
    bounds = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    widest = bounds.agg(F.max(F.col("_hi") - F.col("_lo")).alias("w")).first()["w"] or 0
    bits = max(int(widest).bit_length(), 1)
    passes = (bits + _DIGIT_BITS - 1) // _DIGIT_BITS

    state = bounds.select(
        *group_cols,
        F.expr("(_n + 1) div 2").alias("_k"),
        "_lo",
        F.lit(0).cast("long").alias("_prefix"),
    ).checkpoint(eager=True)

    for level in reversed(range(passes)):
        shift = level * _DIGIT_BITS
        offset = F.col("_v") - F.col("_lo")
        # One state row per group: shipped to the tasks, so a hot group is not shuffled.
        matching = values.join(sized_broadcast(state), group_cols)
        if level < passes - 1:  # the first pass has no digits to agree with yet
            matching = matching.filter(F.shiftright(offset, shift + _DIGIT_BITS) == F.col("_prefix"))
        digits = (
            matching.withColumn("_d", F.shiftright(offset, shift).bitwiseAND(F.lit(_DIGIT_MASK)))
            .groupBy(*group_cols, "_k", "_lo", "_prefix", "_d")
            .agg(F.count(F.lit(1)).alias("_c"))
        )
        by_digit = Window.partitionBy(*group_cols).orderBy("_d")
        cumulative = digits.withColumn("_cum", F.sum("_c").over(by_digit))
        chosen = cumulative.filter(
            (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
        )
        state = chosen.select(
            *group_cols,
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            "_lo",
            (F.shiftleft(F.col("_prefix"), _DIGIT_BITS).bitwiseOR(F.col("_d"))).alias("_prefix"),
        ).checkpoint(eager=True)

    return state.select(*group_cols, (F.col("_lo") + F.col("_prefix")).alias("median"))
