"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped whole to every task.
# Beyond it the join is left to the planner (sort-merge, or a runtime
# broadcast that adaptive execution picks from measured sizes).
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` if ``df`` has at most ``row_limit`` rows, else ``df``.

    Every task counts its own rows; only the counts are brought together.
    """
    if df.count() <= row_limit:
        return F.broadcast(df)
    return df
