"""Join each row to the latest one at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str) -> DataFrame:
    """``left`` with the columns of the row of ``right`` that has the same keys and the latest time up to its own.

    Both sides are put in one order of time per key and values filled forward, so no pairs are
    made. Rows without such a partner keep nulls. ``right`` should have one row for each key and
    time; rows of a key go to one task, so reduce both sides to what is needed first.
    """
    values = [c for c in right.columns if c not in keys]
    own = [c for c in left.columns if c not in keys]
    none = F.lit(None)
    asked = left.select(*keys, F.col(left_time).alias("_at"), F.lit(1).alias("_side"), F.struct(*own).alias("_own"), none.cast(right.select(F.struct(*values)).schema[0].dataType).alias("_found"))
    known = right.select(*keys, F.col(right_time).alias("_at"), F.lit(0).alias("_side"), none.cast(asked.schema["_own"].dataType).alias("_own"), F.struct(*values).alias("_found"))
    order = Window.partitionBy(*keys).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    filled = known.union(asked).withColumn("_found", F.last("_found", ignorenulls=True).over(order))
    return filled.where(F.col("_side") == 1).select(*keys, "_own.*", "_found.*")
