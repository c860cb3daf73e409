"""Distributed fill-forward: the last non-null value before each row.

Used to carry a running state (inside a comment, inside a value block)
through an ordered text. Rows are cut into chunks that are contiguous in the
order (``chunk`` must never decrease along it). Each chunk reports its last
non-null value; the per-chunk table, one row per chunk, is scanned in order to
give every chunk its carry-in; within a chunk a window partitioned by the
chunk finishes the job. No step holds more than one chunk of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_forward(
    df: DataFrame,
    value: str,
    order_by: list,
    chunk: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    d = df.withColumn("_ff_chunk", chunk)
    last_in_chunk = (
        d.where(F.col(value).isNotNull())
        .groupBy("_ff_chunk")
        .agg(F.max_by(F.col(value), F.struct(*order)).alias("_ff_last"))
    )
    chunks = d.select("_ff_chunk").distinct().join(last_in_chunk, "_ff_chunk", "left")
    earlier = Window.orderBy("_ff_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("_ff_chunk", F.last("_ff_last", ignorenulls=True).over(earlier).alias("_ff_carry"))
    upto = Window.partitionBy("_ff_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return (
        d.withColumn("_ff_local", F.last(F.col(value), ignorenulls=True).over(upto))
        .join(carry, "_ff_chunk", "left")
        .withColumn(out, F.coalesce(F.col("_ff_local"), F.col("_ff_carry")))
        .drop("_ff_chunk", "_ff_local", "_ff_carry")
    )
