"""Gapless, repeatable sequence ids in a total order.

A global ``row_number()`` without a partition runs in a single task. Here the
rows are range-partitioned on the full ordering key (so even a very hot
leading value is split across tasks), sorted within each partition and
tagged with their partition and position. The tagged rows are checkpointed so
that the sampled range bounds and positions are fixed, the per-partition
counts (one row per partition) give each partition its offset, and the small
offset table is broadcast back. No Python runs on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.session import freeze

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_sequence_id(
    df: DataFrame,
    name: str,
    order_by,
    start: int = 1,
    num_partitions: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order of ``order_by``.

    ``order_by`` must be a total order (ties make the numbering arbitrary
    among the tied rows, though still gapless). Ascending, nulls first.
    With ``drop_copies`` tied rows are copies and one of them is kept; they lie
    in the same partition already, so this takes no shuffle of its own. Then
    ``order_by`` must be column names.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_cols(order_by)
    placed = df.repartitionByRange(n, *order)
    if drop_copies:
        placed = placed.dropDuplicates(list(order_by))
    tagged = freeze(placed.sortWithinPartitions(*order).withColumn("_seq_pos", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_seq_part", F.shiftright("_seq_pos", _ROW_BITS)).withColumn(
        "_seq_row", F.col("_seq_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    # One row per partition: the table is bounded by the partition count.
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, F.col("_seq_off") + F.col("_seq_row") + F.lit(start))
        .drop("_seq_pos", "_seq_part", "_seq_row", "_seq_off")
    )
