"""Keyed loads and per-key selection.

Everything here is an aggregation over the key with ``min_by``/``max_by`` on a
struct ordering rather than a window: aggregations combine partially before
the shuffle, so a key that holds a third of all rows costs one small partial
result per task instead of one enormous sorted window partition.

* ``first_per_key`` / ``last_per_key`` - the row values at the first / last
  position of a total order within each key (W1 is ``last_per_key``).
* ``insert_ignore``   (K7) - stored rows win; within a batch the first wins.
* ``upsert_columns``  (K8) - the listed columns take the batch's last value
  (even a null), every other column keeps its first value.
* ``upsert_rows``     (K9) - the last write to a key replaces the whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _pick(df: DataFrame, keys: Sequence[str], order_by, cols: Sequence[str], agg) -> DataFrame:
    cols = [c for c in cols if c not in keys]
    if not cols:
        return df.select(*keys).distinct()
    picked = agg(F.struct(*[F.col(c) for c in cols]), F.struct(*_cols(order_by))).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by, cols: Sequence[str] | None = None) -> DataFrame:
    return _pick(df, keys, order_by, cols if cols is not None else df.columns, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by, cols: Sequence[str] | None = None) -> DataFrame:
    return _pick(df, keys, order_by, cols if cols is not None else df.columns, F.max_by)


latest_per_key = last_per_key


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order_by) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING`` as a pure function."""
    cols = batch.columns
    first = first_per_key(batch.where(_not_null(keys)), keys, order_by, cols).select(*cols)
    if target is None:
        return first
    new = first.join(target.select(*keys), list(keys), "left_anti")
    return target.select(*cols).unionByName(new)


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    order_by,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE SET <update> = excluded.<update>``.

    New keys take their first batch row for every column except ``update``,
    which comes from their last batch row. Stored keys keep their columns and
    take ``update`` from their last batch row, even when that value is null:
    presence is tracked with a flag, not with ``coalesce``. ``cols`` are the
    table's columns (default: all batch columns); the batch may carry extra
    columns that only define its order.
    """
    cols = list(cols) if cols is not None else batch.columns
    keep = [c for c in cols if c not in keys and c not in update]
    order = F.struct(*_cols(order_by))
    aggs = []
    if keep:
        aggs.append(F.min_by(F.struct(*keep), order).alias("_first"))
    aggs.append(F.max_by(F.struct(*update), order).alias("_last"))
    b = (
        batch.where(_not_null(keys))
        .groupBy(*keys)
        .agg(*aggs)
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep], *[F.col(f"_last.{c}").alias(c) for c in update])
    )
    if target is None:
        return b.select(*cols)
    t = target.select(*cols).withColumn("_in_t", F.lit(True))
    b = b.withColumn("_in_b", F.lit(True))
    j = t.alias("t").join(b.alias("b"), list(keys), "full_outer")
    out = [F.col(k) for k in keys]
    for c in keep:
        out.append(F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    for c in update:
        out.append(F.when(F.col("b._in_b"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out).select(*cols)


def upsert_rows(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Last write wins per key; every batch row is written after the target.

    ``cols`` are the table's columns (default: all batch columns); the batch
    may carry extra columns that only define its write order.
    """
    cols = list(cols) if cols is not None else batch.columns
    order = _cols(order_by)
    order_types = batch.select(*order).schema.fields
    b = batch.select(*cols, F.struct(F.lit(1).alias("_r"), *[c.alias(f"_o{i}") for i, c in enumerate(order)]).alias("_w"))
    allrows = b
    if target is not None:
        nulls = [F.lit(None).cast(f.dataType).alias(f"_o{i}") for i, f in enumerate(order_types)]
        t = target.select(*cols, F.struct(F.lit(0).alias("_r"), *nulls).alias("_w"))
        allrows = t.unionByName(b)
    return last_per_key(allrows.where(_not_null(keys)), keys, [F.col("_w")], cols).select(*cols)


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
