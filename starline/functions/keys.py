"""Surrogate keys.

* ``hash_key`` - MD5 hex of values joined with no separator; null when any
  value is null (plain ``concat``, not ``concat_ws``, which skips nulls).
* ``with_unique_id`` - a unique 64-bit id with gaps, from partition and row
  position; cheap, no shuffle, values depend on the partitioning.
* ``with_unique_id_after`` - the same, shifted above a stored maximum so that
  ids stay unique across appends to one table.
* Gapless ordered ids live in :mod:`starline.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_key(*cols) -> Column:
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.md5(F.concat(*parts))


def with_unique_id(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.monotonically_increasing_id())


def with_unique_id_after(df: DataFrame, name: str, stored_max: int | None) -> DataFrame:
    base = -1 if stored_max is None else int(stored_max)
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(base + 1))


def row_fingerprint(*cols) -> Column:
    """SHA-256 of a row's values, null-safe and unambiguous (via JSON)."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
