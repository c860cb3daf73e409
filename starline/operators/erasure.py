"""Take the rows of some keys out of stored Parquet tables, without a trace in their files.

Only partitions that hold such rows are written again. Their other rows first go to a safe copy,
and from there back into the table. A run that breaks off in between loses nothing: the next one
puts the rows back before it goes on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.sinks import clear_missing_periods, load_period, write_overwrite
from starline.session import path_exists

#: Up to so many keys are sent to all tasks, so that the tables they are looked for in aren't shuffled.
FEW_KEYS = 1_000_000


@dataclass(frozen=True)
class ErasableTable:
    """A stored table, the key of its rows (null: the row has none and stays) and its partition columns."""

    path: str
    key: Column
    partition_by: tuple[str, ...] = ()

    @property
    def safe_copy(self) -> str:
        """Where rows wait while their partitions are replaced; without rows at all other times."""
        return f"{self.path}-erasure"


def put_back(spark: SparkSession, table: ErasableTable) -> None:
    """Finish an erasure that broke off, if there is one. Call this before anything else writes to the table."""
    if not path_exists(spark, f"{table.safe_copy}/_SUCCESS"):
        return  # never used, or not whole: then the table still has all rows
    kept = spark.read.parquet(table.safe_copy)
    if kept.isEmpty():
        return
    if table.partition_by:
        load_period(kept, table.path, table.partition_by)
    else:
        write_overwrite(kept, table.path)
    write_overwrite(spark.createDataFrame([], kept.schema), table.safe_copy)


def erase(spark: SparkSession, table: ErasableTable, keys: DataFrame) -> tuple[int, int]:
    """Remove all rows whose key is in the one column of ``keys``; return how many went and how many are left.

    A second run with the same keys removes nothing and writes nothing.
    """
    put_back(spark, table)
    stored = spark.read.parquet(table.path)
    keys = keys.toDF("_erased").distinct()
    if keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
        keys = F.broadcast(keys)
    found = stored.join(keys, table.key == F.col("_erased"), "left_semi").groupBy(*table.partition_by).count().collect()
    removed = sum(row["count"] for row in found)
    if removed:
        periods = [{name: row[name] for name in table.partition_by} for row in found]
        if table.partition_by:
            stored = stored.where(reduce(Column.__or__, [_is_in(period) for period in periods]))
        write_overwrite(stored.join(keys, table.key == F.col("_erased"), "left_anti"), table.safe_copy)
        kept = spark.read.parquet(table.safe_copy)
        if table.partition_by:
            clear_missing_periods(kept, table.path, periods)
        elif kept.isEmpty():
            write_overwrite(kept, table.path)
        put_back(spark, table)
    spark.catalog.refreshByPath(table.path)
    return removed, spark.read.parquet(table.path).count()


def _is_in(period: dict[str, object]) -> Column:
    return reduce(Column.__and__, [F.col(name).eqNullSafe(F.lit(value)) for name, value in period.items()])
