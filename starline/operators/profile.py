"""Summary statistics of numeric columns.

The columns are unpivoted into (column_name, value) rows, so every statistic
is one grouped aggregation over all columns at once. Null and NaN values are
not counted.

Exact quartiles use linear interpolation at position q*(count-1) of the
sorted values. Spark's ``percentile`` aggregate keeps every distinct value
of a group in one task's memory, which does not scale to a column of unique
ids. Here equal values are counted first, so that a constant column is one row;
ranks are running sums over the distinct values, sorted in a distributed way,
and only the few rows that hold the needed ranks are picked out. ``profile_approx`` uses
``percentile_approx`` (a mergeable quantile sketch) when a rank error of a
fraction of a percent is acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from starline.session import freeze

QUARTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))
OUTPUT = ["column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def _values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = df.select(*[F.col(c).cast("double") for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _all_columns(df: DataFrame, cols: Sequence[str], stats: DataFrame) -> DataFrame:
    """Keep a row (count 0, nulls) for columns that have no values at all."""
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(stats, "column_name", "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
        .withColumn("stddev", F.when(F.col("count") >= 2, F.col("stddev")))
        .select(*OUTPUT)
    )


def _ranked(values: DataFrame) -> DataFrame:
    """Each distinct value of a column with the first rank it takes, from 0, and the one after its last."""
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    dealt = freeze(counted.repartitionByRange("column_name", "value").withColumn("_part", F.spark_partition_id()))
    sizes = dealt.groupBy("column_name", "_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("column_name", "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("column_name", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.withColumn("_end", F.sum("_n").over(within)).join(before, ["column_name", "_part"])
    return ranked.select("column_name", "value", (F.col("_before") + F.col("_end") - F.col("_n")).alias("_from"), (F.col("_before") + F.col("_end")).alias("_to"))


def profile_exact(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    values = _values(df, cols)
    moments = _moments(values)
    place = {name: F.lit(q) * (F.col("count") - 1) for name, q in QUARTILES}
    # One row per column: a bounded table, so broadcasting it is safe.
    wanted = F.broadcast(moments.select("column_name", *[p.alias(name) for name, p in place.items()]))

    def value_at(rank):
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_to")), F.col("value")))

    picked = _ranked(values).join(wanted, "column_name").groupBy("column_name")
    ends = picked.agg(
        *[value_at(F.floor(name)).alias(f"{name}_lo") for name in place],
        *[value_at(F.ceil(name)).alias(f"{name}_hi") for name in place],
        *[F.first(F.col(name) - F.floor(name)).alias(f"{name}_part") for name in place],
    )
    quartiles = [(F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_part")).alias(n) for n in place]
    return _all_columns(df, cols, moments.join(ends.select("column_name", *quartiles), "column_name", "left"))


def profile_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles: each is a counted value whose rank is within
    count/accuracy of the exact rank; count, min, max, mean and stddev exact."""
    values = _values(df, cols)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [q for _, q in QUARTILES], accuracy).alias("_qs"),
    )
    for i, (name, _) in enumerate(QUARTILES):
        stats = stats.withColumn(name, F.col("_qs")[i])
    return _all_columns(df, cols, stats.drop("_qs"))
