"""Data-quality checks.

Each check returns a small DataFrame with one row per table or column
checked and a ``passed`` flag; :func:`raise_on_failure` turns a failed row into
a ``ValueError`` naming the table, which is how a load is gated. Counting is
done by aggregations over the data (Parquet has no enforced constraints).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPARISONS = (">", "<", "=")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, rows."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = row_counts(tables)
    return counts.select(
        F.lit("not_empty").alias("check"),
        "table_name",
        F.col("rows").alias("observed"),
        F.lit(">").alias("comparison"),
        F.lit(0).cast("bigint").alias("expected"),
        (F.col("rows") > 0).alias("passed"),
    )


def raise_on_failure(result: DataFrame, what: str = "check") -> DataFrame:
    """Raise ``ValueError`` naming the first failing table; else return ``result``.

    ``result`` is one row per check, so collecting the failures is small.
    """
    rows = result.where(~F.coalesce(F.col("passed"), F.lit(False))).limit(20).collect()
    if rows:
        first = rows[0].asDict()
        table = first.get("table_name") or first.get("load_name")
        raise ValueError(f"{what} failed for {table}: {first}")
    return result


def raise_if_empty(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` naming the first table without a row. Unlike :func:`check_not_empty`
    this stops at the first row found, however many files a table has."""
    for name, df in tables.items():
        if df.isEmpty():
            raise ValueError(f"not_empty failed for {name}")


def check_sql(spark: SparkSession, checks: Sequence[Mapping]) -> DataFrame:
    """Compare the first cell of each ``test_sql`` with ``expected``.

    Each check is a mapping with table_name, test_sql, comparison and
    expected. Unknown comparisons are rejected before any query runs; an
    empty result or a null first cell fails the check.
    """
    bad = [c["comparison"] for c in checks if c["comparison"] not in COMPARISONS]
    if bad:
        raise ValueError(f"unknown comparison(s): {bad}; allowed: {COMPARISONS}")
    frames = []
    for c in checks:
        first = spark.sql(c["test_sql"]).limit(1)
        # agg over an empty result still yields one row, with a null cell.
        row = first.agg(F.first(F.col(first.columns[0]).cast("bigint")).alias("observed")).select(
            F.lit(c["table_name"]).alias("table_name"),
            F.lit(c["test_sql"]).alias("test_sql"),
            F.lit(c["comparison"]).alias("comparison"),
            F.lit(int(c["expected"])).cast("bigint").alias("expected"),
            "observed",
        )
        frames.append(row)
    out = _union(frames)
    obs, exp, cmp = F.col("observed"), F.col("expected"), F.col("comparison")
    passed = (
        F.when(cmp == ">", obs > exp).when(cmp == "<", obs < exp).otherwise(obs == exp)
    )
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))


def check_not_null(items: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, column_name, null_rows, passed) for each required column."""
    frames = []
    for name, df, cols in items:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = agg.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("s")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "s.column_name", "s.null_rows"))
    return _union(frames).withColumn("passed", F.col("null_rows") == 0)


def check_primary_key(items: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, key_columns, duplicate_keys, null_keys, passed).

    duplicate_keys counts distinct non-null keys held by more than one row;
    null_keys counts rows with a null in any key column.
    """
    frames = []
    for name, df, keys in items:
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
        frames.append(
            per_key.agg(
                F.count_if(~F.col("_null") & (F.col("n") > 1)).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                "duplicate_keys",
                "null_keys",
            )
        )
    out = _union(frames)
    return out.withColumn("passed", (F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0))


def check_schema(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, StructType]]) -> DataFrame:
    """Declared versus stored column types, one row per column.

    A declared column that is missing has observed_type null; a stored
    column that is not declared has expected_type null. Both fail.
    """
    rows = []
    for name, (df, declared) in tables.items():
        stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        expected = {f.name: f.dataType.simpleString() for f in declared.fields}
        for col, typ in expected.items():
            obs = stored.get(col)
            rows.append((name, col, typ, obs, obs == typ))
        for col, obs in stored.items():
            if col not in expected:
                rows.append((name, col, None, obs, False))
    schema = "table_name string, column_name string, expected_type string, observed_type string, passed boolean"
    return spark.createDataFrame(rows, schema)


def check_replay(name: str, once: DataFrame, twice: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Compare a table after loading a batch twice with the table after one
    load, as multisets of rows (columns in ``ignore`` left out)."""
    cols = [c for c in once.columns if c not in ignore]
    # Each distinct row's surplus after the second load: one pass tells extra and missing rows.
    rows = once.select(*cols, F.lit(-1).alias("_surplus")).unionByName(twice.select(*cols, F.lit(1).alias("_surplus")))
    surplus = rows.groupBy(*cols).agg(F.sum("_surplus").alias("_surplus")).select("_surplus")
    counts = surplus.agg(
        F.coalesce(F.sum(F.greatest("_surplus", F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.coalesce(F.sum(F.greatest(-F.col("_surplus"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
    )
    return counts.select(
        F.lit(name).alias("load_name"),
        "extra_rows",
        "missing_rows",
        ((F.col("extra_rows") == 0) & (F.col("missing_rows") == 0)).alias("passed"),
    )
