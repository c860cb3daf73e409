"""Table writers and loads.

Parquet tables cannot be changed in place, so merges are pure functions and
their results are written; a result that was computed from the table it
replaces is frozen first (see :func:`starline.session.freeze`).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starline.session import local_folder

# Stands for several lookup columns, since Spark skips buckets only if there is one bucket column.
LOOKUP_KEY = "lookup_key"

# Names the directory of rows without a value in a partition column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Column types a table spec may declare.
_TYPES = {
    "string": StringType,
    "double": DoubleType,
    "float": FloatType,
    "int": IntegerType,
    "bigint": LongType,
    "date": DateType,
    "timestamp": TimestampType,
    "timestamp_ntz": TimestampNTZType,
    "boolean": BooleanType,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema, key, required columns and layout."""

    name: str
    schema: str  # DDL column list, e.g. "song_id string, title string"
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    properties: dict = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        fields = []
        for part in self.schema.split(","):
            name, typ = part.split()
            fields.append(StructField(name, _TYPES[typ.lower()]()))
        return StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]

    @property
    def bucket_column(self) -> str | None:
        """The one column whose value names a row's bucket."""
        return LOOKUP_KEY if len(self.bucket_by) > 1 else next(iter(self.bucket_by), None)


def write_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", many_small: bool = False, sort_by: Sequence[str] = ()
) -> None:
    """Directory partitions.

    By default ``rebalance`` lets AQE even out the files of a hot partition
    value instead of sending it to one task. For layouts with very many small
    partition values (``many_small``), where no single value is large, a hash
    repartition over the full shuffle width keeps the thousands of directory
    writes spread over all tasks; AQE would otherwise merge the small shuffle
    into one task that writes every directory in turn. On local and mounted disks
    the tasks then write the files through Arrow, since Hadoop starts three
    processes there for each directory with a file, to set permissions.

    ``sort_by`` orders the rows within each file. Rows that have much in common
    then lie together, which makes the files smaller, and later shuffles of them too.
    """
    if many_small:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n, *by)
    else:
        df = df.hint("rebalance", *by)
    if sort_by:
        df = df.sortWithinPartitions(*by, *sort_by)
    folder = local_folder(df.sparkSession, path) if many_small and mode == "overwrite" else None
    if folder is None:
        df.write.mode(mode).partitionBy(*by).parquet(path)
        return
    # Spark clears the folder first, and marks the table as complete only once all files are there.
    no_rows = df.limit(0)
    no_rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*by).parquet(path)
    # An empty text shares the directory of null, so they must be sorted as one value.
    named = df.withColumns({c: F.nullif(F.col(c).cast("string"), F.lit("")) for c in by})
    named.sortWithinPartitions(*by, *sort_by).mapInArrow(_partition_files(folder, by), "files long").count()
    no_rows.write.mode("append").partitionBy(*by).parquet(path)


def _partition_folder(by: Sequence[str], values: Sequence[str | None]) -> str:
    """The directory of one partition, named as Spark names it."""
    names = [re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", v) if v else NO_VALUE for v in values]
    return "/".join(f"{column}={name}" for column, name in zip(by, names))


def _partition_files(root: str, by: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a task's rows, sorted by the partition columns, to one file in each partition's directory.

    A file gets its name when it is complete. The name is the same if the task runs
    again, so that a second attempt replaces the files of the first.
    """

    def runs(batches):
        for batch in batches:
            start, rows = 0, batch.select([c for c in batch.schema.names if c not in by])
            for values, run in groupby(zip(*(batch.column(c).to_pylist() for c in by))):
                n = sum(1 for _ in run)
                yield _partition_folder(by, values), rows.slice(start, n)
                start += n

    def write(batches):
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        hidden = f".{name}-{uuid.uuid4().hex}"
        for folder, parts in groupby(runs(batches), key=lambda run: run[0]):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            _, first = next(parts)
            with pq.ParquetWriter(f"{root}/{folder}/{hidden}", first.schema, write_page_checksum=True) as file:
                file.write_batch(first)
                for _, rows in parts:
                    file.write_batch(rows)
            os.replace(f"{root}/{folder}/{hidden}", f"{root}/{folder}/{name}")
        yield from ()

    return write


def write_if_absent(df: DataFrame, path: str) -> None:
    df.write.mode("ignore").parquet(path)


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Headed CSV, every field quoted, spaces kept as they are."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_period(df: DataFrame, path: str, period_cols: Sequence[str], many_small: bool = False) -> None:
    """Add or replace the periods present in ``df``; other periods stay.
    ``many_small`` as in :func:`write_partitioned`."""
    if many_small:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *period_cols)
    else:
        df = df.hint("rebalance", *period_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*period_cols)
        .parquet(path)
    )


def replace_period(df: DataFrame, path: str, period: dict[str, object]) -> None:
    """Replace one period, named by its partition columns, by the rows of ``df``; other periods stay.

    Without rows the period is empty afterwards, which :func:`load_period`
    cannot tell from a period that isn't meant.
    """
    kinds = {field.name: float if field.dataType.typeName() in ("double", "float") else str for field in df.schema.fields}
    folder = "/".join(f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else kinds[column](value)}" for column, value in period.items())
    df.drop(*period).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{folder}")


def clear_missing_periods(df: DataFrame, path: str, periods: Sequence[dict[str, object]]) -> None:
    """Empty those of the loaded ``periods`` for which ``df`` has no row."""
    columns = list(periods[0]) if periods else []
    present = {tuple(row) for row in df.select(*columns).distinct().collect()} if periods else set()
    for period in periods:
        if tuple(period.values()) not in present:
            replace_period(df.limit(0), path, period)


def load_fact(df: DataFrame, table: str) -> None:
    """Append by column position, no deduplication."""
    df.write.insertInto(table, overwrite=False)


def load_dimension(df: DataFrame, table: str, truncate: bool = False) -> None:
    df.write.insertInto(table, overwrite=truncate)


def _ddl(spec: TableSpec, database: str, location: str) -> str:
    derived = f", {LOOKUP_KEY} bigint" if spec.bucket_column == LOOKUP_KEY else ""
    parts = [f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({spec.schema}{derived}) USING parquet"]
    if spec.partition_by:
        parts.append(f"PARTITIONED BY ({', '.join(spec.partition_by)})")
    if spec.bucket_by:
        sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
        parts.append(f"CLUSTERED BY ({spec.bucket_column}){sort} INTO {{buckets}} BUCKETS")
    parts.append(f"LOCATION '{location}'")
    return " ".join(parts)


def create_tables(
    spark: SparkSession,
    database: str,
    specs: Sequence[TableSpec],
    root: str,
    reset: bool = False,
    buckets: int | None = None,
) -> None:
    """Create ``database`` and its tables if absent; ``reset`` drops them first, with their rows."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_database(spark, database, root)
    for spec in specs:
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{spec.name}")
        spark.sql(_ddl(spec, database, f"{root}/{spec.name}").replace("{buckets}", str(n)))
        if reset:
            # Dropping leaves the files of a table with a location of its own.
            load_dimension(spark.createDataFrame([], spark.table(f"{database}.{spec.name}").schema), f"{database}.{spec.name}", truncate=True)


def create_database(spark: SparkSession, database: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_{database}.db'")


def write_query_table(
    df: DataFrame,
    database: str,
    spec: TableSpec,
    location: str,
    buckets: int | None = None,
) -> None:
    """Write a key-unique lookup table grouped by its partition key and sorted
    by its full key: bucketed on ``spec.bucket_by``, sorted on ``spec.sort_by``.
    A lookup by partition key (see :func:`look_up`) reads one bucket; the sort lets
    Parquet min/max statistics skip row groups for the clustering key."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One task writes a bucket, or several if it is large; the number of files stays near that of buckets.
    derived = [F.xxhash64(*spec.bucket_by).alias(LOOKUP_KEY)] if spec.bucket_column == LOOKUP_KEY else []
    (
        df.select(*spec.columns, *derived)
        .hint("rebalance", *spec.bucket_by)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(n, spec.bucket_column)
        .sortBy(*spec.sort_by)
        .option("path", location)
        .saveAsTable(f"{database}.{spec.name}")
    )


def look_up(table: DataFrame, spec: TableSpec, **key) -> DataFrame:
    """The rows of a table written by :func:`write_query_table` with these values in its bucket columns."""
    kinds = {field.name: field.dataType for field in spec.struct.fields}
    values = {name: F.lit(key[name]).cast(kinds[name]) for name in spec.bucket_by}
    if spec.bucket_column == LOOKUP_KEY:
        table = table.where(F.col(LOOKUP_KEY) == F.xxhash64(*values.values()))
    for name, value in values.items():
        table = table.where(F.col(name) == value)
    return table.select(*spec.columns)


def write_distributed(
    df: DataFrame,
    database: str,
    name: str,
    location: str,
    dist_key: Sequence[str] = (),
    sort_key: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Co-locate rows by ``dist_key`` (bucketed table) or, with no key, write
    a small table plainly; small tables are broadcast at join time instead of
    being copied to every node."""
    spark = df.sparkSession
    if dist_key:
        df = df.hint("rebalance", *dist_key)  # splits a bucket with a popular or null key over tasks
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if dist_key:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = writer.bucketBy(n, *dist_key)
        if sort_key:
            writer = writer.sortBy(*sort_key)
    create_database(spark, database, location.rsplit("/", 1)[0])
    writer.saveAsTable(f"{database}.{name}")


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Read Parquet back, partition columns included; with a spec, under its
    declared schema and column order."""
    if spec is None:
        return spark.read.parquet(path)
    return spark.read.schema(spec.struct).parquet(path).select(*spec.columns)


def read_small_partitions(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table of very many partitions, as :func:`read_table` does.

    The time in which Spark finds partitions by itself grows with the square of their
    number. So it only lists the files here, and the partition columns come from their paths.
    """
    stored = StructType([field for field in spec.struct.fields if field.name not in spec.partition_by])
    rows = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(path)
    folders = "".join(f"/{column}=([^/]*)" for column in spec.partition_by) + "/[^/]*$"
    values = {}
    for k, column in enumerate(spec.partition_by, 1):
        name = F.regexp_extract("_metadata.file_path", folders, k)
        for _ in range(2):  # quoted as a directory's name, and again as part of a URI
            name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        values[column] = F.nullif(name, F.lit(NO_VALUE)).cast(spec.struct[column].dataType)
    return rows.withColumns(values).select(*spec.columns)
