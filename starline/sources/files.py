"""Readers for raw file trees.

All readers take a declared schema where the format allows it, so that no
inference pass reads the data twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_tree(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Every ``*.json`` file at any depth below ``path``, one object per line."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(path)
    )


def read_json_glob(spark: SparkSession, pattern: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON files matching a glob such as ``log_data/*/*/*.json``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(pattern)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Headed CSV, all strings unless a schema is given or ``infer`` is set."""
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_tree(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """Headed CSV files at any depth, read by position into ``schema``; each
    file's header is skipped, duplicates are kept. ``multiline`` allows line
    breaks inside quoted fields, at the cost of reading each file in one task."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword argument visible as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
