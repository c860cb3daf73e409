"""Which columns a delivery has and what they hold, taken from the data alone.

A column's type is the narrowest that fits all of its filled values: bigint for whole 64-bit
numbers written without a point or exponent, double for other numbers, else string.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE, NUMBER, TEXT = 0, 1, 2
CSV_FIELD_LIMIT = 2**31 - 1


def _summary(cells: DataFrame) -> DataFrame:
    """(column_name, type, filled) from (column_name, kind), one row a cell; kind is null if it isn't filled."""
    widest = F.coalesce(F.max("kind"), F.lit(TEXT))
    kind = F.when(widest == WHOLE, "bigint").when(widest == NUMBER, "double").otherwise("string")
    return cells.groupBy("column_name").agg(kind.alias("type"), F.count("kind").alias("filled"))


def _written_kind(text: Column) -> Column:
    """The kind of a value written as text; null for an empty one."""
    whole = text.rlike(r"^[+-]?\d+$") & text.try_cast("bigint").isNotNull()
    number = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(text != "", F.when(whole, WHOLE).when(number, NUMBER).otherwise(TEXT))


def json_columns(lines: DataFrame) -> DataFrame:
    """The keys of all lines (column ``raw``) that hold one JSON object; a quoted number is text."""
    parsed = lines.select(F.try_parse_json("raw").alias("v")).where(F.schema_of_variant("v").startswith("OBJECT"))
    kind = F.schema_of_variant("value")
    cell = F.when(kind != "VOID", F.when(kind == "BIGINT", WHOLE).when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), NUMBER).otherwise(TEXT))
    fields = parsed.lateralJoin(parsed.sparkSession.tvf.variant_explode(F.col("v").outer()))
    return _summary(fields.select(F.col("key").alias("column_name"), cell.alias("kind")))


def csv_columns(files: DataFrame) -> DataFrame:
    """The header names of all CSV files (column ``body``), whose fields may be quoted and hold line breaks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(CSV_FIELD_LIMIT)
        for batch in batches:
            for body in batch["body"]:
                records = csv.reader(io.StringIO((body.as_py() or "").removeprefix("﻿"), newline=""))
                header = next(records, [])
                cells = [(name, "") for name in header]  # so that columns without a value appear
                for record in records:
                    cells += zip(header, record, strict=False)
                    if len(cells) > 100_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*cells, strict=True)], ["column_name", "value"])
                        cells = []
                if cells:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*cells, strict=True)], ["column_name", "value"])

    cells = files.select("body").mapInArrow(run, "column_name string, value string")
    return _summary(cells.select("column_name", _written_kind(F.col("value")).alias("kind")))


def delimited_columns(lines: DataFrame, separator: str = ";") -> DataFrame:
    """The header names of plain delimited text given by lines (``line_no`` from 1, ``raw``)."""
    fields = lines.select("line_no", F.split(F.regexp_replace("raw", r"\r$", ""), F.concat(F.lit(r"\Q"), F.lit(separator), F.lit(r"\E"))).alias("fields"))
    header = fields.where(F.col("line_no") == 1).first()
    names = F.array(*map(F.lit, header.fields if header else [])).cast("array<string>")
    # The header's own row stands for columns without a value.
    values = fields.select(F.explode(F.arrays_zip(names.alias("name"), F.when(F.col("line_no") != 1, F.col("fields")).alias("value"))).alias("c")).where(F.col("c.name").isNotNull())
    return _summary(values.select(F.col("c.name").alias("column_name"), _written_kind(F.col("c.value")).alias("kind")))
