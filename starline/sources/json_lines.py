"""JSON-lines staging with a declared schema.

Each line is parsed with ``from_json`` against the declared field names, all
read as text (so a quoted ``"7"`` and a bare ``7`` both arrive as ``'7'``), and
then converted with ``try_cast`` so that an unconvertible value is null
instead of a failed job. Field names match exactly and case-sensitively.

A line is a JSON object only if it parses without a corrupt-record marker,
is, trimmed, ``{ ... }`` and makes one element of an array that goes on after
it - ``from_json`` alone accepts trailing junk and a second object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starline.functions.text import to_type

_CORRUPT = "_corrupt_record"
_OBJECT_SHAPE = r"^\s*\{[\s\S]*\}\s*$"


def text_schema(fields: Sequence[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, StringType()) for n, _ in fields] + [StructField(_CORRUPT, StringType())])


def parse_object(raw: Column, fields: Sequence[tuple[str, str]]) -> Column:
    return F.from_json(raw, text_schema(fields), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})


def is_object(raw: Column, parsed: Column) -> Column:
    listed = F.from_json(F.concat(F.lit("["), raw, F.lit(', "end"]')), "array<string>", {"allowSingleQuotes": "false"})
    single = (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == "end")
    return F.coalesce(
        parsed.isNotNull() & parsed.getField(_CORRUPT).isNull() & raw.rlike(_OBJECT_SHAPE) & single, F.lit(False)
    )


def typed_fields(parsed: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    return [to_type(parsed.getField(n), t).alias(n) for n, t in fields]


def stage_json(
    lines: DataFrame,
    keys: Sequence[str],
    fields: Sequence[tuple[str, str]],
    required: Sequence[str],
    missing_reason: str,
    raw_col: str = "raw",
) -> DataFrame:
    """Parse ``raw`` once; return ``keys``, the typed ``fields``, ``raw`` and
    ``reason`` (null for a staged row, 'not_json' or ``missing_reason``)."""
    raw = F.col(raw_col)
    parsed = lines.withColumn("_p", parse_object(raw, fields))
    ok = is_object(raw, F.col("_p"))
    typed = parsed.select(*[F.col(k) for k in keys], raw.alias("raw"), ok.alias("_ok"), *typed_fields(F.col("_p"), fields))
    have_all = F.lit(True)
    for r in required:
        have_all = have_all & F.col(r).isNotNull()
    reason = F.when(~F.col("_ok"), F.lit("not_json")).when(~have_all, F.lit(missing_reason))
    return typed.withColumn("reason", reason).drop("_ok")


def stage_json_paths(
    lines: DataFrame,
    keys: Sequence[str],
    json_paths: Sequence[str],
    fields: Sequence[tuple[str, str]],
    raw_col: str = "raw",
) -> DataFrame:
    """Bulk load in which the i-th JSONPath fills the i-th field.

    Non-object lines are dropped; an unresolved path gives null. Paths are
    case-sensitive, as JSON keys are.
    """
    if len(json_paths) != len(fields):
        raise ValueError(f"{len(json_paths)} paths for {len(fields)} columns")
    raw = F.col(raw_col)
    probe = F.from_json(raw, StructType([StructField(_CORRUPT, StringType())]), {"columnNameOfCorruptRecord": _CORRUPT})
    ok = is_object(raw, probe)
    cols = [to_type(F.get_json_object(raw, p), t).alias(n) for p, (n, t) in zip(json_paths, fields)]
    return lines.where(ok).select(*[F.col(k) for k in keys], *cols)
