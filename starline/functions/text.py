"""Text rules and type conformance.

``conform`` casts columns to a table's declared types the way a loader does:
an empty string is null for non-text targets and unconvertible text becomes
null instead of failing the job (ANSI casts raise, ``try_cast`` does not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

DECIMAL_INTEGER = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_integer(c) -> Column:
    """True for text made only of decimal digits ('' and null are not)."""
    return F.coalesce(_col(c).rlike(DECIMAL_INTEGER), F.lit(False))


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def to_type(c, type_name: str) -> Column:
    """Text to ``type_name``: '' and unconvertible values give null."""
    c = _col(c)
    if type_name == "string":
        return c.cast("string")
    return empty_to_null(c.cast("string")).try_cast(type_name)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` cast to their declared types."""
    out = []
    for field in schema.fields:
        src = F.col(field.name)
        if isinstance(field.dataType, StringType):
            out.append(src.cast("string").alias(field.name))
        else:
            src_type = df.schema[field.name].dataType
            if isinstance(src_type, StringType):
                out.append(to_type(src, field.dataType.simpleString()).alias(field.name))
            else:
                out.append(src.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def strip_blanks(c) -> Column:
    """Trim spaces and tabs on both sides."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def unquote(c) -> Column:
    """Remove one pair of surrounding single quotes; a doubled quote becomes one."""
    body = F.regexp_replace(_col(c), r"^'(.*)'$", "$1")
    return F.replace(body, F.lit("''"), F.lit("'"))
