"""SAS day numbers.

Arrival and departure dates are stored as days since 1960-01-01 in doubles.
Day 0 is 1960-01-01 (not missing); null and NaN are missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def from_sas_date(c) -> Column:
    days = F.floor(nan_to_null(c)).cast("int")
    return F.date_add(F.lit("1960-01-01").cast("date"), days)
