"""Column expressions: time, keys, SAS dates and text rules."""

from starline.functions.keys import hash_key, row_fingerprint, with_unique_id, with_unique_id_after
from starline.functions.sas import from_sas_date, nan_to_null
from starline.functions.text import conform, empty_to_null, is_decimal_integer, strip_blanks, to_type, unquote
from starline.functions.time import (
    MONDAY_0,
    SUNDAY_0,
    SUNDAY_1,
    calendar_columns,
    floor_div,
    format_timestamp,
    from_epoch_ms,
    from_epoch_ms_seconds,
    weekday_number,
)

__all__ = [
    "MONDAY_0",
    "SUNDAY_0",
    "SUNDAY_1",
    "calendar_columns",
    "conform",
    "empty_to_null",
    "floor_div",
    "format_timestamp",
    "from_epoch_ms",
    "from_epoch_ms_seconds",
    "from_sas_date",
    "hash_key",
    "is_decimal_integer",
    "nan_to_null",
    "row_fingerprint",
    "strip_blanks",
    "to_type",
    "unquote",
    "weekday_number",
    "with_unique_id",
    "with_unique_id_after",
]
