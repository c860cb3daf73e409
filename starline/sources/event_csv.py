"""Daily event CSV files.

Each input row is one whole file (path, body). A body is headed,
comma-separated UTF-8 text with double-quote quoting; quoted fields may hold
commas, doubled quotes and line breaks, lines end in LF or CRLF and a file may
start with a byte-order mark. Because a record can span lines, files are
split into records inside one task per file with Python's ``csv`` module
(Arrow-batched through ``mapInPandas``); files are spread over tasks by a hash
of their path. Everything after that is plain Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the daily event files, in file order.
EVENT_COLUMNS = [
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userId",
]

# The eleven columns kept in the extract, in extract order.
EXTRACT_COLUMNS = [
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
]

RECORD_SCHEMA = "path string, record_no int, " + ", ".join(f"{c} string" for c in EVENT_COLUMNS)


def event_records(event_files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per data record of every file: path, record_no and the 17
    columns as text exactly as written ('' becomes null)."""
    spark = event_files.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = event_files.select("path", "body").repartition(n, "path")
    columns = list(EVENT_COLUMNS)

    # Defined here so that it is shipped to the workers by value.
    def _split_records(batches):
        import csv
        import io

        import pandas as pd

        csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
        cols = ["path", "record_no", *columns]
        for pdf in batches:
            for path, body in zip(pdf["path"], pdf["body"]):
                if body is None:
                    continue
                if body.startswith("\ufeff"):
                    body = body[1:]
                reader = csv.reader(io.StringIO(body, newline=""))
                header = next(reader, None)
                if header is None:
                    continue
                where = {name: i for i, name in enumerate(header)}
                rows, pos = [], 0
                for rec in reader:
                    if not rec:
                        continue
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=cols)
                        rows = []
                    values = []
                    for c in columns:
                        i = where.get(c)
                        v = rec[i] if i is not None and i < len(rec) else None
                        values.append(None if v == "" else v)
                    rows.append((path, pos, *values))
                    pos += 1
                yield pd.DataFrame(rows, columns=cols)

    return files.mapInPandas(_split_records, RECORD_SCHEMA)


def event_csv_extract(event_files: DataFrame, keep_position: bool = False) -> DataFrame:
    """Records whose artist is not empty (space-only artists are kept), as
    the eleven extract columns."""
    recs = event_records(event_files).where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    cols = ["path", "record_no", "ts", *EXTRACT_COLUMNS] if keep_position else EXTRACT_COLUMNS
    return recs.select(*cols)
