"""Song metadata files: staging and quarantine.

A song file holds one JSON object per line (usually one line). Files whose
path does not end in ``.json`` (checksums and the like) are skipped. Each
non-empty line is a candidate record; non-objects and records without a
``song_id`` go to quarantine with the file path and 0-based line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.sources.json_lines import stage_json

# The song record's keys and their staged types.
SONG_FIELDS = [
    ("song_id", "string"),
    ("title", "string"),
    ("artist_id", "string"),
    ("artist_name", "string"),
    ("artist_location", "string"),
    ("artist_latitude", "double"),
    ("artist_longitude", "double"),
    ("num_songs", "int"),
    ("duration", "double"),
    ("year", "int"),
]
SONG_COLUMNS = [n for n, _ in SONG_FIELDS]


def song_lines(song_files: DataFrame) -> DataFrame:
    """(path, line, raw) for every non-empty line of every ``.json`` file."""
    return (
        song_files.where(F.col("path").endswith(".json"))
        .select("path", F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("line", "raw"))
        .where(F.col("raw") != "")
    )


def parse_song_files(song_files: DataFrame) -> DataFrame:
    return stage_json(song_lines(song_files), ("path", "line"), SONG_FIELDS, ("song_id",), "no_song_id")


def staged_songs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("path", "line", *SONG_COLUMNS)


def quarantined_songs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "line", "raw", "reason")


def stage_song_files(song_files: DataFrame) -> DataFrame:
    return staged_songs(parse_song_files(song_files))


def song_quarantine(song_files: DataFrame) -> DataFrame:
    return quarantined_songs(parse_song_files(song_files))
