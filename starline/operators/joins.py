"""Joins between plays, song records and code tables.

No join here names a physical strategy. That is left to AQE, which turns a
join into a broadcast only when the runtime size of a side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed
partitions of a sort-merge join (popular songs are hot keys on the play side).

Play-side columns: ``song``, ``artist``, ``length``. Song-side columns:
``title``, ``artist_name`` (or ``name`` in the catalog), ``duration``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def song_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's attributes (inner join on artist_id)."""
    return songs.join(artists, "artist_id", "inner")


def match_first(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play: the lowest song_id with equal title, artist name and
    duration, or null ids when there is none."""
    best = catalog.groupBy(
        F.col("title").alias("_m_title"), F.col("name").alias("_m_name"), F.col("duration").alias("_m_dur")
    ).agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
    cond = (
        (plays["song"] == best["_m_title"])
        & (plays["artist"] == best["_m_name"])
        & (plays["length"] == best["_m_dur"])
    )
    return (
        plays.join(best, cond, "left")
        .withColumn("song_id", F.col("_m.song_id"))
        .withColumn("artist_id", F.col("_m.artist_id"))
        .drop("_m_title", "_m_name", "_m_dur", "_m")
    )


def _song_side(songs: DataFrame, extra: list[str]) -> DataFrame:
    keep = ["song_id", "artist_id", "title", "artist_name", *extra]
    return songs.select(*[F.col(c).alias(f"_s_{c}") for c in dict.fromkeys(keep)])


def _finish(joined: DataFrame, extra: list[str]) -> DataFrame:
    out = joined.withColumn("song_id", F.col("_s_song_id")).withColumn("artist_id", F.col("_s_artist_id"))
    drop = [f"_s_{c}" for c in dict.fromkeys(["song_id", "artist_id", "title", "artist_name", *extra])]
    return out.drop(*drop)


def match_title_artist(plays: DataFrame, songs: DataFrame, how: str = "left", extra: list[str] | None = None) -> DataFrame:
    """Join on title and artist name. Each matching song record gives a row,
    so catalog duplicates multiply plays; ``how='inner'`` drops misses."""
    extra = extra or []
    s = _song_side(songs, extra)
    cond = (plays["song"] == s["_s_title"]) & (plays["artist"] == s["_s_artist_name"])
    d = plays.join(s, cond, how)
    for c in extra:
        d = d.withColumn(f"song_{c}", F.col(f"_s_{c}"))
    return _finish(d, extra)


def match_inner(plays: DataFrame, songs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return match_title_artist(plays, songs, "inner", extra)


def match_rounded_duration(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join on title, artist name and duration rounded to whole seconds
    (halves away from zero) on both sides."""
    s = songs.select(
        F.col("song_id").alias("_s_song_id"),
        F.col("artist_id").alias("_s_artist_id"),
        F.col("title").alias("_s_title"),
        F.col("artist_name").alias("_s_artist_name"),
        F.round(F.col("duration"), 0).alias("_s_secs"),
    )
    cond = (
        (plays["song"] == s["_s_title"])
        & (plays["artist"] == s["_s_artist_name"])
        & (F.round(plays["length"], 0) == s["_s_secs"])
    )
    return _finish(plays.join(s, cond, "left"), ["secs"])
