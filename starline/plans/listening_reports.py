"""Reports over listening events and the song catalog.

They count in stages, so that a song, hour or user with a large share of all
events costs partial counts and never one sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.text import is_decimal_integer
from starline.functions.time import floor_div, from_epoch_ms
from starline.operators.joins import match_first
from starline.operators.sequence import with_sequence_id
from starline.plans import music as M

HOUR_MS = 3_600_000
#: Over the music star's tables by name: plays in all, by level, by level and gender, and by these and weekday.
PLAYS_WITH_SUBTOTALS = """
SELECT element_at(array('all', 'level', 'gender', 'weekday'), 4 - bit_count(grouping_id())) AS grain,
       p.level, u.gender, t.weekday, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM songplays p LEFT JOIN users u ON p.user_id = u.user_id LEFT JOIN time t ON p.start_time = t.start_time
GROUP BY GROUPING SETS ((), (p.level), (p.level, u.gender), (p.level, u.gender, t.weekday))
"""


def plays_by_hour(songplays: DataFrame) -> DataFrame:
    """Plays, those with a song id and distinct users by the hour in which plays started."""
    hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start")
    return songplays.where(F.col("start_time").isNotNull()).groupBy(hour).agg(
        F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched"), F.count_distinct("user_id").alias("users")
    )


def song_plays(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Every row of songs with its song id's plays and distinct listeners, 0 without any.

    If both tables are stored in the same buckets of song ids, neither the counts nor the join shuffle.
    """
    by_user = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = by_user.groupBy("song_id").agg(F.sum("n").alias("plays"), F.count("user_id").alias("listeners"))
    none = F.lit(0).cast("bigint")
    return songs.join(counts, "song_id", "left").select("song_id", "title", "artist_id", F.coalesce("plays", none).alias("plays"), F.coalesce("listeners", none).alias("listeners"))


def song_charts_weekly(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every song played in a week, ranked by plays, then listeners, then song id.

    Weeks begin on Monday. Ranks are positions in one distributed order of all
    weeks, less those of the weeks before.
    """
    week = F.date_trunc("week", "start_time").cast("date").alias("week_start")
    counts = songplays.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull()).groupBy(week, "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    placed = with_sequence_id(counts, "_place", ["week_start", -F.col("plays"), -F.col("listeners"), "song_id"])
    first = placed.groupBy("week_start").agg(F.min("_place").alias("_first"))
    songs = catalog.select("song_id", "title", F.col("name").alias("artist_name"))
    return placed.join(first, "week_start").join(songs, "song_id").select(
        "week_start", (F.col("_place") - F.col("_first") + 1).cast("int").alias("rank"), "song_id", "title", "artist_name", "plays", "listeners"
    )


def unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played songs that the catalog match misses, by song and artist as logged, with the reason.

    ``length``: the catalog has title and artist, only the duration differs.
    ``spelling``: it has them but for case and outer spaces. Else ``not_in_catalog``.
    """
    missed = match_first(M.plays(events), catalog).where(F.col("song_id").isNull())
    counts = missed.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))

    def plain(name: str):
        return F.lower(F.trim(F.col(name)))

    exact = catalog.select(F.col("title").alias("song"), F.col("name").alias("artist"), F.lit(True).alias("_exact")).distinct()
    loose = catalog.select(plain("title").alias("_song"), plain("name").alias("_artist"), F.lit(True).alias("_loose")).distinct()
    found = counts.withColumns({"_song": plain("song"), "_artist": plain("artist")})
    found = found.join(exact, ["song", "artist"], "left").join(loose, ["_song", "_artist"], "left")
    reason = F.when(F.col("_exact"), "length").when(F.col("_loose"), "spelling").otherwise("not_in_catalog")
    return found.select("song", "artist", "plays", reason.alias("reason"))


def user_level_history(events: DataFrame) -> DataFrame:
    """One row for each unbroken period of a user's subscription level, from events of any page.

    Runs of one level are found within each user's hours first. Only these
    runs are then put in order per user, however many events they stand for.
    """
    known = M.distinct_lines(events.where(is_decimal_integer("userId")).select("userId", "level", *M.EVENT_ORDER))
    rows = known.select(
        F.col("userId").cast("bigint").alias("user_id"), "level", F.struct(*M.EVENT_ORDER).alias("at"), floor_div("ts", HOUR_MS).alias("_hour"), F.lit(1).alias("n")
    )

    def runs(df: DataFrame, *keys: str) -> DataFrame:
        """Join neighbours of one level, in the order of their first event, within each key."""
        by_time = Window.partitionBy(*keys).orderBy("at")
        # A struct tells a null level from the lack of an earlier row.
        changed = ~F.struct("level").eqNullSafe(F.lag(F.struct("level")).over(by_time))
        numbered = df.withColumn("_changed", changed.cast("int")).withColumn("period", F.sum("_changed").over(by_time))
        return numbered.groupBy(*keys, "period").agg(F.first("level").alias("level"), F.min("at").alias("at"), F.sum("n").alias("n"))

    periods = runs(runs(rows, "user_id", "_hour").drop("period"), "user_id")
    start = from_epoch_ms("at.ts")
    return periods.select(
        "user_id",
        F.col("period").cast("int").alias("period"),
        "level",
        start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("user_id").orderBy("period")).alias("valid_to"),
        F.col("n").alias("events"),
    )
