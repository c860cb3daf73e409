"""What the plays suggest: catalog songs meant by misspelt ones, and songs to play next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.operators.similarity import plain, similar_texts
from starline.session import freeze

#: Chance that a walk goes on at each step instead of returning to its start.
GOES_ON = 0.85


def match_suggestions(unmatched: DataFrame, catalog: DataFrame, least: float = 0.5) -> DataFrame:
    """Catalog songs whose title and artist each resemble those of a played song that has no match.

    ``unmatched`` has song, artist and plays. Artists are compared first, once each however many
    songs they have, and then titles, only with those of artists found alike; ``likeness`` is the
    smaller of the two.
    """
    played = unmatched.select("song", "artist", "plays", plain(F.col("song")).alias("_title"), plain(F.col("artist")).alias("_name"))
    songs = catalog.select("song_id", "title", F.col("name").alias("artist_name"), plain(F.col("title")).alias("_like_title"), plain(F.col("name")).alias("_like_name"))
    names = freeze(similar_texts(played.select("_name"), songs.select("_like_name"), least).toDF("_name", "_like_name", "_by_name"))
    played = played.join(names, "_name")
    titles = similar_texts(played.select("_like_name", "_title"), songs.select("_like_name", "_like_title"), least, within=["_like_name"]).toDF("_like_name", "_title", "_like_title", "_by_title")
    found = played.join(titles, ["_like_name", "_title"]).join(songs, ["_like_name", "_like_title"])
    return found.select("song", "artist", "plays", "song_id", "title", "artist_name", F.least("_by_title", "_by_name").alias("likeness"))


def songs_near(songplays: DataFrame, start: str, tolerance: float = 1e-4) -> DataFrame:
    """(song_id, score) of all songs that listeners connect with ``start``, itself included.

    A walker at a song or user picks one of its plays and goes to the other end, or with a chance
    of 15 percent back to the start. The score is the share of steps spent at a song in the long
    run. Each round moves all scores two steps on, from songs by way of their users, and combines
    the last two rounds (Chebyshev's method), which leaves a third of the error. It ends when no
    score changes by more than ``tolerance`` of itself and no new song was reached.
    """
    plays = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    of_song = plays.groupBy("song_id").agg(F.sum("n").alias("song_n"))
    of_user = plays.groupBy("user_id").agg(F.sum("n").alias("user_n"))
    edges = freeze(plays.join(of_song, "song_id").join(of_user, "user_id").select("song_id", "user_id", (F.col("n") / F.col("song_n")).alias("to_user"), (F.col("n") / F.col("user_n")).alias("to_song")))

    two_steps = GOES_ON**2
    spread = two_steps / (2 - two_steps)
    weight, reached = 1.0, 0
    home = F.when(F.col("song_id") == start, 1 - GOES_ON).otherwise(0.0)
    scores = edges.where(F.col("song_id") == start).select("song_id", F.lit(0.0).alias("before"), F.lit(1 - GOES_ON).alias("score")).distinct()
    while True:
        users = edges.join(scores, "song_id").groupBy("user_id").agg(F.sum(F.col("score") * F.col("to_user")).alias("score"))
        moved = edges.join(users, "user_id").groupBy("song_id").agg((two_steps * F.sum(F.col("score") * F.col("to_song"))).alias("moved"))
        weight = 1 / (1 - spread**2 * weight / (2 if weight == 1 else 4))
        score, before = (F.coalesce(name, F.lit(0.0)) for name in ("score", "before"))
        change = 2 / (2 - two_steps) * (F.col("moved") + home - score)
        # Whoever was reached stays in ``moved``, as a song's users lead back to it.
        following = moved.join(scores, "song_id", "left").select("song_id", score.alias("before"), (weight * (change + score - before) + before).alias("score"))
        scores = freeze(following)
        changed, count = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score")), F.count(F.lit(1))).first()
        if count == reached and (not count or changed <= tolerance):
            return scores.select("song_id", "score")
        reached = count


def songs_to_play_next(songplays: DataFrame, catalog: DataFrame, start: str | None = None) -> DataFrame:
    """The other songs that a walk from ``start`` reaches, with titles, artists and scores.

    Without ``start``, the song with most plays, the lowest id on a tie.
    """
    if start is None:
        most = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").count().orderBy(F.desc("count"), "song_id").first()
        start = most[0] if most else ""
    near = songs_near(songplays, start).where(F.col("song_id") != start)
    return near.join(catalog, "song_id").select("song_id", "title", F.col("name").alias("artist_name"), "score")
