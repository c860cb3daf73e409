"""Distinct listeners over any days, from one small stored summary a day.

A summary is a sketch of the day's user ids (HyperLogLog) of at most a few kilobytes. Summaries
merge, so that a user who listens on several days counts once; a new day is one more summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.operators.sinks import load_period

#: 2 ** 14 registers: the usual error is 0.8 percent of a count, and one over 3 percent all but impossible.
PRECISION = 14


def store_days(songplays: DataFrame, path: str) -> None:
    """Add the summaries of the days that ``songplays`` has, or replace them; other days stay."""
    days = songplays.where(F.col("start_time").isNotNull()).groupBy(F.to_date("start_time").alias("day"))
    load_period(days.agg(F.hll_sketch_agg("user_id", PRECISION).alias("users")), path, ["day"], many_small=True)


def listeners_between(days: DataFrame, first: dt.date, last: dt.date) -> float:
    """Distinct listeners from the ``first`` day to the ``last``, both included."""
    merged = days.where(F.col("day").between(F.lit(first), F.lit(last))).agg(F.hll_union_agg("users").alias("users"))
    return float(merged.select(F.coalesce(F.hll_sketch_estimate("users"), F.lit(0))).first()[0])


def trailing_listeners(days: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each stored day the distinct listeners of the so many days that end with it.

    Each summary goes to the days whose ranges it lies in, at most the longest length.
    """
    longest = max(lengths)
    sent = days.select("users", F.posexplode(F.sequence("day", F.date_add("day", longest - 1))).alias("back", "day"))

    def merged(length: int) -> Column:
        users = F.hll_union_agg(F.when(F.col("back") < length, F.col("users")))
        return F.coalesce(F.hll_sketch_estimate(users), F.lit(0)).cast("double").alias(f"listeners_{length}")

    return sent.join(days.select("day"), "day").groupBy("day").agg(*map(merged, lengths))
