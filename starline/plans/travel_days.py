"""Travel by the day: who is in the country, and the weather to expect on arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.operators.asof import join_latest
from starline.plans.travel import label_city, with_port_label


def visitors_present(info: DataFrame, year: int) -> DataFrame:
    """For each day of a year the stays that begin, end and last, and those without a known end.

    A stay adds one where it begins and takes one away after it ends; running sums over the days
    give those in between. What happened before the year counts on the day before it, so that
    there are never more than 367 rows to sum up. A departure before the arrival counts as none.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    left = F.when(F.col("departure_date") >= F.col("arrive_date"), F.col("departure_date"))
    stays = info.where(F.col("arrive_date").isNotNull()).select("arrive_date", left.alias("left"))
    came = F.struct(F.col("arrive_date").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed"), F.col("left").isNull().cast("int").alias("undated"))
    went = F.struct(F.col("left").alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed"), F.lit(0).alias("undated"))
    events = stays.select(F.inline(F.array(came, went))).where(F.col("day") <= F.lit(last))
    counts = events.groupBy(F.greatest("day", F.date_sub(F.lit(first), 1)).alias("day")).agg(*(F.sum(c).alias(c) for c in ("arrived", "departed", "undated")))
    calendar = info.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(F.lit(first), 1), F.lit(last))).alias("day"))
    days = calendar.join(counts, "day", "left").na.fill(0)

    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    undated = F.sum("undated").over(so_far)
    present = F.sum("arrived").over(so_far) - undated - F.coalesce(F.sum("departed").over(before), F.lit(0))
    return days.select("day", "arrived", "departed", present.alias("present"), undated.alias("undated")).where(F.col("day") >= F.lit(first))


def arrival_temperatures(info: DataFrame, ports: DataFrame, temperature: DataFrame) -> DataFrame:
    """Arrivals by city and day, with the city's latest reading for that month of the year.

    Readings of one date are averaged. A city without a reading up to the day keeps its row.
    """
    landed = with_port_label(info.where(F.col("arrive_date").isNotNull()).select("city_code", "arrive_date"), ports)
    arrivals = landed.groupBy(label_city(F.col("_label")).alias("city"), "arrive_date").agg(F.count(F.lit(1)).alias("arrivals"))
    known = temperature.where(F.col("avg_temp").isNotNull() & ~F.isnan("avg_temp") & F.col("dt").isNotNull())
    readings = known.groupBy(F.upper("city").alias("city"), F.col("dt").alias("reading_date")).agg(F.avg("avg_temp").alias("avg_temp"))
    found = join_latest(
        arrivals.withColumn("season", F.month("arrive_date")), readings.withColumn("season", F.month("reading_date")), ["city", "season"], "arrive_date", "reading_date"
    )
    return found.select("city", "arrive_date", "arrivals", "reading_date", "avg_temp")
