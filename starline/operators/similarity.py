"""Find texts that resemble each other, without comparing all pairs.

A text's pieces are its distinct runs of three characters. Two texts whose pieces overlap
enough must share one of each other's rarest pieces, so only texts that do are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.session import freeze


def plain(text: Column) -> Column:
    """A text in lower case without outer spaces; null if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def pieces(text: Column) -> Column:
    """The distinct runs of three characters of a text that isn't empty, with a space put at each end.

    Each is a number that holds its three code points of 21 bits, since numbers are quick to compare."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))

    def code(i: Column) -> Column:
        return F.ascii(F.substring(padded, i, F.lit(1))).cast("bigint")

    runs = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: code(i) * (1 << 42) + code(i + 1) * (1 << 21) + code(i + 2))
    return F.array_distinct(runs)


def similar_texts(left: DataFrame, right: DataFrame, least: float, within: Sequence[str] = ()) -> DataFrame:
    """(*within, left, right, likeness): the pairs of a text from each side that are alike by ``least`` or more.

    Likeness is the number of shared pieces as a part of all pieces that two texts have. Both
    tables have the columns ``within``, in which a pair must agree, and then one of texts as
    :func:`plain` makes them; nulls are left out and repeated rows count once.

    Of a text with n pieces, the n - ceil(least * n) + 1 rarest ones are looked up: whoever
    shares none of these can't share enough of the others. Nor can a pair whose first shared
    piece comes too late in either text. Only the pieces of the pairs left are compared.
    """
    within = list(within)
    sides = [side.toDF(*within, "text").where(F.col("text").isNotNull()).distinct() for side in (left, right)]
    texts = sides[0].select("text").union(sides[1].select("text")).distinct()
    rows = texts.select("text", F.explode(pieces(F.col("text"))).alias("piece"))
    spread = rows.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ordered = rows.join(spread, "piece").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("n", "piece")))["piece"].alias("all"))
    ordered = freeze(ordered)  # both sides look up their texts in it
    size = F.size("all")
    # A hair less than the product, so that rounding never leaves out a piece.
    needed = F.greatest(F.lit(1), F.ceil(least * size - 1e-9).cast("int"))
    # A fixed number of tasks: the tables are small for the work that their pairs make.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def of(side: str, rows: DataFrame) -> DataFrame:
        rare = rows.join(ordered, "text").select(*within, F.col("text").alias(side), F.col("all").alias(f"{side}_all"), F.posexplode(F.slice("all", F.lit(1), size - needed + 1)).alias(f"{side}_at", "piece"))
        return rare.repartition(tasks, *within, "piece")

    sizes = F.size("left_all"), F.size("right_all")
    enough = least / (1 + least) * (sizes[0] + sizes[1]) - 1e-9
    in_reach = F.least(sizes[0] - F.col("left_at"), sizes[1] - F.col("right_at")) >= enough
    shared = F.array_intersect("left_all", "right_all")
    # A pair meets at each rare piece that it shares, and counts at the first.
    pairs = of("left", sides[0]).join(of("right", sides[1]), [*within, "piece"]).where(in_reach & (F.size(shared) >= enough) & (F.get(shared, F.lit(0)) == F.col("piece")))
    likeness = F.size(shared) / (sizes[0] + sizes[1] - F.size(shared))
    return pairs.select(*within, "left", "right", likeness.alias("likeness")).where(F.col("likeness") >= least)
