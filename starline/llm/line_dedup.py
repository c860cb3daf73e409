"""Lines that many documents share, dropped everywhere but in one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.session import freeze

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z as a-z."""
    line = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def dropped_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(id, lines array<int>): the positions of lines to drop, for documents that lose any.

    A key of ``min_chars`` code points or more that ``min_docs`` documents or more have loses
    its lines in all but the one of largest id. Keys count as equal if 128 bits of hashes are.
    """
    lines = docs.select(F.col(f"`{id_column}`").alias("id"), F.posexplode(F.split(f"`{text_column}`", "\n")).alias("position", "line"))
    keyed = lines.filter("id is not null").select("id", "position", line_key(F.col("line")).alias("key")).filter(F.length("key") >= min_chars)
    hashed = freeze(keyed.select("id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")))
    # First once per document, so that a line repeated in one document counts once.
    shared = hashed.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one")).groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
    # Stored, so that the join deals its rows anew and can split those of a very common line.
    shared = freeze(shared.filter(F.col("n") >= min_docs))
    found = hashed.join(shared, ["h1", "h2"]).filter("id <> keeper")
    return found.groupBy("id").agg(F.collect_set("position").alias("lines"))


def without_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents without shared lines, and how many lines they had and lost (n_lines, n_dropped).

    The lines that stay are joined in order. A document that loses none keeps its text as it is:
    null stays null, and counts as one empty line. Rows with a null id keep all lines and don't
    count; rows that repeat an id must have one text. Other columns pass, but for those named
    n_lines and n_dropped, which are replaced.
    """
    drops = dropped_lines(docs, id_column, text_column, min_chars, min_docs).select(F.col("id").alias("__id"), F.col("lines").alias("__drop"))
    docs = docs.drop("n_lines", "n_dropped")
    text = F.col(f"`{text_column}`")
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), F.col("__drop"))
    rest = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))[0]
    joined = docs.join(drops, F.col(f"`{id_column}`") == F.col("__id"), "left")
    return joined.select(
        *(F.when(F.col("__drop").isNull(), text).otherwise(rest).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns),
        F.when(text.isNull(), 1).otherwise(F.size(F.split(text, "\n"))).cast("long").alias("n_lines"),
        F.when(F.col("__drop").isNull(), 0).otherwise(F.size("__drop")).cast("long").alias("n_dropped"),
    )
