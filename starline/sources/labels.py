"""Value labels from a SAS format program.

The program is read as numbered lines. Comments (``/* ... */``, possibly over
several lines) are removed, each remaining line is cut into tokens (a
``value NAME`` opener, a quoted string, ``=``, ``;`` or a bare word), and every
``CODE = 'LABEL'`` triple inside a block becomes a row. A block runs from
``value NAME`` to the first ``;`` outside quotes.

The two running states - "inside a comment" and "inside block NAME" - are
carried from line to line by :func:`starline.operators.scan.fill_forward`, so
the text is never gathered into one task; everything within a line is
array expressions on that line's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.functions.text import strip_blanks, unquote
from starline.operators.merge import last_per_key
from starline.operators.scan import fill_forward

# Tokens: a block opener, a quoted string (doubled quotes inside), '=', ';' or a bare word.
TOKEN = r"(?i)\bvalue\s+[^\s;=]+|'(?:[^']++|'')*+'|;|=|[^\s=;']+"

COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "$i94prtl"
MODE_FORMAT = "i94model"
STATE_FORMAT = "i94addrl"


def _strip_comments(lines: DataFrame, chunk_lines: int) -> DataFrame:
    marker = F.regexp_extract("text", r"^[\s\S]*(/\*|\*/)", 1)
    lines = lines.withColumn("_mark", F.when(marker == "", F.lit(None)).otherwise(marker))
    lines = fill_forward(
        lines, "_mark", ["line_no"], F.floor(F.col("line_no") / chunk_lines), "_prev_mark", inclusive=False
    )
    in_comment = F.coalesce(F.col("_prev_mark") == "/*", F.lit(False))
    after_close = F.when(F.col("text").contains("*/"), F.regexp_replace("text", r"^[\s\S]*?\*/", "")).otherwise("")
    t = F.when(in_comment, after_close).otherwise(F.col("text"))
    t = F.regexp_replace(t, r"/\*[\s\S]*?\*/", " ")
    t = F.regexp_replace(t, r"/\*[\s\S]*$", "")
    return lines.withColumn("clean", t).drop("_mark", "_prev_mark")


_EVENTS = """filter(
  transform(sequence(0, size(toks) - 1), i -> named_struct(
    'pos', i,
    'ev', CASE WHEN toks[i] rlike '(?i)^value\\\\s' THEN regexp_replace(toks[i], '(?i)^value\\\\s+', '')
               WHEN toks[i] = ';' THEN '' END)),
  e -> e.ev IS NOT NULL)"""

_ENTRIES = """CASE WHEN size(toks) >= 3 THEN filter(
  transform(sequence(0, size(toks) - 3), i -> named_struct(
    'pos', i, 'code', toks[i], 'eq', toks[i + 1], 'label', toks[i + 2])),
  e -> e.eq = '=' AND (e.code rlike '^[0-9]+$' OR e.code rlike "^'[\\\\s\\\\S]*'$")
       AND e.label rlike "^'[\\\\s\\\\S]*'$")
  ELSE array() END"""


def value_labels(label_text: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """(format, code, label) for every entry of every value block.

    Quotes are removed, a doubled quote becomes one, blanks and tabs around
    code and label are trimmed; when a code repeats in a block the later
    entry wins.
    """
    lines = label_text.select("line_no", F.regexp_replace("raw", r"\r$", "").alias("text"))
    lines = _strip_comments(lines, chunk_lines)
    toks = lines.select("line_no", F.regexp_extract_all("clean", F.lit(TOKEN), 0).alias("toks"))
    toks = toks.withColumn("events", F.when(F.size("toks") > 0, F.expr(_EVENTS)).otherwise(F.array()))
    toks = toks.withColumn("entries", F.expr(_ENTRIES))
    toks = toks.withColumn("_last_ev", F.expr("try_element_at(events, -1).ev"))
    toks = fill_forward(
        toks, "_last_ev", ["line_no"], F.floor(F.col("line_no") / chunk_lines), "_block_in", inclusive=False
    )
    entries = toks.select("line_no", "events", "_block_in", F.explode("entries").alias("e"))
    in_line = F.expr("try_element_at(filter(events, x -> x.pos < e.pos), -1).ev")
    block = F.coalesce(in_line, F.col("_block_in"))
    rows = entries.select(
        block.alias("format"),
        strip_blanks(unquote(F.col("e.code"))).alias("code"),
        strip_blanks(unquote(F.col("e.label"))).alias("label"),
        "line_no",
        F.col("e.pos").alias("pos"),
    ).where(F.col("format").isNotNull() & (F.col("format") != ""))
    return last_per_key(rows, ["format", "code"], ["line_no", "pos"], ["label"])


def code_table(labels: DataFrame, fmt: str, value_name: str) -> DataFrame:
    return labels.where(F.col("format") == fmt).select("code", F.col("label").alias(value_name))


def country_codes(labels: DataFrame) -> DataFrame:
    return code_table(labels, COUNTRY_FORMAT, "country")


def port_codes(labels: DataFrame) -> DataFrame:
    return code_table(labels, PORT_FORMAT, "city")


def state_codes(labels: DataFrame) -> DataFrame:
    return code_table(labels, STATE_FORMAT, "state")
