"""Quality rules whose thresholds follow from the documents themselves.

Every language and source gets its own limits, read from mergeable quantile
sketches of four measures. Only DataFrame and SQL functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.session import freeze

BLANKS = " \t\n\x0b\x0c\r"
#: At so many documents a group's own quantiles count as much as those of its language.
HALF_KNOWN = 50
#: Values that a sketch keeps at its finest; ranks are then right to about 0.3 percent.
SKETCH_SIZE = 1000
#: For each measure: its formula, the upper quantile and the room above it, and the same below if low values are out too.
MEASURES = {
    "word_length": ("word_chars / n_words", (0.9, 1.0), (0.1, 0.8)),
    "symbol_share": ("n_symbols / n_words", (0.8, 0.15), None),
    "repeated_lines": ("n_dup_lines / n_lines", (0.98, 0.35), None),
    "repeated_words": ("n_repeat_words / n_words", (0.98, 0.35), None),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _packed_windows(words: Column) -> Column:
    """Every 3-word window as one number, sorted: the upper bits of its hash, then its position.

    Equal windows come together. With n words, 64 - log2(n) bits tell windows apart, so that
    others can seem equal in a long text.
    """
    packed = _with(
        F.struct(words.alias("words"), _position_bits(words).alias("bits")),
        lambda x: F.transform(
            F.slice(x.words, F.lit(1), F.greatest(F.size(x.words) - 2, F.lit(0))),
            lambda word, i: F.call_function("shiftleft", F.xxhash64(word, F.get(x.words, i + 1), F.get(x.words, i + 2)), x.bits).bitwiseOR(i.cast("long")),
        ),
    )
    return F.sort_array(packed)


def _position_bits(words: Column) -> Column:
    return F.length(F.bin(F.size(words)))


def _covered_words(words: Column, windows: Column, mask: Column) -> Column:
    """How many words lie in windows that a text has twice or more, first ones included.

    The sorted array of windows tells which may be equal; their words decide.
    """

    def same(a: Column, b: Column, mask: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b).between(F.lit(0), mask), F.lit(False))

    def places(x: Column) -> Column:
        twins = F.filter(x.s, lambda v, k: same(v, F.get(x.s, k + 1), x.mask) | same(v, F.get(x.s, k - 1), x.mask))
        spelled = F.transform(twins, lambda v: _with(v.bitwiseAND(x.mask).cast("int"), lambda at: F.struct(F.slice(x.words, at + 1, 3).alias("window"), at.alias("at"))))
        return _with(F.sort_array(spelled), repeated)

    def repeated(s: Column) -> Column:
        def equal(a: Column, b: Column) -> Column:
            return F.coalesce(a["window"] == b["window"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, lambda v, k: equal(v, F.get(s, k + 1)) | equal(v, F.get(s, k - 1))), lambda v: v["at"]))

    def total(p: Column) -> Column:
        steps = F.transform(p, lambda v, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - v, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    repeats = _with(F.struct(windows.alias("s"), mask.alias("mask")), lambda x: F.filter(x.s, lambda v, k: same(v, F.get(x.s, k + 1), x.mask)))
    covered = _with(_with(F.struct(words.alias("words"), windows.alias("s"), mask.alias("mask")), places), total)
    return F.when(F.size(repeats) == 0, F.lit(0).cast("long")).otherwise(covered)  # most texts repeat nothing


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) of every row.

    Words are runs of other characters than ASCII white space; n_lines counts lines with
    a word and n_dup_lines those that equal an earlier one. n_repeat_words counts words in
    3-word windows that the text has twice or more. All are zero for a null text.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select(
        F.col(f"`{id_column}`").alias("id"), "lang", "source", words.alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")
    )
    counted = split.select(
        "id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _packed_windows(F.col("words")).alias("windows"),
        (F.call_function("shiftleft", F.lit(1).cast("long"), _position_bits(F.col("words"))) - 1).alias("mask"),
        "words",
    )
    return counted.select(*counted.columns[:-3], _covered_words(F.col("words"), F.col("windows"), F.col("mask")).alias("n_repeat_words"))


def limits(docs: DataFrame) -> DataFrame:
    """The least and greatest value that each measure may take: one row per lang and source.

    ``docs`` has the columns of ``judged`` up to base_failed. Documents that fail the base
    rules have no say. A limit is a quantile of the group and some room beyond it. The fewer
    documents a group has, the more the quantile leans on that of its language, and this one
    on that of all documents; their sketches are those of the groups, merged.
    """
    sketches = docs.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("n"),
        *(F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.expr(formula).cast("double")), F.lit(SKETCH_SIZE)).alias(m) for m, (formula, _, _) in MEASURES.items()),
    )

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES))

    wide = merged("lang").select(F.col("lang").alias("wide_lang"), F.struct("n", *MEASURES).alias("wide"))
    everything = merged().select(F.struct("n", *MEASURES).alias("everything"))
    own = sketches.where("n > 0").select("lang", "source", F.struct("n", *MEASURES).alias("own"))
    joined = own.join(wide, F.col("lang").eqNullSafe(F.col("wide_lang"))).join(F.broadcast(everything))

    def quantile(measure: str, q: float) -> Column:
        value = F.kll_sketch_get_quantile_double(f"everything.{measure}", F.lit(q))
        for group in ("wide", "own"):
            share = F.col(f"{group}.n") / (F.col(f"{group}.n") + HALF_KNOWN)
            value = share * F.kll_sketch_get_quantile_double(f"{group}.{measure}", F.lit(q)) + (1 - share) * value
        return value

    columns = []
    for measure, (_, (high, above), low) in MEASURES.items():
        least = quantile(measure, low[0]) - low[1] if low else F.lit(0.0)
        columns += [least.alias(f"{measure}_from"), (quantile(measure, high) + above).alias(f"{measure}_to")]
    return joined.select("lang", "source", *columns)


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts of ``measured`` with base_failed and kept, for every row of ``docs``.

    base_failed: fewer than 50 words, or over half of them in repeated 3-word windows. kept: not
    base_failed, and every measure within the limits of its language and source. Null languages
    and sources are groups like others.
    """
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    counted = freeze(measured(docs, id_column, text_column).withColumn("base_failed", base_failed))
    bounds = limits(counted).withColumnsRenamed({"lang": "for_lang", "source": "for_source"})
    within = F.lit(True)
    for measure, (formula, _, _) in MEASURES.items():
        within &= F.expr(f"{formula} between {measure}_from and {measure}_to")
    joined = counted.join(bounds, F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source")), "left")
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(False)))
    return joined.select(*counted.columns, kept.alias("kept"))


def accepted(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that ``judged`` rejects, in their own columns.

    Rows that share an id go if one of them is rejected; rows with a null id stay.
    """
    rejected = judged(docs, id_column, text_column).filter("not kept").select(F.col("id").alias(id_column)).distinct()
    return docs.join(rejected, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
