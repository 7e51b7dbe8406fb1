"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs that suit one language or site reject good text of another.
Here each (language, source) pair's documents are summarised in mergeable
quantile sketches, and a document is rejected where a measure lies far outside
the middle half of its own group.  The fewer documents a group has, the more its
limits lean on those of its language, and those of a language on the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from weatherlens.llm.storage import checkpointed, hinted

BLANKS = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Measure: (expression over the base columns, least distance of the upper limit from the median,
# least distance of the lower limit or None where small values are never bad)
MEASURES = {
    "word_length": ("word_chars / n_words", 1.5, 1.5),
    "symbol_rate": ("n_symbols / n_words", 0.1, None),
    "repeated_line_rate": ("n_dup_lines / n_lines", 0.4, None),
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _repeated_words(hashes: Column) -> Column:
    """Words covered by five-word windows that occur at least twice, from the words' hashes.

    Equal windows become neighbours once (hash, position) pairs are sorted, and
    the positions of repeated windows are then summed without double counting.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return F.when(F.size(hashes) <= WINDOW, F.lit(0)).otherwise(_covered(windows))


def _covered(windows: Column) -> Column:
    def positions(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def with_neighbours(pairs: Column) -> Column:
            return F.filter(pairs, lambda p, k: (p["h"] == F.get(pairs, k + 1)["h"]) | (p["h"] == F.get(pairs, k - 1)["h"]))

        return _let(ordered, lambda pairs: F.array_sort(F.transform(with_neighbours(pairs), lambda p: p["i"])))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def covered(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _let(positions(found), length))

    return _let(windows, covered)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` plus counts over each whole text; a null text counts as empty.

    Words are runs of anything but ASCII blanks.  ``word_chars`` counts code
    points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the
    lines that have a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words inside five-word windows that the text holds
    more than once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = docs.withColumns({"_words": _words(text), "_lines": lines})
    return counted.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": _let(F.transform("_words", lambda w: F.xxhash64(w)), _repeated_words).cast("bigint"),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def group_limits(docs: DataFrame, spread: float = 4.0, steady: int = 200) -> DataFrame:
    """Per (lang, source): the lowest and highest accepted value of each measure.

    A limit lies ``spread`` times the interquartile range beyond a quartile, and
    at least the measure's own least distance from the median.  The limits of
    the group, its language and all documents are averaged: a group of ``steady``
    documents counts as much as what it leans on, a larger one for more.
    """
    names = list(MEASURES)
    measured = with_base_measures(docs).where("n_words > 0").select(
        "lang", "source", *[F.expr(MEASURES[m][0]).cast("double").alias(m) for m in names])
    sketches = checkpointed(measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]))
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(m).alias(m) for m in names]]

    def renamed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c in ("lang", "source") else prefix + c) for c in df.columns])

    by_lang = renamed(sketches.groupBy("lang").agg(*merged), "lang_").withColumnRenamed("lang", "_lang")
    overall = renamed(sketches.agg(*merged), "all_")
    groups = (sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
              .join(F.broadcast(overall)))
    def blended(own: Column, lang: Column, everyone: Column) -> Column:
        weight = lambda rows: F.col(rows) / (F.col(rows) + steady)
        wider = weight("lang_rows") * lang + (1 - weight("lang_rows")) * everyone
        return weight("rows") * own + (1 - weight("rows")) * wider

    limits = []
    for m in names:
        _, above, beneath = MEASURES[m]
        highest, lowest = [], []
        for sketch in (m, f"lang_{m}", f"all_{m}"):
            low, middle, high = [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75)]
            highest.append(F.greatest(high + spread * (high - low), middle + above))
            lowest.append(F.least(low - spread * (high - low), middle - (beneath or 0)))
        limits.append(blended(*highest).alias(f"max_{m}"))
        if beneath is not None:
            limits.append(blended(*lowest).alias(f"min_{m}"))
    return groups.select("lang", "source", *limits)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` plus the base measures, ``base_failed`` and ``kept``.

    A null language or source forms a group of its own.  Empty and null texts
    fail the base rule.  Repeated rows are judged alike.  Columns of ``docs``
    named like an added one are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    docs = docs.drop(*added)
    limits = checkpointed(group_limits(docs.select("text", "lang", "source"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct("*").alias("_limits"))
    rows = with_base_measures(docs).withColumn("base_failed", base_failed())
    inside = F.lit(True)
    for m, (value, _, beneath) in MEASURES.items():
        inside &= F.expr(value) <= F.col(f"_limits.max_{m}")
        if beneath is not None:
            inside &= F.expr(value) >= F.col(f"_limits.min_{m}")
    joined = rows.join(hinted(limits), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return (joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.when(F.col("n_words") > 0, inside), F.lit(False)))
            .drop("_lang", "_source", "_limits"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the base rule and their group's limits, with the columns of ``docs``."""
    return judged(docs).where("kept").select(*docs.columns)
