"""How text filters interact: what each removes, alone and after others, in every order.

Each document is reduced to the set of filters that it fails.  There are 32
such sets, so once their sizes are counted, all orders follow from a table of a
few rows for each part of the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window, functions as F

from weatherlens.llm.text_counts import with_counts

FILTERS = "ABCDE"
# What fails each filter but E, which removes copies of texts with a smaller id.
FAILURES = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (lang) and set of failed filters ``fails``: ``docs``, ``good`` and ``toxic`` documents.

    Equal texts fail the same filters, except that the first of them passes E.
    So copies are counted together, whatever their number, and one document of
    each distinct text moves to the set without E.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    fails = F.concat(*[F.when(F.expr(rule), letter).otherwise("") for letter, rule in FAILURES.items()])
    kinds = ["digest", "part", "fails", "good", "toxic"]
    judged = (with_counts(docs).select("doc_id", "digest", F.coalesce("lang", F.lit("")).alias("part"), fails.alias("fails"))
              .join(marked, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    texts = judged.groupBy(*kinds).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    leads = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")) == 1
    counts = texts.withColumn("leads", leads.cast("bigint")).select(*kinds, F.inline(F.array(
        F.struct(F.lit("").alias("copy"), F.col("leads").alias("n")), F.struct(F.lit("E").alias("copy"), (F.col("docs") - F.col("leads")).alias("n")))))
    return counts.groupBy("part", F.concat("fails", "copy").alias("fails")).agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def in_all_orders(sets: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, from the counts of :func:`failure_sets`."""
    orders = " ".join(map("".join, permutations(FILTERS)))
    steps = (sets.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("earlier", F.expr("fails != translate(fails, substring(filter_order, 1, step - 1), '')"))
             .withColumn("failing", F.expr("contains(fails, filter)")))
    here = F.col("failing") & ~F.col("earlier")
    total = lambda rows, of="docs": F.sum(F.when(rows, F.col(of)).otherwise(0))
    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~F.col("failing") & ~F.col("earlier")).alias("kept"), total(here).alias("removed"),
        total(F.col("failing") & F.col("earlier")).alias("redundant"), total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of five filters on ``docs`` (doc_id, text, lang) in all 120 orders.

    A removes texts of fewer than 200 words, B those with fewer than half as
    many distinct words as words, C those with over 3% capitals, D those with a
    symbol of ``#$%&*|``, E copies of a text with a smaller id.  ``labels``
    (doc_id, quality, toxic) tells which removed documents were good or toxic.

    For each part (language; null and empty together as ``''``), filter_order
    and step: ``kept`` documents after the step, ``removed`` by it,
    ``redundant`` ones that fail its filter but went earlier, ``unique_fails``
    that fail no other filter, ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, the documents that the filter removes summed over
    all orders.

    A null text counts as empty.  Of rows equal in text and id one counts as
    the first; a null id comes after all others.  Documents without a label,
    or with null labels, are neither good nor toxic; a document labelled twice
    is good or toxic if one label says so.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    return in_all_orders(failure_sets(docs, labels))
