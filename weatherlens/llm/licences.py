"""Licence notices in documents, by a trained paragraph classifier that templates confirm.

Each line is a paragraph, and so are two neighbouring lines where one speaks of
rights, since notices are often wrapped.  A logistic regression over hashed
words and word pairs gives each licence family a chance, one to licences of
other names and one to no notice.  It learns from paragraphs of the documents
themselves: half of a small sample stay as they are or get an everyday sentence
about licences in front of their first words, the others a notice.  Paragraphs that it did not learn from
calibrate the chance that a paragraph is a notice at all.  Of the families that
it finds likely, the one with the closest template is taken, if that shares
enough words and word pairs with the notice.  What is very likely a notice, but
like no template, is of an unknown licence.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from weatherlens.llm.storage import checkpointed

# Usual wording of licence notices by family: headers, short forms and file tags.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
               "you may not use this file except in compliance with the License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "Released under the MIT License.",
            "This project is licensed under the terms of the MIT license.", "SPDX-License-Identifier: MIT"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "under the terms of the GNU General Public License", "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL v2 or later.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["under the terms of the GNU Lesser General Public License", "Licensed under the LGPL.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": ["under the terms of the GNU Affero General Public License", "Licensed under the AGPL.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD 3-Clause License.",
            "Use of this source code is governed by a BSD-style license.", "SPDX-License-Identifier: BSD-2-Clause"],
    "mozilla": ["Mozilla Public License", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "creative commons": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY-NC 4.0.",
                         "SPDX-License-Identifier: CC-BY-4.0"],
    "public domain": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
    "all rights reserved": ["All rights reserved.", "Unauthorized copying of this file is strictly prohibited."],
}
# Notices of licences without a template; their names are drawn from the documents.
OTHER = ["Licensed under the {} License.", "This file is distributed under the terms of the {} Public License, version 2.",
         "The code is available under the {} licence.", "SPDX-License-Identifier: LicenseRef-{}"]
# Sentences that speak of licences without giving one.
EVERYDAY = ["She renewed her driving licence last week.", "The restaurant lost its licence to sell wine.", "He took some poetic license with the story.",
            "You need permission from your parents to go.", "The fishing license costs twenty dollars a year.", "The doctor was licensed to practise in two states.",
            "A pilot loses the license after such a flight.", "They applied for a license to build the bridge.", "Every taxi in the city needs a licence.",
            "The club got its license to serve drinks under the old mayor.", "Smoking is prohibited in the station.", "The hunters showed their licences at the gate.",
            "Nobody gave them permission to use the boat.", "The bank received a license for three more years.", "Her teaching license is from another country."]
FAMILIES = ["none", *TEMPLATES, "unknown"]
NOTICES = [(FAMILIES.index(family), text) for family, own in TEMPLATES.items() for text in own]
EXAMPLES = [*NOTICES, *[(FAMILIES.index("unknown"), text) for text in OTHER]]
MENTION = "(?i)licen[sc]|permission|permitted|redistribut|rights reserved|prohibited|public domain"
LEAST_FAMILY_CHANCE = 0.02


def _once(column: Column) -> Column:
    """``column`` from a generator: the optimizer then copies it neither into later expressions nor into filters, however often they use it."""
    return F.explode(F.array(column))


def _terms(text: Column) -> Column:
    """The words of a text, lower-cased, and its pairs of neighbouring words."""
    def with_pairs(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.concat(words, F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat(a, F.lit(" "), b)))

    return F.transform(F.array(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")), with_pairs)[0]


def _template_terms(text: str) -> set[str]:
    """The terms of a template, as :func:`_terms` gives them."""
    words = [w for w in re.split("[^a-z0-9]+", text.lower()) if w]
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _telling_terms(text: str) -> list[str]:
    """A template's terms without those that three families or more use, such as "licensed under"."""
    families = [set().union(*map(_template_terms, own)) for own in TEMPLATES.values()]
    return sorted(t for t in _template_terms(text) if sum(t in family for family in families) < 3)


def _examples(docs: DataFrame, sample: int) -> DataFrame:
    """(label, terms, learn): one paragraph of each of about ``sample`` documents, half of them with a notice, and the bare sentences."""
    def draw(what: str, below: int) -> Column:
        return F.pmod(F.xxhash64("text", F.lit(what)), F.lit(below)).cast("int")

    share = min(1.0, sample / max(docs.count(), 1))
    plain = F.filter(F.split("text", "\n"), lambda p: p.rlike("[A-Za-z]") & ~p.rlike(MENTION))
    drawn = docs.select("text").where(draw("document", 1 << 30) < int(share * (1 << 30))).select("text", _once(plain).alias("plain")).where(F.size("plain") > 0)
    own = F.get("plain", F.pmod(F.xxhash64("text"), F.size("plain")).cast("int"))
    drawn = drawn.select("text", _once(own).alias("own"))
    notices = F.array(*[F.struct(F.lit(float(label)).alias("label"), F.lit(text).alias("text")) for label, text in EXAMPLES])
    notice = F.when(draw("kind", 2) == 0, F.get(notices, draw("notice", len(EXAMPLES))))
    name = F.initcap(F.array_join(F.slice(F.split("own", " "), 2, 2), " "))
    first_words = F.array_join(F.slice(F.split("own", " "), 1, draw("words", 12)), " ")
    everyday = F.when(draw("everyday", 2) == 0, F.get(F.lit(EVERYDAY), draw("sentence", len(EVERYDAY))))
    put_first = F.coalesce(F.replace(notice["text"], F.lit("{}"), name), everyday)
    text = F.when(put_first.isNull(), F.col("own")).otherwise(F.concat_ws(" ", put_first, first_words))
    made = drawn.select(F.coalesce(notice["label"], F.lit(0.0)).alias("label"), _terms(text).alias("terms"), (draw("use", 3) > 0).alias("learn"))
    bare = docs.sparkSession.createDataFrame([(0.0, ""), *[(0.0, text) for text in EVERYDAY], *[(float(label), text) for label, text in EXAMPLES]], "label double, text string")
    return checkpointed(made.unionByName(bare.select("label", _terms(F.col("text")).alias("terms"), F.explode(F.array(F.lit(True), F.lit(False))).alias("learn"))))


def _margin(chances: Column) -> Column:
    """How far the likeliest family is ahead of no notice, in log odds."""
    return F.log((F.array_max(F.slice(chances, 2, len(FAMILIES))) + 1e-9) / (chances[0] + 1e-9))


def train(docs: DataFrame, sample: int = 3000) -> tuple[PipelineModel, float, float]:
    """The classifier, and slope and offset that turn its margin into the log odds of a notice.

    ``sample`` bounds the number of documents, drawn from all, that it learns from.
    """
    examples = _examples(docs, sample).coalesce(4)
    model = Pipeline(stages=[HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
                             LogisticRegression(regParam=0.003, maxIter=40, family="multinomial")]).fit(examples.where("learn"))
    unseen = model.transform(examples.where("not learn")).select((F.col("label") > 0).cast("double").alias("label"), _margin(vector_to_array("probability")).alias("margin"))
    scale = LogisticRegression(regParam=0.001).fit(VectorAssembler(inputCols=["margin"], outputCol="features").transform(unseen))
    return model, float(scale.coefficients[0]), float(scale.intercept)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, lines, text): every line with a letter, and two lines as one where either mentions rights."""
    def units(lines: Column) -> Column:
        single = F.transform(lines, lambda text, i: F.struct(i.alias("line"), F.lit(1).alias("lines"), text.alias("text")))
        after = lambda i: F.get(lines, i + 1)
        double = F.transform(lines, lambda text, i: F.when(after(i).rlike("[A-Za-z]") & (text.rlike(MENTION) | after(i).rlike(MENTION)), F.struct(
            i.alias("line"), F.lit(2).alias("lines"), F.concat(text, F.lit(" "), after(i)).alias("text"))))
        return F.when(F.exists(lines, lambda text: text.rlike(MENTION)), F.concat(single, double)).otherwise(single)

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    found = numbered.select("doc_id", "_row", F.explode(F.transform(F.array(F.split("text", "\n")), units)[0]).alias("p"))
    return found.select("doc_id", "_row", "p.*").where("text rlike '[A-Za-z]'")


def licence_notices(docs: DataFrame, least_chance: float = 0.5, least_share: float = 0.5, least_unknown: float = 0.9, sample: int = 3000) -> DataFrame:
    """One row per licence notice: doc_id, ``line`` (from 0), ``family``, ``chance`` and ``share``.

    ``chance`` is the calibrated chance that the paragraph is a notice, and
    ``share`` the part of the best template's telling words and word pairs that it
    has.
    Without a template of ``least_share``, a notice of at least
    ``least_unknown`` chance that speaks of rights has the family ``unknown``.  A notice over two
    lines is reported at the first, unless one of them is a notice alone.  Null
    and empty texts have no notices; repeated rows are each reported, also those
    without a doc_id.  Other columns of ``docs`` are not used.
    """
    model, slope, offset = train(docs, sample)
    found = model.transform(_paragraphs(docs).withColumn("terms", _terms(F.col("text"))))
    found = found.select("doc_id", "_row", "line", "lines", "text", _once(vector_to_array("probability")).alias("chances"))
    likely = (found.withColumn("chance", 1 / (1 + F.exp(-(slope * _margin(F.col("chances")) + offset)))).where(F.col("chance") >= least_chance)
              .select("doc_id", "_row", "line", "lines", "chances", _once(_terms(F.col("text"))).alias("terms"), "chance", F.col("text").rlike(MENTION).alias("speaks")))

    def compared(label: int, text: str) -> Column:
        own = F.lit(_telling_terms(text))
        share = F.size(F.array_intersect("terms", own)) / F.size(own)
        confirmed = (share >= least_share) & (F.get("chances", F.lit(label)) >= LEAST_FAMILY_CHANCE)
        return F.struct(confirmed.alias("confirmed"), share.alias("share"), F.lit(FAMILIES[label]).alias("family"))

    best = F.array_max(F.array(*[compared(label, text) for label, text in NOTICES]))
    named = (likely.select("doc_id", "_row", "line", "lines", "chance", "speaks", _once(best).alias("best"))
             .where(F.col("best.confirmed") | F.col("speaks") & (F.col("chance") >= least_unknown))
             .select("doc_id", "_row", "line", "lines", F.when(F.col("best.confirmed"), F.col("best.family")).otherwise("unknown").alias("family"),
                     "chance", F.col("best.share").alias("share")))
    # Of paragraphs that overlap, a confirmed one goes first, then a single line, then the upper one.
    rank = F.struct((F.col("family") == "unknown").alias("unknown"), "lines", "line")
    near = Window.partitionBy("_row").orderBy("line").rangeBetween(-1, 1)
    beaten = F.exists(F.collect_list(F.struct(rank.alias("rank"), F.col("line").alias("line"), F.col("lines").alias("lines"))).over(near), lambda other: (
        (other["rank"] < rank) & (other["line"] < F.col("line") + F.col("lines")) & (F.col("line") < other["line"] + other["lines"])))
    return named.withColumn("beaten", beaten).where("not beaten").select("doc_id", "line", "family", "chance", "share")
