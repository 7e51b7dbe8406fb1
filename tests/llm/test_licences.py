"""Licence notices on small made-up documents."""

import random

import pytest

from weatherlens.llm import licences

SCHEMA = "doc_id bigint, text string, line string, family string"


def prose(seed, words=30):
    return " ".join(random.Random(seed).choices("the river of a small town under which many people work and read old letters free of any charge".split(), k=words))


@pytest.fixture(scope="module")
def found(spark):
    # Made-up documents: notices, reworded notices, sentences that only mention a licence, and odd rows.
    notices = {0: "Licensed under the Apache License, Version 2.0.", 1: "released under the MIT license", 2: "All rights reserved.",
               3: "This project is licensed under the GNU General Public License, version 2.", 4: "Licensed under CC BY-NC 4.0."}
    rows = [(i, f"{prose(i)}\n{prose(i + 5000)}" + (f"\n{notices[i]}" if i in notices else "")) for i in range(300)]
    rows += [(400, f"{prose(1)}\nHe lost his driving licence in the river."), (401, None), (402, ""), (403, " \n\n"), (404, prose(9, 30_000)),
             (None, "All rights reserved."), (405, "All rights reserved."), (405, "All rights reserved.")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    return licences.licence_notices(docs).collect()


def test_notices_and_families(found):
    assert sorted(((r.doc_id or -1, r.line, r.family) for r in found if r.doc_id != 0)) == [
        (-1, 0, "all rights reserved"), (1, 2, "mit"), (2, 2, "all rights reserved"), (3, 2, "gpl"), (4, 2, "creative commons"),
        (405, 0, "all rights reserved"), (405, 0, "all rights reserved")]
    assert [(r.line, r.family) for r in found if r.doc_id == 0] == [(2, "apache")]
    assert all(0.5 <= r.chance <= 1 and 0.5 <= r.share <= 1 for r in found)


def test_wordings_that_are_not_in_the_templates(spark):
    # Made-up documents; the notices are usual wordings that the templates don't have as they stand.
    notices = {
        1: ("bsd", "The code is available under the 3-Clause BSD License."), 2: ("apache", "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception"),
        3: ("mozilla", "the contents of this file are subject to the terms of the Mozilla Public License, version 2.0"),
        4: ("lgpl", "you can redistribute it under the terms of the GNU Lesser General Public License, version 3"),
        5: ("public domain", "Free and unencumbered software, released into the public domain by its author."),
        6: ("gpl", "This program is free software; you can redistribute it\nand/or modify it under the terms of the GNU General Public License as published"),
        7: ("mit", "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this software and its files"),
        8: ("unknown", "Licensed under the terms of the Example Source License, version 1.1.")}
    plain = ["The museum needs a license to show old films.", "His driving licence was found in the river."]
    rows = [(i, f"{prose(i)}\n" + (notices[i][1] if i in notices else plain[i % 2] if i % 9 == 0 else prose(i + 900)) + f"\n{prose(i + 5000)}") for i in range(400)]
    got = sorted((r.doc_id, r.family, r.line) for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    # the second lines of notices 6 and 7 are enough by themselves
    assert got == [(i, family, 2 if i in (6, 7) else 1) for i, (family, _) in notices.items()]


def test_empty_table(spark):
    assert licences.licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0
