"""Exact copies, filter interactions and conversation repair against brute force on small made-up rows."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from weatherlens.llm import exact_copies, filter_audit, text_counts, turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "a a  b", "É É é $", "漢字 漢字 x", "A" * 40 + " " + "A" * 40 + " " + "A" * 39 + "B", "x" * 17 + " " + "x" * 16, "end ", " 🙂🙂 Zz|"]


def counts_of(text):
    words = WORD.findall(text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(re.findall(r"[#$%&*|]", text or "")), len(text or ""))


def test_counts_equal_brute_force():
    pick = random.Random(1)
    signs = [*"abAB \n\t\r#|é漢🙂", "word", "averyveryverylongword"]
    texts = ODD_TEXTS + ["".join(pick.choices(signs, k=pick.randrange(200))) for _ in range(300)]
    for array in (pa.array(texts), pa.array(["before", *texts]).slice(1), pa.array([None]), pa.array(["", ""])):
        found = text_counts.counted(array)
        got = list(zip(*[found[k].tolist() for k in ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")], strict=True))
        assert got == [counts_of(t) for t in array.to_pylist()]


def test_distinct_words_survive_hash_collisions(monkeypatch):
    monkeypatch.setattr(text_counts._Spans, "hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    assert text_counts.counted(pa.array(["a b a c b", "a b"]))["n_distinct"].tolist() == [3, 2]


def brute_audit(docs, labels):
    rows = []
    for doc_id, text, lang in docs:
        words, distinct, capitals, symbols, chars = counts_of(text)
        fails = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 3 * chars, "D": symbols > 0,
                 "E": any((t or "") == (text or "") and i < doc_id for i, t, _ in docs)}
        rows.append((lang or "", {k for k, v in fails.items() if v}, *labels.get(doc_id, (0, 0))))
    result, shapley = {}, defaultdict(int)
    for part, order in product({r[0] for r in rows}, permutations("ABCDE")):
        left = [r for r in rows if r[0] == part]
        everyone = left
        for step, f in enumerate(order, 1):
            gone = [r for r in left if f in r[1]]
            redundant = sum(f in r[1] for r in everyone) - len(gone)
            left = [r for r in left if f not in r[1]]
            shapley[part, f] += len(gone)
            result[part, "".join(order), step] = [len(left), len(gone), redundant, sum(r[1] == {f} for r in everyone),
                                                  sum(r[2] for r in gone), sum(r[3] for r in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_filter_audit_equals_brute_force(spark):
    pick = random.Random(2)
    bodies = [" ".join(f"{pick.choice('wWé')}{pick.randrange(v)}" for _ in range(n)) + s for v in (40, 400) for n in (150, 260) for s in ("", " $", " ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    docs = [(i, pick.choice([*bodies, None, ""]), pick.choice(["en", "fr", None, ""])) for i in range(120)]
    labels = {i: (pick.randrange(2), pick.randrange(2)) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, lang string, digest string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(1, None, None)], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audited(table, marks).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows}
    assert len(rows) == len(got) == 3 * 600
    assert got == brute_audit(docs, labels)
    assert filter_audit.audited(table.limit(0), marks).count() == 0


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_exact_copies_equal_brute_force(spark, keep, best):
    pick = random.Random(3)
    docs = [(i, pick.choice([*ODD_TEXTS, "common", "common", "common", f"own {i}"])) for i in range(400)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, size int").repartition(40)
    groups = defaultdict(list)
    for i, text in docs:
        groups[text or ""].append(i)
    expected = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    rows = exact_copies.copy_groups(table, keep, fan_in=3).collect()
    assert len(rows) == len(docs) and {tuple(r) for r in rows} == expected
    assert exact_copies.copy_groups(table.limit(0)).count() == 0


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = [(None, "a"), (1, "a"), (None, "alone"), (2, "twice"), (2, "twice")]
    got = exact_copies.copy_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, True)]


def brute_repair(turns):
    """Cheapest edits by a search over all edit strings in order of (cost, edits)."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, edits, at, out = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", out):
            continue
        steps = [(5, "I", 0, r) for r in "ua"] if edits[-3:] != "III" else []
        if at < len(turns):
            role, fault = turns[at]
            steps.append((2, "D", 1, ""))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                steps += [(extra, "K", 1, role if role in tuple("sua") else "?"), *[(extra + 1, "R", 1, r) for r in "ua"]]
        for more, edit, rows, role in steps:
            heapq.heappush(waiting, (cost + more, edits + edit, at + rows, out + role))


def test_cheapest_edits_equal_exhaustive_search():
    pick = random.Random(4)
    for _ in range(400):
        turns = [(pick.choice("suaua "), pick.choice(["", "", "", "blank", "truncated"])) for _ in range(pick.randrange(7))]
        assert turn_repair.cheapest_edits(turns) == brute_repair(turns), turns


def test_long_conversations_settle():
    pick = random.Random(5)
    cost, edits = turn_repair.cheapest_edits([(pick.choice("ua"), pick.choice(["", "truncated"])) for _ in range(30_000)])
    assert cost > 0 and len(edits) >= 30_000


def test_conversations_are_repaired(spark):
    # Made-up turns: 1 is well-formed, 2 lacks an answer and repeats a turn, 3 has nulls only, 4 has no turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 5, "user", "One?"), (2, 5, "user", "One?"), (2, 8, "user", "Two?"), (2, 9, "assistant", "2."),
            (3, None, None, None), (None, 1, "user", "cut"), (None, None, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.turns],) for r in turn_repair.repaired(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]),
        2: (2, 0, 1, 0, 2, 4, "DDKK", [("user", "Two?"), ("assistant", "2.")]),
        3: (0, 1, 0, 0, 0, 2, "D", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 1, 0, 4, "DD", []),
    }
    assert {r.conv_id for r in turn_repair.repaired(turns).collect()} == {1, 2, 3, None}
    assert turn_repair.repaired(turns.limit(0)).count() == 0
