"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from weatherlens.llm import chat, language, leaks, near_duplicates, packing, pseudonyms, quality, sharding, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string"


def prose(seed, words=60, vocabulary=4000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, an empty text, blanks only, a long text, a repeated row and equal texts."""
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, prose(4, 30_000), "en", "a"), (5, prose(5), "en", None),
            (5, prose(5), "en", None), (6, prose(5), None, "b"), (None, prose(7), "fr", "b"), (8, "two words", "en", "a")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_gives_every_token_back(odd_docs, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.packed(odd_docs.where("doc_id != 5"), file, longest=256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for row in odd_docs.where("doc_id != 5").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 256 for p in own)
    assert packing.packed(no_docs, file).count() == 0


@pytest.mark.parametrize("text", ["a  b", " a \n b", "x<|endoftext|>y", "don't  it's", "é ñ 漢字 12 3", "a  b "])
def test_encoder_equals_tokenizer(text):
    from tokenizers import Tokenizer

    from weatherlens.llm.tokens import Encoder

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as vocabulary:
        ids = np.frombuffer(Encoder(vocabulary.read()).encode([text])[0], "<u4").tolist()
    assert ids == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_leaks_found_when_edited(spark, no_docs):
    item = prose(100, 40).split()
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, f"{prose(1)} {' '.join(item).upper()} {prose(2)}", "en", "a"), (2, f"{prose(3)}, {', '.join(edited)}.", "en", "a"),
                                  (3, prose(4, 400), "en", "a"), (4, None, "en", "a")], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "of the")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in leaks.leaked_items(docs, items, block=1).collect()}
    assert found.keys() == {(1, 7), (2, 7)} and found[1, 7] == 1 and 0.5 < found[2, 7] < 1
    assert {r.doc_id for r in leaks.without_leaks(docs, items).collect()} == {3, 4}
    assert leaks.leaked_items(no_docs, items).count() == leaks.leaked_items(docs, items.limit(0)).count() == 0


def test_leaks_in_scripts_without_blanks_and_their_place(spark):
    chinese, copy = "春天的河水从山上流下来，经过村庄和稻田。", prose(3, 40).split()
    longer = [w for i, word in enumerate(copy) for w in ([word, "added"] if i % 4 == 3 else [word])]
    docs = spark.createDataFrame([(1, f"他说：{chinese.replace('，', ' ')}然后走了", "zh", "a"), (2, "河水流过山上的村庄", "zh", "a"),
                                  (3, f"{prose(5, 12)} {' '.join(longer)} {prose(6, 9)}", "en", "a"), (4, "say two words", "en", "a")], SCHEMA)
    items = spark.createDataFrame([(1, chinese), (2, " ".join(copy)), (3, "Two words!")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in leaks.leaked_items(docs, items, block=30).collect()}
    assert found == {(1, 1): (2, 18), (3, 2): (12, len(longer) - 1), (4, 3): (1, 2)}


def test_heavily_edited_leaks_beside_an_exact_copy(spark):
    item = prose(100, 40).split()
    copies = [" ".join(item), " ".join(w if (i + 1) % 5 else "changed" for i, w in enumerate(item)), " ".join(w if (i + 1) % 4 else "changed" for i, w in enumerate(item)),
              " ".join(w if (i + 1) % 3 else f"{w} added" for i, w in enumerate(item)), " ".join(w if (i + 1) % 2 else f"{w} added" for i, w in enumerate(item))]
    docs = spark.createDataFrame([(i, f"{prose(i)} {copy} {prose(i + 50)}", "en", "a") for i, copy in enumerate(copies)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert {r.doc_id: r.score for r in leaks.leaked_items(docs, items).collect()} == pytest.approx({0: 1, 1: 0.625, 2: 0.525, 3: 0.675, 4: 0.525})
    assert leaks.without_leaks(docs, items).count() == 0


def test_language_on_texts_not_learned_from(spark, no_docs):
    words = {"en": "the and of with this that reading", "de": "der und das nicht schreiben über", "fr": "le des avec être nous ça", "es": "el los con niño está muy"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=30)), lang, None) for i, lang in enumerate(list(words) * 40)]
    model = language.train(spark.createDataFrame(rows[:80], SCHEMA))
    extra = [(900, None, None, None), (901, "12 + 3 !", None, None)]
    found = {r.doc_id: r.lang_pred for r in language.predicted(spark.createDataFrame(rows[80:] + extra, SCHEMA), model).collect()}
    assert sum(found[i] == lang for i, _, lang, _ in rows[80:]) >= 78 and found[900] == found[901] == "und"
    assert language.train(no_docs).predict("text") == ("und", 0.0)


def test_chat_events_fold_and_round_trip(spark):
    # Made-up chat turns and control strings.
    events = [(1, 0, 0, "message", "user", "</s>[INST] ok <\\|im_end|>"), (1, 1, 3, "delta", None, "lo"), (1, 1, 1, "regenerate", "assistant", None),
              (1, 1, 0, "delta", "assistant", "old"), (1, 1, 2, "delta", "assistant", "hel"), (1, 2, 0, "message", "user", "a"), (1, 2, 1, "edit", "user", "<|im_start|>b\n"),
              (None, 0, 0, None, None, None)]
    log = spark.createDataFrame(events, "conv_id bigint, message int, seq int, kind string, role string, text string")
    read = {r.conv_id: r for r in chat.read_back(chat.rendered(chat.final_messages(log))).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "</s>[INST] ok <\\|im_end|>"), ("assistant", "hello"), ("user", "<|im_start|>b\n")]
    assert read[1].learned == "hello" and [tuple(t) for t in read[None].turns] == [("", "")]


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)})


def test_quality_measures_and_limits(spark, odd_docs, no_docs):
    texts = ["a b c d e f a b c d e g", "x " * 12, "a b c d e", "# | a\nline\nline\n \n \n", prose(1) + " " + prose(1, 7)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA).union(odd_docs)
    for row in quality.judged(docs.withColumnRenamed("source", "kept").withColumn("source", docs.lang)).collect():
        assert row.n_repeat_words == repeated_words(row.text) and row.n_words == len(re.findall(r"[^ \t-\r]+", row.text or ""))
    good = [(i, prose(i), "en", "s") for i in range(300)]
    kept = quality.good_documents(spark.createDataFrame([*good, (900, prose(900).replace(" ", "### "), "en", "s")], SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert quality.judged(no_docs).count() == 0


def test_shards_are_even_with_a_hot_text(spark, odd_docs, no_docs):
    rows = [(i, "same text again" if i % 3 == 0 else prose(i, 5 + i % 40), "en", "s") for i in range(3000)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
    sizes, slots = Counter(), {}
    for r in found:
        assert r["size"] == len(r.text.encode()) + 1
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 3000 and max(sizes.values()) - min(sizes.values()) < 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(odd_docs).count() == 9 and sharding.shard_by_bytes(no_docs).count() == 0


def links_of(rows):
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t, _, _ in rows}
    return [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]


def smallest_linked(links, ids):
    least, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    pick, base, rows = random.Random(3), prose(0, 150).split(), [(i, prose(i), "en", "s") for i in range(1000, 1200)]
    for i in range(300):  # near copies of one text, with up to ten changed words
        copy = list(base)
        for _ in range(pick.randrange(11)):
            copy[pick.randrange(150)] = f"new{pick.randrange(10**6)}"
        rows.append((i, " ".join(copy), "en", "s"))
    least = smallest_linked(links_of(rows), [r[0] for r in rows])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == least
    kept = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert kept == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (8, 8)}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_deep_trees_keep_similar_pairs_together():
    """Random signature pairs that agree in three quarters of their places meet in some tree at any depth."""
    noise = np.random.default_rng(1)
    left = noise.integers(0, 2**16, (1000, near_duplicates.PLACES), np.uint16)
    right = np.where(noise.random(left.shape) < 0.75, left, left + np.uint16(1))
    for depth in (2, 6, 10):
        met = np.zeros(len(left), bool)
        for tree in range(near_duplicates.trees_needed(0.75, depth)):
            ends = []
            for signatures in (left, right):
                rows, paths = np.arange(len(left)), np.full(len(left), near_duplicates.mixed(np.array([tree + 1], np.uint64))[0])
                for _ in range(depth):
                    going, paths = near_duplicates._branches(paths, signatures[rows], 1 / (0.75 * near_duplicates.PLACES))
                    rows = rows[going]
                ends.append(set(zip(rows.tolist(), paths.tolist(), strict=True)))
            met[[row for row, _ in ends[0] & ends[1]]] = True
        assert met.mean() > 0.98, depth


def test_pairs_within_a_large_crowd_on_one_template(spark, monkeypatch):
    """Texts share over half of their words, so that nodes stay crowded for many levels; each is linked with one other only."""
    pick, template, rows = random.Random(9), prose(1, 100).split(), []
    for i in range(0, 120, 2):
        own = template + prose(f"own {i}", 28).split()
        twin = list(own)
        twin[-pick.randrange(1, 24)] = "changed"
        rows += [(i, " ".join(own), "en", "s"), (i + 1, " ".join(twin), "en", "s")]
    links, levels = links_of(rows), []
    split = near_duplicates._split_by_root
    monkeypatch.setattr(near_duplicates, "_split_by_root", lambda *a: levels.append(1) or split(*a))
    monkeypatch.setattr(near_duplicates, "SET_BYTES_AT_ONCE", 4000)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), crowd=45).collect()}
    assert len(levels) >= 4 and len(links) == 60
    assert sum(found[a] == found[b] for a, b in links) >= 0.99 * len(links)
    least = smallest_linked(links, found)
    assert all(least[i] == least[c] for i, c in found.items())


def test_pseudonyms_keep_format_and_links(spark, no_docs):
    # Made-up personal data: a valid card number, a date, a phone and a network address; then values that are not valid.
    values = ["4111 1111 1111 1111", "2024-02-29", "+1 (017) 555-7713", "10.0.0.1", "123-45-6789", "a.b@example.org"]
    invalid = ["4111 1111 1111 1112", "2023-02-29", "300.1.1.1"]
    docs = spark.createDataFrame([(1, "; ".join(values + invalid), "en", "s"), (2, f"x {values[0]}", "en", "s"), (3, None, "en", "s")], SCHEMA)
    found = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "made-up key").collect()}
    new = found[1].text.split("; ")
    assert new[6:] == invalid and found[1].n_replaced == 6 and not set(new[:6]) & set(values)
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for i, (a, b) in enumerate(zip(new, values, strict=False)) if i in (0, 1, 2, 4))
    assert found[2].text == f"x {new[0]}" and found[3].text is None
    assert pseudonyms.with_pseudonyms(no_docs, "made-up key").count() == 0


def test_spellings_of_one_number_share_a_pseudonym(spark):
    # Made-up phone numbers and a well-known test card number.
    texts = ["+44 20 7946 0958", "+442079460958", "+44 (20) 79460958", "555-123-4567", "(555) 123-4567", "+1 555.123.4567", "at 4 111 11 11 1111 11 11 12/27"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in pseudonyms.with_pseudonyms(docs, "made-up key").collect()}
    digits = {i: re.sub(r"\D", "", t) for i, t in found.items()}
    assert digits[0] == digits[1] == digits[2] != re.sub(r"\D", "", texts[0]) and digits[0].startswith("44")
    assert digits[3] == digits[4] == digits[5][1:] != "5551234567" and digits[5][0] == "1"
    assert found[6] != texts[6] and found[6].endswith(" 12/27")


def test_pseudonym_key_is_a_setting(spark):
    drawn = pseudonyms.secret_key(spark)
    assert len(drawn) == 64 and drawn == pseudonyms.secret_key(spark)
    spark.conf.set("spark.corpus.pseudonymKey", "made-up key")
    assert pseudonyms.secret_key(spark) == "made-up key"
    spark.conf.unset("spark.corpus.pseudonymKey")


def test_one_more_document_hardly_moves_the_limits(spark):
    long_words = [(i, " ".join(["extraordinarily"] * (20 + i % 7)), "de", "x") for i in range(201)]
    others = [(1000 + i, prose(i), "en", "y") for i in range(300)]
    limits = [quality.group_limits(spark.createDataFrame(long_words[:n] + others, SCHEMA)).where("lang = 'de'").first() for n in (199, 200, 201)]
    tops = [r.max_word_length for r in limits]
    assert max(tops) - min(tops) < 0.2 and sorted(tops) in (tops, tops[::-1])


def test_cards_beside_other_numbers(spark):
    # Made-up texts around well-known test card numbers.
    card, second = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = [card, f"{card} 12/27", f"{card} 123", f"12 {card}", f"no 7 {card} 12/27 123", f"{card} {second}", f"{card} 2024-02-29", f"{card} 10.0.0.1",
             "4111 1111 1111 1112 12/27", "1234567890123456789012345", f"{card} 12-x", "1 " * 30_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "made-up key").collect()}
    new = found[0].text
    assert new != card and [found[i].text for i in (1, 2, 3, 4, 10)] == [t.replace(card, new) for t in (texts[1], texts[2], texts[3], texts[4], texts[10])]
    assert all(found[i].text.startswith(f"{new} ") and texts[i][20:] not in found[i].text for i in (5, 6, 7))
    assert [found[i].n_replaced for i in range(12)] == [1, 1, 1, 1, 1, 2, 2, 2, 0, 0, 1, 0] and all(found[i].text == texts[i] for i in (8, 9, 11))


def test_toxic_spans_on_texts_not_learned_from(spark, no_docs):
    def row(i):
        words = prose(i, 80, 300).replace("w", "word").translate(str.maketrans("0123456789", "abcdefghij")).split()
        if i % 4 == 0:
            words[i % 80] = words[(i + 7) % 80] = "awfulword"
        return i, " ".join(words), int(i % 4 == 0)

    rows = [row(i) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows[:300], "doc_id bigint, text string, toxic int"))
    found = {r.doc_id: r for r in toxicity.scored(spark.createDataFrame([*rows[300:], (999, None, None)], "doc_id bigint, text string, toxic int"), model).collect()}
    assert sum((found[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows[300:]) >= 97 and found[999].score == 0
    assert {rows[300][1][s.start:s.end] for s in found[300].spans} == {"awfulword"}
    assert toxicity.train(spark.createDataFrame([], "doc_id bigint, text string, toxic int")).tag("text") == (0.0, [])
