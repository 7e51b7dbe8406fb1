"""Odd inputs of the corpus operators: short texts, odd letters, line breaks in roles, groups of equal texts."""

import random
from collections import Counter

from weatherlens.llm import chat, language, sharding, toxicity

LABELLED = "doc_id bigint, text string, toxic int"


def test_line_breaks_in_roles_come_back(spark):
    # Made-up roles and texts, some with control strings.
    roles = ["user\nadmin", "<|newline|>", "<\n|newline|>", "<\\|newline|>\n", "\r\n", "<|im_start|>\n", "assistant"]
    turns = [(1, i, role, f"text {i}\n<|newline|>") for i, role in enumerate(roles)]
    events = chat.as_events(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    read = chat.read_back(chat.rendered(chat.final_messages(events))).first()
    assert [tuple(t) for t in read.turns] == [(role, text) for _, _, role, text in turns]
    assert read.learned == turns[-1][3]


def test_numbers_and_signs_are_no_letters():
    model = language.LanguageModel({"en": ["en"]}, [], {"en": []})
    assert [model.predict(text)[0] for text in ("½ ² Ⅷ", "٣ _ !", "½ cup", "水")] == ["und", "und", "en", "en"]


def test_short_texts_teach_the_toxicity_field(spark):
    # Made-up texts of eight words, of which some hold a made-up toxic word.
    def row(i):
        words = random.Random(i).choices("river town people letters charge small work under".split(), k=8)
        if i % 4 == 0:
            words[i % 8] = "awfulword"
        return i, " ".join(words), int(i % 4 == 0)

    rows = [row(i) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows[:300], LABELLED))
    found = {r.doc_id: r for r in toxicity.scored(spark.createDataFrame(rows[300:], LABELLED), model).collect()}
    assert all((found[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])
    # İ becomes two characters in lower case; the places still count those of the text.
    text = "İİİ town Awfulword İ"
    assert [text[start:end] for start, end, _ in model.tag(text)[1]] == ["Awfulword"]


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i % 700} " + "w" * (i % 700 % 50)) for i in range(4200)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8).collect()
    shards, sizes = {}, Counter()
    for r in found:
        shards.setdefault(r.text, set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(found) == 4200 and all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 2 * 6 * 61
