"""Corpus jobs over a folder of tables: each takes (spark, table_folder) and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from weatherlens.llm import chat, exact_copies, filter_audit, language, leaks, licences, near_duplicates, packing, pseudonyms, quality, sharding, toxicity, turn_repair
from weatherlens.llm.storage import hinted, table


def _held_out() -> Column:
    """A fifth of the documents, by id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text measures, whether the base rule fails, and whether its language and source's limits keep it."""
    return quality.judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with each document's place in its shard."""
    sharded = sharding.shard_by_bytes(table(spark, folder, "documents"), shards=16)
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the text under the loss mask, read back from the rendered text."""
    read = chat.read_back(chat.rendered(chat.final_messages(chat.as_events(conversations))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and mail addresses replaced by linked pseudonyms."""
    return pseudonyms.with_pseudonyms(table(spark, folder, "documents"), pseudonyms.secret_key(spark)).select("doc_id", "text", "n_replaced")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with the sequence each lies in and a digest of its ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.packed(table(spark, folder, "documents"), file, longest=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the alignment score."""
    return leaks.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learned from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out()))
    return language.predicted(docs, model).select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str, sample: int = 20_000) -> DataFrame:
    """A toxicity score for every document, learned from about ``sample`` labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~_held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    model = toxicity.train(docs.select("doc_id", "text").join(hinted(chosen, 2 * sample), "doc_id"))
    scores = toxicity.scored(docs, model)
    return scores.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").alias("n_toxic_words"), "spans")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.licence_notices(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order of the filters."""
    return filter_audit.audited(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the newest of its exact copies, which is the one to keep."""
    return exact_copies.copy_groups(table(spark, folder, "documents"), keep="largest")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest repair, and a digest of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return turn_repair.repaired(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
