"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, table_folder) and returns a DataFrame; all but
the last return documents with their columns unchanged.  :func:`run` writes
each result as Parquet into the shared checkpoint folder and hands what it
reads back to the next stage, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from weatherlens.llm import leaks, near_duplicates, packing, pseudonyms, quality
from weatherlens.llm.storage import checkpoint_folder, table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents within the quality limits of their language and source."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return leaks.without_leaks(docs, table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates and mail addresses in the texts by linked pseudonyms."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.secret_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokenized documents into sequences whose lengths are powers of two."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; the packed sequences."""
    docs = table(spark, folder, "documents")
    work = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
