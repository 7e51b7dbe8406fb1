"""Exact copies of documents, found by merging sorted digest runs in a tree.

Every partition of the documents writes a run: its texts' digests in order,
each row with its document's id.  Runs then meet in rounds.  In each round the
runs numbered alike but for their lowest digit are merged into one, and every
digest keeps one row with the surviving id and the number of documents behind
it.  So a text with very many copies never sends more than one row per run,
and a run of any length is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from weatherlens.llm.storage import checkpointed


def _merged(runs: DataFrame, survivor) -> DataFrame:
    return runs.groupBy("run", "digest", "size").agg(survivor("best").alias("best"), F.sum("copies").alias("copies"))


def copy_groups(docs: DataFrame, keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical, which is verified by their SHA-256 digest
    and their length in bytes; a null text counts as an empty one.  Of equal
    texts the document with the ``smallest`` (or ``largest``) id stays, and
    ``keep_id`` names it.  ``fan_in`` runs are merged at once, so 4096
    partitions take four rounds.

    Documents should have unique ids: rows that share the surviving id are all
    kept.  A null id survives only where no copy has one; such rows have a null
    ``keep_id`` and are kept.  Texts of any length take one row of fixed size
    in the runs.  Other columns are ignored, and an empty table gives an empty
    result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    survivor = F.min if keep == "smallest" else F.max
    text = F.coalesce("text", F.lit(""))
    leaves = checkpointed(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("size"), F.spark_partition_id().alias("run"))
        .sortWithinPartitions("digest"))
    last_run = leaves.agg(F.max("run")).first()[0] or 0
    runs = _merged(leaves.select("run", "digest", "size", F.col("doc_id").alias("best"), F.lit(1).cast("bigint").alias("copies")), survivor)
    while last_run:
        last_run //= fan_in
        runs = _merged(runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), survivor)
    repeated = runs.where("copies > 1").select("digest", "size", "best", "copies")
    found = leaves.join(repeated, ["digest", "size"], "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
