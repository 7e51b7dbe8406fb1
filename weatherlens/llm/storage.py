"""Reading corpus tables, cutting lineage and joining with small tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder in ``spark.checkpoint.dir``; only a local session without that setting gets a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that lost executors cost no recomputation.

    A written table, unlike ``DataFrame.checkpoint``, also forgets the
    constraints that the optimizer has gathered, which would grow with every
    turn of a loop of joins.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/corpus-steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hinted(small: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows; beyond that Spark shuffles the join.

    ``small`` must be cheap to read again, such as a checkpointed aggregate.
    """
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small
