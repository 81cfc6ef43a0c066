"""Small helpers that the corpus operations share: parameters of the session and written steps."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINTS = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the shared folder that the cluster names for checkpoints."""
    root = spark.conf.get(CHECKPOINTS, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {CHECKPOINTS} to a folder that all executors share")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared folder."""
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
