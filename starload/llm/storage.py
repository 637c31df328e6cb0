"""Intermediate results that other stages read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starload.plans.warehouse import ensure_checkpoint_dir


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's shared checkpoint folder.

    Later reads neither compute them again nor depend on the executors that
    made them.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def written(frame: DataFrame) -> DataFrame:
    """The same rows as a Parquet table in the checkpoint folder, for wide rows of which later steps read some columns."""
    path = f"{ensure_checkpoint_dir(frame.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
