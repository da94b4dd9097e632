"""Intermediate tables in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import checkpoint_root


class Scratch:
    """A new folder of ``spark.checkpoint.dir`` for the tables of one run.

    Writing a table and reading it back cuts its lineage: executors lost later
    cost no work done before it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")
