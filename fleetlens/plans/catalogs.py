"""Reports over the collected system catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import catalogs as ops
from fleetlens.sources.tables import read_table


def _catalogs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "server_catalogs")


def failover_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How often, and how much at worst, a failover would have lost data."""
    return ops.failover_exposure(_catalogs(spark, root), read_table(spark, root, "ag_database_samples"))


def change_capture_health(spark: SparkSession, root: str) -> DataFrame:
    """Change-capture databases, and whether their log is stuck."""
    return ops.change_capture_health(read_table(spark, root, "database_states"), _catalogs(spark, root))


def replication_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What publishers and distributors know of replication, side by side."""
    catalogs = _catalogs(spark, root)
    return ops.replication_reconciliation(ops.publisher_objects(catalogs), ops.distributor_objects(catalogs))
