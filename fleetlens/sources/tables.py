"""Read the collected tables.

Every collected relation is stored as Parquet, one dataset per name, below a
root folder: ``<root>/<name>.parquet``.  Reading is lazy, so column pruning
and filters of the calling job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Relations collected from the fleet and the wiki, by dataset name.
COLLECTED_TABLES = [
    "login_events", "log_counters", "database_states", "server_probes", "server_logins",
    "db_principals", "role_members", "db_permissions", "db_objects", "copy_source",
    "page_listings", "export_manifest",
]
# Changes since a copy, fetched page contents, replica samples and system catalogs.
FOLLOW_UP_TABLES = ["copy_changes", "page_contents", "ag_database_samples", "server_catalogs"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One collected relation by name."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """One collected relation as a file stream.

    A dataset stored as a folder of files is streamed file by file; a
    dataset stored as one file is picked out of ``root`` by name.  A
    micro-batch takes files up to ``max_bytes_per_trigger``, one at least.
    """
    from fleetlens.sources.storage import is_dir
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
