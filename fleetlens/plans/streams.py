"""Streaming jobs run to completion over the landed tables.

Each job streams a collected table into Parquet under the shared
checkpoint folder, waits until every available file is processed, and
returns the result as written.  In production the same functions run with
a processing-time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import read_table, stream_table
from fleetlens.streaming import audit_stream, copy_stream, log_monitor

# A micro-batch costs the same time for one small file as for many, and one file
# keeps few cores busy, so batches are bounded by size.
BATCH_BYTES = 1 << 30


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}/{uuid.uuid4().hex}"


def stream_audit_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed login events, appended as event files land."""
    base = _run_dir(spark, "audit")
    q = audit_stream.run_audit_stream(stream_table(spark, root, "login_events", BATCH_BYTES),
                                      f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_copy(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table copied by the streaming copy."""
    base = _run_dir(spark, "copy")
    q = copy_stream.run_copy_stream(stream_table(spark, root, "copy_source", BATCH_BYTES),
                                    f"{base}/target", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/target")


def stream_log_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The continuous log monitor's current rows after all counter files."""
    base = _run_dir(spark, "log_monitor")
    q = log_monitor.run_log_monitor(stream_table(spark, root, "log_counters", BATCH_BYTES),
                                    read_table(spark, root, "database_states"),
                                    f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return log_monitor.read_monitor(spark, f"{base}/out")
