"""Activity audit jobs over the landed extended-event rows of a fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import audit as ops
from fleetlens.operators.audit import RAW_COLUMNS
from fleetlens.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events")


def login_audit_timeline(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Who logged in or out, from where, and whether it succeeded, newest
    first.  ``start``/``end`` bound the envelope time; omitted bounds leave
    the window open (the command line passes the previous UTC day)."""
    return ops.audit_timeline(_raw(spark, root), start, end)


def events_in_window(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return ops.events_in_window(_raw(spark, root), start, end)


def parse_events(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    return ops.parse_events(_raw(spark, root), on_error).select(*RAW_COLUMNS)


def shred_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.shred_events(ops.parse_events(_raw(spark, root)))


def login_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ops.login_outcomes(ops.shred_events(ops.parse_events(_raw(spark, root)))).select(
        "source_server", "event_time_utc", "event_name", "server_principal_name",
        "success_raw", "is_success")


def scan_event_glob(spark: SparkSession, root: str, pattern: str = "*.xel") -> DataFrame:
    return ops.scan_event_glob(_raw(spark, root), pattern)


def scan_event_files(spark: SparkSession, root: str, paths=None) -> DataFrame:
    """Rows of the listed rollover files; by default every file in the table."""
    raw = _raw(spark, root)
    if paths is None:
        paths = raw.select("file_name").distinct()
    return ops.scan_event_files(raw, paths)


def failed_logins_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_logins_daily(_raw(spark, root))


def distinct_principals_approx(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_principals_approx(_raw(spark, root))


def top_login_clients(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_login_clients(_raw(spark, root))


def session_history(spark: SparkSession, root: str) -> DataFrame:
    """Who was connected to which server, from when to when."""
    return ops.session_history(_raw(spark, root))


def write_timeline(timeline: DataFrame, path: str) -> None:
    """Store the timeline as Parquet by UTC day, newest first within a file.  A
    day with a large share of the events is written by several tasks."""
    from fleetlens.functions.events import utc_day
    (timeline.withColumn("day", utc_day(F.col("event_time_utc")))
     .hint("rebalance", "day").sortWithinPartitions("day", F.col("event_time_utc").desc())
     .write.mode("overwrite").partitionBy("day").parquet(path))
