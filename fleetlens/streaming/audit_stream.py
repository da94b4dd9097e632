"""Parse and shred login events continuously as event rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.operators import audit as ops

OUTPUT_COLUMNS = ["source_server", "file_name", "event_time_utc", "event_name", "database_name",
                  "server_principal_name", "client_app_name", "client_hostname",
                  "client_ip_address", "session_id", "is_success"]


def audit_events(raw_stream: DataFrame) -> DataFrame:
    """Stateless: tolerant parse, shred and outcome of every event row."""
    return ops.login_outcomes(ops.shred_events(ops.parse_events(raw_stream))).select(*OUTPUT_COLUMNS)


def run_audit_stream(raw_stream: DataFrame, output_path: str, checkpoint_path: str,
                     available_now: bool = True, processing_time: str | None = None):
    """Append parsed events to Parquet at ``output_path``.  The file sink
    and the checkpoint make output exactly-once across restarts."""
    writer = (audit_events(raw_stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(output_path)
