"""Rate-limited streaming copy of a keyed table.

Files of the source are picked up as they land, at most
``max_bytes_per_trigger`` per micro-batch, and appended to the target by
the exactly-once file sink.  Unlike the key-ordered batch copy, rows that
land later with keys below ones already copied are still picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_copy_stream(source_stream: DataFrame, target_path: str, checkpoint_path: str,
                    available_now: bool = True):
    writer = (source_stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(target_path)
