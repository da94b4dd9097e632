"""Sinks of the document export: run state and exported documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


DOCUMENT_SCHEMA = "path string, format string, content binary, full_run boolean, space_key string, run_id string"


def write_run_state(manifest: DataFrame, summary: DataFrame, root: str, run_id: str) -> str:
    """Store the next manifest and the run summary as JSON in a new run
    folder, one line per entry.  ``position`` orders the entries, as the next
    run's manifest reader expects.  Returns the folder."""
    folder = f"{root.rstrip('/')}/run={run_id}"
    (manifest.withColumn("position", F.monotonically_increasing_id())
     .write.mode("errorifexists").json(f"{folder}/manifest"))
    summary.write.mode("errorifexists").json(f"{folder}/summary")
    return folder


def read_run_state(spark: SparkSession, folder: str, manifest_schema: str) -> DataFrame:
    return spark.read.schema(manifest_schema).json(f"{folder}/manifest")


def write_documents(docs: DataFrame, root: str, run_id: str, mode: str = "Incremental") -> None:
    """Store one payload per planned path, partitioned by space and run.

    Paths that climb out of the export root ('..' segments or absolute
    paths) are rejected.  A Full run marks its spaces as replaced, so
    readers ignore that space's earlier runs.
    """
    bad = F.col("path").rlike(r"(^|/)\.\.(/|$)") | F.col("path").startswith("/")
    checked = docs.withColumn("path", F.when(bad, F.raise_error(
        F.concat(F.lit("path leaves the export root: "), F.col("path")))).otherwise(F.col("path")))
    (checked.withColumn("run_id", F.lit(run_id)).withColumn("full_run", F.lit(mode == "Full"))
     .write.mode("append").partitionBy("space_key", "run_id").parquet(root))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current documents: per path the latest run; runs of a space older
    than its latest Full run are ignored."""
    # Space keys are text: 007 must not be read back as a number.
    df = spark.read.schema(DOCUMENT_SCHEMA).parquet(root)
    last_full = (df.filter("full_run").groupBy("space_key").agg(F.max("run_id").alias("_full")))
    live = (df.join(last_full, "space_key", "left")
            .filter(F.col("_full").isNull() | (F.col("run_id") >= F.col("_full"))))
    w = Window.partitionBy("space_key", "path").orderBy(F.col("run_id").desc())
    return (live.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("space_key", "path", "format", "content", "run_id"))
