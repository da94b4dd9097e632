"""Small file-system helpers through Spark's Hadoop configuration, so the
same code works on local disk and on shared cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def matching_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match a pattern such as ``/a/day=*/part=3``."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isDirectory())


def has_parquet_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet file directly."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds any file or folder that readers would see."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
