"""Fleet inventory jobs over weekly probes and database snapshots."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import fleet as ops
from fleetlens.operators.capacity import latest_state
from fleetlens.plans import catalogs
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import read_table


def _probes(spark, root):
    return read_table(spark, root, "server_probes")


def _states(spark, root):
    return read_table(spark, root, "database_states")


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    return ops.read_roster(_probes(spark, root))


def scan_fleet(spark: SparkSession, root: str) -> DataFrame:
    roster = ops.read_roster(_probes(spark, root))
    return ops.scan_fleet(roster, _states(spark, root)).select(
        "source_server", "database_id", "name", "observed_at", "state", "state_desc")


def database_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.database_counts(_states(spark, root))


def config_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.config_profile(_probes(spark, root))


def configuration_changes(spark: SparkSession, root: str) -> DataFrame:
    """Server settings that changed between probes, from what to what."""
    return ops.configuration_changes(_probes(spark, root))


def volume_free_space(spark: SparkSession, root: str) -> DataFrame:
    return ops.volume_free_space(latest_state(_states(spark, root)))


def server_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.server_profile(_probes(spark, root), _states(spark, root))


def fleet_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Per listed server and probe snapshot: what runs there, with
    unreachable servers marked."""
    probes = _probes(spark, root)
    return ops.inventory(ops.read_roster(probes), probes, _states(spark, root))


def server_availability(spark: SparkSession, root: str) -> DataFrame:
    probes = _probes(spark, root)
    return ops.server_availability(ops.read_roster(probes), probes)


def cdc_databases(spark: SparkSession, root: str) -> DataFrame:
    return ops.cdc_databases(latest_state(_states(spark, root)))


def classify_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_health(_states(spark, root), ["source_server", "database_id", "observed_at"],
                               ["state_desc", "log_reuse_wait_desc"])


def feature_flags(spark: SparkSession, root: str) -> DataFrame:
    probes = _probes(spark, root)
    return ops.feature_flags(ops.read_roster(probes), probes, latest_state(_states(spark, root)))


def server_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The latest inventory row of every listed server with its feature flags."""
    probes, states = _probes(spark, root), _states(spark, root)
    roster = ops.read_roster(probes)
    return ops.server_inventory(roster, probes, states, ops.feature_flags(roster, probes, latest_state(states)))


def fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    inv = server_inventory(spark, root)
    probes = _probes(spark, root)
    flags = ops.feature_flags(ops.read_roster(probes), probes, latest_state(_states(spark, root)))
    return ops.fleet_summary(inv, flags)


def scan_flagged_databases(spark: SparkSession, root: str) -> DataFrame:
    """Log counter rows of the databases flagged as published or
    change-capture enabled in their latest snapshot."""
    counters = read_table(spark, root, "log_counters").withColumn(
        "database_name", F.rtrim("instance_name"))
    dbs = ops.flagged_databases(latest_state(_states(spark, root)))
    return ops.scan_flagged_databases(counters, dbs)


def report_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The report datasets built from the collected tables, by dataset name."""
    return {"server_inventory": server_inventory(spark, root),
            "cdc_databases": cdc_databases(spark, root),
            "change_capture_health": catalogs.change_capture_health(spark, root),
            "replication_objects": catalogs.replication_reconciliation(spark, root),
            "configuration_changes": configuration_changes(spark, root),
            "fleet_summary": fleet_summary(spark, root)}


def export_report_tables(spark: SparkSession, root: str, out_root: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Write the report datasets as CSV under one run suffix, below
    ``out_root`` (default: a ``reports`` folder below the shared checkpoint
    folder); returns (dataset, rows) counted from the written files."""
    out = (out_root or f"{checkpoint_root(spark)}/reports").rstrip("/")
    run = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    written = write_report_tables(report_tables(spark, root), out, run)
    counts = [spark.read.option("header", True).csv(f"{out}/{name}_{run}")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
              for name in written]
    if not counts:
        return spark.createDataFrame([], "dataset string, rows bigint")
    return reduce(DataFrame.unionByName, counts)


def write_report_tables(tables: dict[str, DataFrame], root: str, run_id: str) -> list[str]:
    """Store each non-empty report table as CSV with a header, all under one
    run suffix; returns the names written."""
    written = []
    for name, df in tables.items():
        if df.isEmpty():
            continue
        (df.write.mode("overwrite").option("header", True).option("quoteAll", True)
         .option("escape", '"').csv(f"{root.rstrip('/')}/{name}_{run_id}"))
        written.append(name)
    return written
