"""Access audit jobs over the catalog snapshots of a fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import access as ops
from fleetlens.operators import audit
from fleetlens.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in
            ("db_principals", "server_logins", "role_members", "db_permissions", "db_objects")}


def _grant_parts(spark: SparkSession, root: str):
    t = _inputs(spark, root)
    users = ops.database_users(t["db_principals"], t["server_logins"])
    reach = ops.reachable_roles(t["role_members"])
    grants = ops.write_grants(ops.resolve_securables(t["db_permissions"], t["db_objects"]))
    direct = ops.direct_grants(users, grants)
    role = ops.role_grants(users, reach, t["db_principals"], grants)
    fixed = ops.fixed_role_grants(users, reach, t["db_principals"])
    return direct, role, fixed


GRANT_COLUMNS = ["source_server", "database_name", "database_user", "grant_source", "via_role",
                 "permission_name", "securable_class", "securable_name", "state_desc"]


def access_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Every write-capable grant held by every database user of the fleet."""
    return ops.access_report(*_grant_parts(spark, root))


def role_closure(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return ops.role_closure(t["role_members"], t["db_principals"])


def user_role_map(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return ops.user_role_map(ops.role_closure(t["role_members"], t["db_principals"]),
                             t["db_principals"])


def database_users(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return ops.database_users(t["db_principals"], t["server_logins"]).drop("sid")


def resolve_securables(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return ops.resolve_securables(t["db_permissions"], t["db_objects"]).select(
        "source_server", "database_name", "class_desc", "major_id", "minor_id",
        "grantee_principal_id", "permission_name", "state_desc", "securable_name")


def direct_grants(spark: SparkSession, root: str) -> DataFrame:
    return _grant_parts(spark, root)[0].select(*GRANT_COLUMNS).distinct()


def role_grants(spark: SparkSession, root: str) -> DataFrame:
    return _grant_parts(spark, root)[1].select(*GRANT_COLUMNS).distinct()


def fixed_role_grants(spark: SparkSession, root: str) -> DataFrame:
    return _grant_parts(spark, root)[2].select(*GRANT_COLUMNS).distinct()


def orphaned_users(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return ops.orphaned_users(ops.database_users(t["db_principals"], t["server_logins"]))


def writers_per_securable(spark: SparkSession, root: str) -> DataFrame:
    return ops.writers_per_securable(access_audit_report(spark, root))


def effective_write_access(spark: SparkSession, root: str) -> DataFrame:
    """Who can really change rows of which table, DENY taken into account."""
    t = _inputs(spark, root)
    return ops.effective_write_access(t["db_principals"], t["role_members"], t["db_permissions"], t["db_objects"])


def unused_write_access(spark: SparkSession, root: str, idle_days: int = 30) -> DataFrame:
    """Write-capable users whose login was not used lately: candidates for
    revoking access."""
    events = audit.login_outcomes(audit.shred_events(audit.parse_events(read_table(spark, root, "login_events"))))
    return ops.unused_write_access(access_audit_report(spark, root), events, idle_days)


def write_access_report(report: DataFrame, path: str) -> None:
    """Store the report as Parquet, one folder per server and database.  A
    database with a large share of the rows is written by several tasks."""
    (report.hint("rebalance", "source_server", "database_name")
     .sortWithinPartitions(*ops.REPORT_ORDER)
     .write.mode("overwrite").partitionBy("source_server", "database_name")
     .parquet(path))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]
