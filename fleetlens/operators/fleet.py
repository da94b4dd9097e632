"""Fleet inventory: what runs where, as every weekly probe saw it.

The roster lists the servers to inventory; each probe snapshot holds one row
per roster entry, with every column after ``snapshot_at`` null when the
server did not answer.  Database snapshots are matched to roster entries by
name, ignoring case and surrounding white space, and are taken *as of* each
probe: a database counts at a probe if it was observed at or before it, and
its latest such row supplies its volume and flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import scaled
from fleetlens.functions.text import has_text, trim_ws

PROBE_DETAIL_COLUMNS = [
    "server_name", "product_version", "product_level", "edition", "engine_edition", "collation",
    "is_clustered", "is_hadr_enabled", "is_fulltext_installed", "local_tcp_port", "cpu_count",
    "socket_count", "windows_release", "total_physical_memory_kb",
    "available_physical_memory_kb", "settings",
]
# Configuration options reported as columns, by exact option name.
CONFIG_SETTINGS = [
    ("agent_xps", "Agent XPs"),
    ("database_mail", "Database Mail XPs"),
    ("clr_enabled", "clr enabled"),
    ("remote_access", "remote access"),
    ("xp_cmdshell", "xp_cmdshell"),
    ("min_memory_mb", "min server memory (MB)"),
    ("max_memory_mb", "max server memory (MB)"),
]
# Health labels: warn is tested first, then good; substrings count.
WARN_WORDS = ["UNREACHABLE", "Error", "Inactive", "NOT_HEALTHY", "SUSPENDED"]
GOOD_WORDS = ["HEALTHY", "Active", "SYNCHRONIZED", "ONLINE", "CONNECTED"]
GB = 1073741824


def server_key(c: Column) -> Column:
    """Case- and padding-blind server name used for matching."""
    return F.lower(trim_ws(c))


def answered(probes: DataFrame) -> Column:
    """True when any column after ``snapshot_at`` is set."""
    cols = [c for c in PROBE_DETAIL_COLUMNS if c in probes.columns]
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def read_roster(probes: DataFrame, column: str = "roster_name") -> DataFrame:
    """Servers to inventory: non-blank names, trimmed, one per name ignoring
    case, sorted by ``server_key``.  A missing column or an empty roster is
    an error."""
    if column not in probes.columns:
        raise ValueError(f"roster has no column {column!r}")
    names = probes.filter(has_text(F.col(column))).select(trim_ws(F.col(column)).alias("_n"))
    roster = (names.groupBy(F.lower("_n").alias("server_key"))
              .agg(F.min("_n").alias("server_name"))
              .orderBy("server_key"))
    if roster.isEmpty():
        raise ValueError("the roster lists no server")
    return roster


def scan_fleet(roster: DataFrame, relation: DataFrame) -> DataFrame:
    """Rows of a server-scoped relation from listed servers only."""
    keys = roster.select("server_key")
    return (relation.withColumn("server_key", server_key(F.col("source_server")))
            .join(keys, "server_key", "left_semi").drop("server_key"))


def database_counts(states: DataFrame) -> DataFrame:
    """Total, user (id > 4) and system databases ever observed per server."""
    ids = states.select("source_server", "database_id").distinct()
    return ids.groupBy("source_server").agg(
        F.count(F.lit(1)).alias("total_databases"),
        F.count_if(F.col("database_id") > 4).alias("user_databases"),
        F.count_if(F.col("database_id") <= 4).alias("system_databases"))


def _setting(name: str) -> Column:
    return F.get(F.filter("settings", lambda s: s["name"] == F.lit(name)), 0)["value_in_use"]


def config_columns() -> list[Column]:
    cols = [_setting(opt).alias(col) for col, opt in CONFIG_SETTINGS]
    mn, mx = _setting("min server memory (MB)"), _setting("max server memory (MB)")
    mem = F.when((mn == 0) & (mx >= 2147483647), F.lit("Dynamic/Default")).otherwise(F.lit("Configured"))
    return cols + [mem.alias("memory_allocation_type")]


def config_profile(probes: DataFrame) -> DataFrame:
    """Seven named settings as columns and the memory allocation type, per
    answering probe."""
    return probes.filter(answered(probes)).select("roster_name", "snapshot_at", *config_columns())


def configuration_changes(probes: DataFrame) -> DataFrame:
    """Settings whose value differs from the latest earlier probe that gives
    them; unanswered probes and missing settings are no change."""
    value = F.col("_s.value_in_use")
    given = (probes.filter(has_text(F.col("roster_name")))
             .select(server_key(F.col("roster_name")).alias("server_key"), "snapshot_at", F.explode("settings").alias("_s"))
             .filter(F.col("_s.name").isNotNull() & value.isNotNull())
             .groupBy("server_key", "snapshot_at", F.col("_s.name").alias("setting"))
             .agg(F.max(value).alias("new_value")))
    # One row per probe of a server: a year of one setting is 52 rows.
    earlier = Window.partitionBy("server_key", "setting").orderBy("snapshot_at")
    return (given.withColumns({"old_value": F.lag("new_value").over(earlier), "previous_at": F.lag("snapshot_at").over(earlier)})
            .filter(F.col("old_value") != F.col("new_value"))
            .select("server_key", "snapshot_at", "setting", "old_value", "new_value", "previous_at"))


def volume_free_space(latest_states: DataFrame, keys=("source_server",)) -> DataFrame:
    """Free GB summed over distinct (volume, rounded free GB) pairs; a volume
    seen with two rounded sizes counts twice."""
    pairs = latest_states.select(*keys, "volume_mount_point",
                                 scaled(F.col("volume_available_bytes"), GB).alias("_gb")).distinct()
    return pairs.groupBy(*keys).agg(F.sum("_gb").cast("decimal(18,2)").alias("free_space_gb"))


def fleet_facts_as_of(probes: DataFrame, states: DataFrame) -> DataFrame:
    """Per (server_key, snapshot_at): database counts, free space and the
    change-capture flag from each database's latest state at that time.

    Every snapshot counts as a change at the server's next probe.  What a
    database adds to the totals, and what its state before no longer does, are
    summed per probe; running sums then give the totals of each probe.  A
    database that stays as it is costs nothing at later probes.
    """
    times = probes.select(server_key(F.col("roster_name")).alias("server_key"), "snapshot_at").dropna().distinct()
    listed = times.groupBy("server_key").agg(F.sort_array(F.collect_list("snapshot_at")).alias("_times"))
    free = scaled(F.col("volume_available_bytes"), GB).alias("gb")
    state = F.struct("observed_at", "name", F.struct("volume_mount_point", free).alias("volume"),
                     F.coalesce(F.col("is_cdc_enabled") == 1, F.lit(False)).cast("int").alias("cdc"))
    per_database = Window.partitionBy("server_key", "database_id").orderBy("snapshot_at")
    changes = (states.select(server_key(F.col("source_server")).alias("server_key"), "database_id", "observed_at", state.alias("_s"))
               .filter(F.col("database_id").isNotNull()).join(listed, "server_key")
               .withColumn("snapshot_at", F.get(F.filter("_times", lambda t: t >= F.col("observed_at")), F.lit(0)))
               .filter(F.col("snapshot_at").isNotNull())
               .groupBy("server_key", "database_id", "snapshot_at").agg(F.max("_s").alias("_s"))
               .withColumn("_before", F.lag("_s").over(per_database)))

    new = F.col("_before").isNull().cast("int")
    counted = changes.select(
        "server_key", "snapshot_at", new.alias("all"), (new * (F.col("database_id") > 4).cast("int")).alias("user"),
        (F.col("_s.cdc") - F.coalesce("_before.cdc", F.lit(0))).alias("cdc"))

    # A volume and its rounded free space count once, however many databases report them.
    volume = ["server_key", "volume_mount_point", "gb"]
    reports = (changes.select("server_key", "snapshot_at", F.inline(F.array(
                   F.struct(F.col("_s.volume").alias("v"), F.lit(1).alias("n")),
                   F.struct(F.col("_before.volume").alias("v"), F.when(F.col("_before").isNotNull(), -1).alias("n")))))
               .filter("n is not null and v.gb is not null").select("server_key", "snapshot_at", "v.*", "n")
               .groupBy(*volume, "snapshot_at").agg(F.sum("n").alias("n")))
    so_far = F.sum("n").over(Window.partitionBy(*volume).orderBy("snapshot_at"))
    shown = (so_far > 0).cast("int") - (so_far - F.col("n") > 0).cast("int")
    space = (reports.withColumn("shown", shown)
             .select("server_key", "snapshot_at", F.col("shown").alias("volumes"), (F.col("shown") * F.col("gb")).alias("gb")))

    sums = ("all", "user", "cdc", "volumes", "gb")
    to_probe = Window.partitionBy("server_key").orderBy("snapshot_at")
    total = {c: F.coalesce(F.sum(c).over(to_probe), F.lit(0)) for c in sums}
    return (times.unionByName(counted, allowMissingColumns=True).unionByName(space, allowMissingColumns=True)
            .groupBy("server_key", "snapshot_at").agg(*(F.sum(c).alias(c) for c in sums))
            .select("server_key", "snapshot_at", total["all"].alias("total_databases"), total["user"].alias("user_databases"),
                    (total["all"] - total["user"]).alias("system_databases"), (total["cdc"] > 0).alias("has_cdc"),
                    F.when(total["volumes"] > 0, total["gb"]).cast("decimal(18,2)").alias("free_space_gb")))


def _case_sensitivity(collation: Column) -> Column:
    return (F.when(collation.contains("_CS_"), F.lit("Case-Sensitive"))
            .when(collation.contains("_CI_"), F.lit("Case-Insensitive"))
            .otherwise(F.lit("Unknown")))


def _profile_columns() -> list[Column]:
    return [
        _case_sensitivity(F.col("collation")).alias("case_sensitivity"),
        F.coalesce(F.col("is_fulltext_installed"), F.lit(0)).alias("is_fulltext_installed"),
        F.col("local_tcp_port").alias("sql_port"),
        F.col("cpu_count"),
        F.col("windows_release").alias("operating_system"),
        scaled(F.col("total_physical_memory_kb"), 1048576).alias("total_memory_gb"),
        scaled(F.col("available_physical_memory_kb"), 1048576).alias("available_memory_gb"),
    ]


def server_profile(probes: DataFrame, states: DataFrame) -> DataFrame:
    """One descriptive row per answering probe with counts and free space."""
    facts = fleet_facts_as_of(probes, states)
    p = (probes.filter(answered(probes))
         .withColumn("server_key", server_key(F.col("roster_name")))
         .join(facts, ["server_key", "snapshot_at"], "left"))
    return p.select(
        "roster_name", "snapshot_at", "server_name", "product_version", "edition",
        *_profile_columns(),
        config_columns()[-1],
        F.coalesce(F.col("total_databases"), F.lit(0)).alias("total_databases"),
        "free_space_gb")


def inventory(roster: DataFrame, probes: DataFrame, states: DataFrame,
              more: dict[str, Column] | None = None) -> DataFrame:
    """One row per listed server and probe snapshot; servers that did not
    answer are marked UNREACHABLE with 'N/A' text and null numbers.  ``more``
    adds columns over the probe row, null for those servers."""
    keyed = (probes.withColumn("server_key", server_key(F.col("roster_name")))
             .join(roster.select("server_key"), "server_key", "left_semi")
             .withColumn("_answered", answered(probes)))
    detail = [c for c in PROBE_DETAIL_COLUMNS]
    best = (keyed.groupBy("server_key", "snapshot_at")
            .agg(F.max(F.struct("_answered", *detail)).alias("_p"))
            .select("server_key", "snapshot_at", "_p.*"))
    facts = fleet_facts_as_of(probes, states)
    b = best.join(facts, ["server_key", "snapshot_at"], "left")
    up = F.col("_answered")

    def text(c: Column, name: str) -> Column:
        return F.when(up, c).otherwise(F.lit("N/A")).alias(name)

    def num(c: Column, name: str) -> Column:
        return F.when(up, c).alias(name)

    return b.select(
        "server_key", "snapshot_at",
        text(F.col("server_name"), "server_name"),
        F.when(up, F.col("product_version")).otherwise(F.lit("UNREACHABLE")).alias("product_version"),
        text(F.col("product_level"), "product_level"),
        text(F.col("edition"), "edition"),
        num(F.col("engine_edition"), "engine_edition"),
        num(F.col("is_clustered"), "is_clustered"),
        num(F.col("is_hadr_enabled"), "is_hadr_enabled"),
        text(F.col("collation"), "collation"),
        text(_case_sensitivity(F.col("collation")), "case_sensitivity"),
        num(F.coalesce(F.col("is_fulltext_installed"), F.lit(0)), "is_fulltext_installed"),
        num(F.col("local_tcp_port"), "sql_port"),
        num(F.col("cpu_count"), "cpu_count"),
        num(F.col("socket_count"), "socket_count"),
        text(F.col("windows_release"), "operating_system"),
        num(scaled(F.col("total_physical_memory_kb"), 1048576), "total_memory_gb"),
        num(scaled(F.col("available_physical_memory_kb"), 1048576), "available_memory_gb"),
        text(config_columns()[-1], "memory_allocation_type"),
        num(F.coalesce(F.col("total_databases"), F.lit(0)), "total_databases"),
        num(F.coalesce(F.col("user_databases"), F.lit(0)), "user_databases"),
        num(F.coalesce(F.col("system_databases"), F.lit(0)), "system_databases"),
        num(F.col("free_space_gb"), "free_space_gb"),
        F.coalesce(up & F.col("has_cdc"), F.lit(False)).alias("has_cdc"),
        *[num(c, name) for name, c in (more or {}).items()])


INVENTORY_COLUMNS = [
    "server_name", "product_version", "product_level", "major_version", "edition", "engine_edition", "update_level",
    "kb_article", "machine_name", "is_clustered", "is_hadr_enabled", "collation", "case_sensitivity",
    "is_fulltext_installed", "total_databases", "user_databases", "system_databases",
    *[name for name, _ in CONFIG_SETTINGS], "memory_allocation_type", "sql_port", "cpu_count", "socket_count",
    "operating_system", "operating_system_version", "total_memory_gb", "available_memory_gb",
    "total_virtual_memory_gb", "available_virtual_memory_gb", "free_space_gb", "full_version",
    "has_ag", "has_replication", "has_cdc",
]
# Not collected by the probes; kept so that the report has all its columns.
NOT_PROBED = {"update_level": "string", "kb_article": "string", "operating_system_version": "string",
              "total_virtual_memory_gb": "decimal(18,2)", "available_virtual_memory_gb": "decimal(18,2)",
              "full_version": "string"}


def server_inventory(roster: DataFrame, probes: DataFrame, states: DataFrame, flags: DataFrame) -> DataFrame:
    """The full inventory row of every listed server at its latest probe.

    Only that probe is matched with database snapshots, so earlier probes
    cost nothing beyond their scan.
    """
    keyed = probes.withColumn("server_key", server_key(F.col("roster_name")))
    newest = keyed.groupBy("server_key").agg(F.max("snapshot_at").alias("snapshot_at"))
    latest = keyed.join(newest, ["server_key", "snapshot_at"], "left_semi").drop("server_key")
    more = {name: _setting(option) for name, option in CONFIG_SETTINGS}
    more["major_version"] = F.substring_index("product_version", ".", 1)
    more["machine_name"] = F.substring_index("server_name", "\\", 1)
    more |= {name: F.lit(None).cast(kind) for name, kind in NOT_PROBED.items()}
    return (inventory(roster, latest, states, more)
            .join(flags.select("server_key", "has_ag", "has_replication"), "server_key", "left")
            .select("server_key", "snapshot_at", *INVENTORY_COLUMNS))


def server_availability(roster: DataFrame, probes: DataFrame) -> DataFrame:
    """How often each listed server answered, and when it last did."""
    keyed = (probes.withColumn("server_key", server_key(F.col("roster_name")))
             .withColumn("_answered", answered(probes))
             .groupBy("server_key", "snapshot_at").agg(F.max("_answered").alias("_up")))
    per = keyed.groupBy("server_key").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("_up")).alias("answered"),
        F.max(F.when(F.col("_up"), F.col("snapshot_at"))).alias("last_answered"))
    return (roster.select("server_key").join(per, "server_key", "left")
            .select("server_key",
                    F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
                    F.coalesce("answered", F.lit(0)).alias("answered"),
                    "last_answered",
                    (F.coalesce("answered", F.lit(0)) == 0).alias("never_answered")))


def cdc_databases(latest_states: DataFrame) -> DataFrame:
    """Databases whose latest snapshot has change capture enabled."""
    return (latest_states.filter(F.col("is_cdc_enabled") == 1)
            .select("source_server", "database_id", F.col("name").alias("database_name"),
                    "compatibility_level"))


def classify_health(df: DataFrame, id_cols: list[str], value_cols: list[str],
                    whole_word: bool = False) -> DataFrame:
    """One row per input row and status column with a ``warn`` / ``good`` /
    null label by case-insensitive substring match, warn tested first.
    ``whole_word`` anchors the words so that DISCONNECTED is not good."""
    def pattern(words):
        body = "|".join(words)
        return f"(?i)\\b({body})\\b" if whole_word else f"(?i)({body})"
    long = df.select(*id_cols, *[F.col(c).cast("string").alias(c) for c in value_cols]).unpivot(
        id_cols, value_cols, "column_name", "value")
    v = F.col("value")
    return long.withColumn(
        "label", F.when(v.rlike(pattern(WARN_WORDS)), F.lit("warn"))
        .when(v.rlike(pattern(GOOD_WORDS)), F.lit("good")))


def feature_flags(roster: DataFrame, probes: DataFrame, latest_states: DataFrame) -> DataFrame:
    """Per listed server: availability groups (HADR enabled at its latest
    answering probe), replication (a published or distributor database) and
    change capture (an enabled database), from the latest snapshots."""
    last_probe = (probes.filter(answered(probes))
                  .withColumn("server_key", server_key(F.col("roster_name")))
                  .groupBy("server_key")
                  .agg(F.max_by("is_hadr_enabled", "snapshot_at").alias("_hadr")))
    dbs = (latest_states.withColumn("server_key", server_key(F.col("source_server")))
           .groupBy("server_key")
           .agg(F.max((F.col("is_published") == 1) | (F.col("is_distributor") == 1)).alias("_repl"),
                F.max(F.col("is_cdc_enabled") == 1).alias("_cdc"),
                F.count_if(F.col("is_distributor") == 1).alias("distributor_databases")))
    return (roster.select("server_key")
            .join(last_probe, "server_key", "left").join(dbs, "server_key", "left")
            .select("server_key",
                    F.coalesce(F.col("_hadr") == 1, F.lit(False)).alias("has_ag"),
                    F.coalesce("_repl", F.lit(False)).alias("has_replication"),
                    F.coalesce("_cdc", F.lit(False)).alias("has_cdc"),
                    F.coalesce("distributor_databases", F.lit(0)).alias("distributor_databases")))


def fleet_summary(inventory_latest: DataFrame, flags: DataFrame) -> DataFrame:
    """Counts of listed servers (unreachable included), of servers with each
    feature, and of distributor databases."""
    # Both inputs in one aggregate: a marker column tells their rows apart.
    inv = inventory_latest.select(F.lit(True).alias("_inv"), "product_version")
    fl = flags.select(F.lit(False).alias("_inv"), "has_ag", "has_replication", "has_cdc",
                      "distributor_databases")
    flag = ~F.col("_inv")
    return inv.unionByName(fl, allowMissingColumns=True).agg(
        F.count_if("_inv").alias("listed_servers"),
        F.count_if(F.col("_inv") & (F.col("product_version") == "UNREACHABLE")).alias("unreachable_servers"),
        F.count_if(flag & F.col("has_ag")).alias("servers_with_ag"),
        F.count_if(flag & F.col("has_replication")).alias("servers_with_replication"),
        F.count_if(flag & F.col("has_cdc")).alias("servers_with_cdc"),
        F.sum(F.when(flag, F.col("distributor_databases"))).cast("bigint").alias("distributor_databases"))


def flagged_databases(latest_states: DataFrame, flags=("is_published", "is_cdc_enabled")) -> DataFrame:
    """(source_server, database_name) of databases with any of ``flags`` set."""
    cond = reduce(lambda a, b: a | b, [F.col(f) == 1 for f in flags])
    return latest_states.filter(cond).select("source_server", F.col("name").alias("database_name"))


def scan_flagged_databases(relation: DataFrame, databases: DataFrame) -> DataFrame:
    """Rows of a per-database relation over the flagged databases only."""
    return relation.join(databases.distinct(), ["source_server", "database_name"], "left_semi")


# Availability groups and change capture --------------------------------------

CDC_JOB_TYPES = {"capture": "Capture", "cleanup": "Cleanup"}


def hadr_servers(probes: DataFrame) -> DataFrame:
    """(server_key) of servers whose latest answering probe has HADR on."""
    latest = (probes.filter(answered(probes))
              .groupBy(server_key(trim_ws(F.col("roster_name"))).alias("server_key"))
              .agg(F.max_by("is_hadr_enabled", "snapshot_at").alias("_hadr")))
    return latest.filter(F.col("_hadr") == 1).select("server_key")


def _on_hadr(df: DataFrame, hadr: DataFrame) -> DataFrame:
    return (df.withColumn("server_key", server_key(F.col("source_server")))
            .join(hadr, "server_key", "left_semi").drop("server_key"))


def ag_replicas(groups: DataFrame, group_states: DataFrame, replicas: DataFrame,
                replica_states: DataFrame, hadr: DataFrame) -> DataFrame:
    """Availability-group replicas with mode, role and health, as every
    HADR-enabled server reports them; replicas without state are kept."""
    g = groups.select("source_server", "group_id", F.col("name").alias("ag_name"))
    gs = group_states.select("source_server", "group_id", "primary_replica",
                             F.col("synchronization_health_desc").alias("ag_health"))
    rs = replica_states.select("source_server", "replica_id", "role_desc", "connected_state_desc",
                               F.col("synchronization_health_desc").alias("replica_health"),
                               "operational_state_desc", "last_connect_error_description")
    j = (_on_hadr(g, hadr).join(gs, ["source_server", "group_id"])
         .join(replicas, ["source_server", "group_id"])
         .join(rs, ["source_server", "replica_id"], "left"))
    return j.select("source_server", "ag_name", "primary_replica", "ag_health", "replica_server_name",
                    "availability_mode_desc", "failover_mode_desc", "endpoint_url",
                    "secondary_role_allow_connections_desc", "seeding_mode_desc", "role_desc",
                    "connected_state_desc", "replica_health", "operational_state_desc",
                    "last_connect_error_description")


def ag_databases(groups: DataFrame, replicas: DataFrame, db_states: DataFrame, databases: DataFrame,
                 hadr: DataFrame) -> DataFrame:
    """Synchronization state, suspension and queues per replica and
    database; the database name is null when the id is unknown locally."""
    g = groups.select("source_server", "group_id", F.col("name").alias("ag_name"))
    r = replicas.select("source_server", "replica_id", "group_id", "replica_server_name")
    d = databases.select("source_server", "database_id", F.col("name").alias("database_name")).distinct()
    j = (_on_hadr(db_states, hadr).join(r, ["source_server", "replica_id"])
         .join(g, ["source_server", "group_id"]).join(d, ["source_server", "database_id"], "left"))
    return j.select("source_server", "ag_name", "replica_server_name", "database_name",
                    "synchronization_state_desc", "synchronization_health_desc", "is_suspended",
                    "suspend_reason_desc", "log_send_queue_size", "redo_queue_size",
                    "last_redone_time", "last_sent_time")


def ag_listeners(groups: DataFrame, listeners: DataFrame, addresses: DataFrame, hadr: DataFrame) -> DataFrame:
    """One row per listener address; listeners without addresses kept."""
    g = groups.select("source_server", "group_id", F.col("name").alias("ag_name"))
    j = (_on_hadr(g, hadr).join(listeners, ["source_server", "group_id"])
         .join(addresses, ["source_server", "listener_id"], "left"))
    return j.select("source_server", "ag_name", "dns_name", "port", "ip_address", "ip_subnet_mask",
                    F.col("state_desc").alias("address_state"))


def cdc_tables(change_tables: DataFrame, tables: DataFrame, captured_columns: DataFrame) -> DataFrame:
    """Capture instances with schema-qualified source table and the number
    of captured columns (0 when none)."""
    scope = ["source_server", "database_name"]
    t = tables.select(*scope, F.col("object_id").alias("source_object_id"),
                      F.concat_ws(".", "schema_name", "name").alias("source_table"))
    counts = captured_columns.groupBy(*scope, "object_id").agg(F.count(F.lit(1)).alias("_cols"))
    j = (change_tables.join(t, [*scope, "source_object_id"])
         .join(counts, [*scope, "object_id"], "left"))
    return j.select(*scope, "capture_instance", "source_table",
                    F.coalesce("_cols", F.lit(0)).alias("captured_columns"), "create_date",
                    "supports_net_changes", "has_drop_pending", "role_name", "index_name", "filegroup_name")


def cdc_jobs(jobs_config: DataFrame, jobs: DataFrame, cdc_dbs: DataFrame) -> DataFrame:
    """Capture and cleanup job settings of change-capture databases; job
    name and status are null when the job is missing."""
    j = (jobs_config.join(cdc_dbs.select("source_server", "database_id", "database_name"),
                          ["source_server", "database_id"])
         .join(jobs.select("source_server", "job_id", F.col("name").alias("job_name"), "enabled"),
               ["source_server", "job_id"], "left"))
    from fleetlens.operators.replication import decode
    return j.select("source_server", "database_name",
                    F.coalesce(F.when(F.lower("job_type") == "capture", F.lit("Capture"))
                               .when(F.lower("job_type") == "cleanup", F.lit("Cleanup")),
                               F.lit("Unknown")).alias("job_type"),
                    "job_name", decode(F.col("enabled"), {1: "Enabled", 0: "Disabled"}, otherwise=None).alias("job_status"),
                    "maxtrans", "maxscans", "continuous", "pollinginterval", "retention", "threshold")
