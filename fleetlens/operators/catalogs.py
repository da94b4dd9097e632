"""Reports over ``server_catalogs``: the system catalogs of all servers, kept
in one table with a ``catalog`` column that names where a row comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.events import utc_day

DATABASE = ["source_server", "database_name"]


def catalog_rows(catalogs: DataFrame, name: str, *columns) -> DataFrame:
    """The given columns of one catalog, one row per id of a server."""
    return (catalogs.filter(F.col("catalog") == name).dropDuplicates(["source_server", "id"])
            .select("source_server", *columns))


def failover_exposure(catalogs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per replicated database and UTC day, how often a failover would have
    lost data, and how much log (KB) at worst.

    A secondary is usable when it is not suspended and reports its queue;
    the one with the shortest queue decides what a failover would lose.
    """
    groups = catalog_rows(catalogs, "ag_groups", F.col("id").alias("group_id"), F.col("name").alias("group_name"),
                          F.lower("primary_replica").alias("_primary"))
    members = (catalog_rows(catalogs, "ag_members", F.col("id").alias("replica_id"), "group_id",
                            F.lower("replica_server_name").alias("_replica"))
               .join(groups, ["source_server", "group_id"])
               .withColumn("_secondary", F.coalesce(F.col("_replica") != F.col("_primary"), F.lit(True))))
    queue = F.col("log_send_queue_size")
    usable = F.col("_secondary") & ~F.col("is_suspended") & queue.isNotNull()
    database = ["source_server", "group_id", "group_name", "database_name"]
    moments = (samples.join(members, ["source_server", "replica_id"]).groupBy(*database, "observed_at")
               .agg(F.min(F.when(usable, queue)).alias("_loss"),
                    F.max(usable & F.col("synchronization_state_desc").eqNullSafe(F.lit("SYNCHRONIZED"))).alias("_lossless")))
    return (moments.groupBy(*database, utc_day(F.col("observed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("moments"), F.count_if(F.col("_loss").isNull()).alias("unprotected"),
                 F.count_if("_lossless").alias("lossless"), F.max("_loss").alias("worst_loss_kb")))


def change_capture_health(states: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Databases with change capture on, what they capture and for how long
    they keep it; ``blocked`` if the log waits for a reader that is not
    running, so it keeps growing."""
    latest = (states.groupBy("source_server", F.col("name").alias("database_name"), "observed_at")
              .agg(F.max(F.col("is_cdc_enabled") == 1).alias("on"),
                   F.max(F.col("log_reuse_wait_desc").eqNullSafe(F.lit("REPLICATION"))).alias("held"))
              .groupBy(*DATABASE).agg(F.max(F.struct("observed_at", "on", "held")).alias("_s"))
              .filter("_s.on").select(*DATABASE, F.col("_s.held").alias("log_held")))
    tables = (catalog_rows(catalogs, "capture_tables", "database_name", "captured_columns").groupBy(*DATABASE)
              .agg(F.count(F.lit(1)).alias("_instances"),
                   F.sum(F.coalesce(F.array_size("captured_columns"), F.lit(0))).alias("_columns")))
    kind = F.lower("job_type")
    jobs = (catalog_rows(catalogs, "capture_jobs", "database_name", "job_type", "enabled", "retention").groupBy(*DATABASE)
            .agg(F.max((kind == "capture") & (F.col("enabled") == 1)).alias("_running"),
                 F.max(F.when(kind == "cleanup", F.col("retention"))).cast("bigint").alias("retention_minutes")))
    running = F.coalesce("_running", F.lit(False))
    return (latest.join(tables, DATABASE, "left").join(jobs, DATABASE, "left")
            .select(*DATABASE, F.coalesce("_instances", F.lit(0)).alias("instances"),
                    F.coalesce("_columns", F.lit(0)).alias("captured_columns"), running.alias("capture_running"),
                    "retention_minutes", "log_held", (F.col("log_held") & ~running).alias("blocked")))


OBJECT_NAMES = ["publisher", "publisher_db", "publication", "article", "subscriber", "subscriber_db"]
NO_SUBSCRIBER = ["virtual", "(unknown)"]


def _objects(df: DataFrame, kind: str, status: str | None = None, **names: str | Column) -> DataFrame:
    """Rows of one kind under the common names, in lower case."""
    def name(n: str) -> Column:
        c = names.get(n, F.lit(None))
        return F.lower(F.col(c) if isinstance(c, str) else c.cast("string")).alias(n)
    code = F.col(status) if status else F.lit(None)
    return df.select(F.lit(kind).alias("kind"), *map(name, OBJECT_NAMES), code.cast("int").alias("status"))


def publisher_objects(catalogs: DataFrame) -> DataFrame:
    """Publications, articles and subscriptions as publishers record them."""
    pubs = catalog_rows(catalogs, "pub_publications", "database_name", F.col("id").alias("pubid"),
                        F.col("name").alias("publication"))
    articles = catalog_rows(catalogs, "pub_articles", "database_name", "pubid", F.col("id").alias("artid"),
                            F.col("name").alias("article")).join(pubs, [*DATABASE, "pubid"])
    subscribed = (catalog_rows(catalogs, "pub_subscriptions", "database_name", "artid", "srvname", "dest_db", "status")
                  .filter(~F.coalesce(F.lower("srvname").isin(NO_SUBSCRIBER), F.lit(False)))
                  .join(articles, [*DATABASE, "artid"]))
    where = {"publisher": "source_server", "publisher_db": "database_name", "publication": "publication"}
    return (_objects(pubs, "publication", **where)
            .unionByName(_objects(articles, "article", article="article", **where))
            .unionByName(_objects(subscribed, "subscription", "status", subscriber="srvname", subscriber_db="dest_db", **where)))


def distributor_objects(catalogs: DataFrame) -> DataFrame:
    """The same objects as distributors record them; servers are known there
    by a number, which stands in for a missing name."""
    servers = catalog_rows(catalogs, "linked_servers", F.col("id").alias("_id"), F.col("name").alias("_name"))

    def named(df: DataFrame, column: str) -> DataFrame:
        known = servers.withColumnsRenamed({"_id": column, "_name": f"_{column}"})
        return (df.join(known, ["source_server", column], "left")
                .withColumn(column, F.coalesce(f"_{column}", F.col(column).cast("string"))).drop(f"_{column}"))

    pubs = named(catalog_rows(catalogs, "dist_publications", "database_name", F.col("id").alias("publication_id"),
                              "publisher_id", "publisher_db", "publication"), "publisher_id")
    articles = (catalog_rows(catalogs, "dist_articles", "database_name", "publication_id", "article")
                .join(pubs, [*DATABASE, "publication_id"]))
    agents = named(catalog_rows(catalogs, "dist_agents", "database_name", F.col("id").alias("agent_id"),
                                "publisher_id", "publisher_db", "publication"), "publisher_id")
    subscribed = named(catalog_rows(catalogs, "dist_subscriptions", "database_name", "agent_id", "subscriber_id",
                                    "subscriber_db", "status").filter(F.col("subscriber_db").isNotNull()),
                       "subscriber_id").join(agents, [*DATABASE, "agent_id"])
    where = {"publisher": "publisher_id", "publisher_db": "publisher_db", "publication": "publication"}
    return (_objects(pubs, "publication", **where)
            .unionByName(_objects(articles, "article", article="article", **where))
            .unionByName(_objects(subscribed, "subscription", "status", subscriber="subscriber_id",
                                  subscriber_db="subscriber_db", **where)))


def replication_reconciliation(publishers: DataFrame, distributors: DataFrame) -> DataFrame:
    """Every replication object that either side knows, which side has it,
    and whether both hold the same status codes of a subscription."""
    both = publishers.withColumn("_pub", F.lit(True)).unionByName(distributors.withColumn("_pub", F.lit(False)))
    # A struct keeps a null status as a member of the set; codes are few.
    def codes(side: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(side, F.struct("status"))))
    merged = both.groupBy("kind", *OBJECT_NAMES).agg(
        F.max("_pub").alias("at_publisher"), F.max(~F.col("_pub")).alias("at_distributor"),
        codes(F.col("_pub")).alias("_p"), codes(~F.col("_pub")).alias("_d"))
    compared = (F.col("kind") == "subscription") & F.col("at_publisher") & F.col("at_distributor")
    return merged.select("kind", *OBJECT_NAMES, "at_publisher", "at_distributor",
                         F.when(compared, F.col("_p").eqNullSafe(F.col("_d"))).alias("same_status"))
