"""Replication topology: what replicates to what, seen from both ends.

Distributor-side catalogs (publications, articles, agents, subscriptions
recorded in each server's distribution database) and publisher-side
catalogs (what every published database reports) are normalized to common
columns, merged so each object appears once, and joined into one row per
subscription.  Every relation carries ``source_server`` (and
``database_name`` for per-database catalogs).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.frames import first_per_key

# Code tables, tested in order; anything else is 'Unknown' unless noted.
DIST_PUBLICATION_TYPES = {0: "Transactional", 1: "Snapshot", 2: "Merge"}
PUB_PUBLICATION_TYPES = {0: "Transactional", 1: "Snapshot"}
PUBLICATION_STATUS = {0: "Inactive", 1: "Active"}
SUBSCRIPTION_TYPES = {0: "Push", 1: "Pull"}
SUBSCRIPTION_STATUS = {0: "Inactive", 1: "Subscribed", 2: "Active"}
FREQUENCY_TYPES = {1: "Once", 4: "Daily", 8: "Weekly", 16: "Monthly", 32: "Monthly relative",
                   64: "SQL Agent start", 128: "When idle"}
SUBDAY_TYPES = {1: "At specified time", 2: "Seconds", 4: "Minutes", 8: "Hours"}
SUBDAY_UNITS = {2: "seconds", 4: "minutes", 8: "hours"}
ARTICLE_TYPES = {1: "Log-based", 3: "Log-based with manual filter", 5: "Log-based with manual view",
                 7: "Log-based with manual filter and view", 8: "Stored Procedure execution",
                 24: "Serializable SP execution", 32: "Stored Procedure (schema only)",
                 64: "View (schema only)", 128: "Function (schema only)"}
EXCLUDED_SUBSCRIBERS = ["virtual", "(unknown)"]


def decode(c: Column, table: dict[int, str], otherwise: Column | str | None = "Unknown") -> Column:
    out = None
    for k, v in table.items():
        out = (F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v)))
    other = F.lit(otherwise) if isinstance(otherwise, str) or otherwise is None else otherwise
    return out.otherwise(other)


def distributors(distribution_dbs: DataFrame, databases: DataFrame) -> DataFrame:
    """Per server: the alphabetically first registered distribution
    database, or 'distribution' when none is registered; emitted only when
    that database is online."""
    servers = databases.select("source_server").distinct()
    first = distribution_dbs.groupBy("source_server").agg(F.min("name").alias("_first"))
    chosen = (servers.join(first, "source_server", "left")
              .select("source_server", F.coalesce("_first", F.lit("distribution")).alias("distribution_db")))
    online = databases.filter(F.col("state") == 0).select(
        "source_server", F.col("name").alias("distribution_db"))
    return chosen.join(online, ["source_server", "distribution_db"], "left_semi")


def _server_name(servers: DataFrame, id_col: str, alias: str) -> DataFrame:
    return servers.select("source_server", F.col("server_id").alias(id_col), F.col("name").alias(alias))


def _in_distributor(df: DataFrame, dists: DataFrame) -> DataFrame:
    return df.join(dists.withColumnRenamed("distribution_db", "database_name"),
                   ["source_server", "database_name"], "left_semi")


def distributor_publications(publications: DataFrame, servers: DataFrame, dists: DataFrame) -> DataFrame:
    """Distinct publications of each distribution database in use; the
    publisher falls back to its id as text; status is always 'Active'."""
    p = _in_distributor(publications, dists).join(
        _server_name(servers, "publisher_id", "_pub_name"), ["source_server", "publisher_id"], "left")
    return p.select(
        F.col("source_server").alias("distributor_server"),
        F.coalesce("_pub_name", F.col("publisher_id").cast("string")).alias("publisher_server"),
        "publisher_db", "publication", "description",
        decode(F.col("publication_type"), DIST_PUBLICATION_TYPES).alias("publication_type"),
        F.lit("Active").alias("status"),
        "immediate_sync", "allow_push", "allow_pull", "retention").distinct()


def distributor_articles(articles: DataFrame, publications: DataFrame, servers: DataFrame,
                         dists: DataFrame) -> DataFrame:
    """Articles matched to their publication on (publisher, database,
    publication id); article type is not recorded there ('N/A')."""
    keys = ["source_server", "database_name", "publisher_id", "publisher_db", "publication_id"]
    pubs = publications.select(*keys, "publication")
    a = (_in_distributor(articles, dists).join(pubs, keys)
         .join(_server_name(servers, "publisher_id", "_pub_name"), ["source_server", "publisher_id"], "left"))
    return a.select(
        F.col("source_server").alias("distributor_server"),
        F.coalesce("_pub_name", F.col("publisher_id").cast("string")).alias("publisher_server"),
        "publisher_db", "publication", "article", "destination_object", "destination_owner",
        F.lit("N/A").alias("article_type"))


def distributor_subscriptions(agents: DataFrame, subscriptions: DataFrame, servers: DataFrame,
                              dists: DataFrame) -> DataFrame:
    """Distinct subscriptions that have a subscriber database; both server
    names fall back to their ids as text."""
    ag = agents.select("source_server", "database_name", F.col("id").alias("agent_id"),
                       F.col("name").alias("agent_name"), "publisher_id", "publisher_db", "publication")
    s = (_in_distributor(subscriptions, dists).filter(F.col("subscriber_db").isNotNull())
         .join(ag, ["source_server", "database_name", "agent_id"])
         .join(_server_name(servers, "publisher_id", "_pub_name"), ["source_server", "publisher_id"], "left")
         .join(_server_name(servers, "subscriber_id", "_sub_name"), ["source_server", "subscriber_id"], "left"))
    return s.select(
        F.col("source_server").alias("distributor_server"),
        F.coalesce("_pub_name", F.col("publisher_id").cast("string")).alias("publisher_server"),
        "publisher_db", "publication",
        F.coalesce("_sub_name", F.col("subscriber_id").cast("string")).alias("subscriber_server"),
        "subscriber_db",
        decode(F.col("subscription_type"), SUBSCRIPTION_TYPES).alias("subscription_type"),
        decode(F.col("status"), SUBSCRIPTION_STATUS).alias("subscription_status")).distinct()


def schedule_frequency(freq_type: Column, subday_type: Column, subday_interval: Column) -> Column:
    """Readable schedule: a named frequency, else 'Every <n> <unit>' (without
    the unit for other sub-day types), else 'Unknown' without an interval."""
    unit = decode(subday_type, SUBDAY_UNITS, otherwise=None)
    every = F.concat(F.lit("Every "), subday_interval.cast("string"), F.coalesce(F.concat(F.lit(" "), unit), F.lit("")))
    return F.coalesce(decode(freq_type, FREQUENCY_TYPES, otherwise=None), every, F.lit("Unknown"))


def agent_schedules(agents: DataFrame, subscriptions: DataFrame, servers: DataFrame, jobs: DataFrame,
                    job_schedules: DataFrame, schedules: DataFrame, dists: DataFrame) -> DataFrame:
    """Each distribution agent's decoded job schedule, for subscriptions
    with a subscriber database (not de-duplicated; the subscriber name has
    no id fallback)."""
    ag = agents.select("source_server", "database_name", F.col("id").alias("agent_id"),
                       F.col("name").alias("agent_name"), "publisher_db", "publication", "job_id")
    s = (_in_distributor(subscriptions, dists).filter(F.col("subscriber_db").isNotNull())
         .join(ag, ["source_server", "database_name", "agent_id"])
         .join(_server_name(servers, "subscriber_id", "subscriber_server"), ["source_server", "subscriber_id"], "left")
         .join(jobs.select("source_server", "job_id", F.col("name").alias("job_name"), "enabled"),
               ["source_server", "job_id"], "left")
         .join(job_schedules.select("source_server", "job_id", "schedule_id"), ["source_server", "job_id"], "left")
         .join(schedules, ["source_server", "schedule_id"], "left"))
    return s.select(
        F.col("source_server").alias("distributor_server"), "publisher_db", "publication",
        "subscriber_server", "subscriber_db", "agent_name", "job_name",
        F.col("enabled").alias("job_enabled"),
        schedule_frequency(F.col("freq_type"), F.col("freq_subday_type"),
                           F.col("freq_subday_interval")).alias("schedule_frequency"),
        decode(F.col("freq_subday_type"), SUBDAY_TYPES).alias("subday_type"),
        "active_start_time", "active_end_time")


def publisher_publications(publications: DataFrame) -> DataFrame:
    """Publications as each published database reports them."""
    return publications.select(
        F.col("source_server").alias("publisher_server"), F.col("database_name").alias("publisher_db"),
        F.col("name").alias("publication"), "description",
        decode(F.col("repl_freq"), PUB_PUBLICATION_TYPES).alias("publication_type"),
        decode(F.col("status"), PUBLICATION_STATUS).alias("status"),
        "immediate_sync", "allow_push", "allow_pull", "retention")


def publisher_articles(articles: DataFrame, publications: DataFrame) -> DataFrame:
    """Articles with destination and decoded article type."""
    pubs = publications.select("source_server", "database_name", "pubid", F.col("name").alias("publication"))
    a = articles.join(pubs, ["source_server", "database_name", "pubid"])
    return a.select(
        F.col("source_server").alias("publisher_server"), F.col("database_name").alias("publisher_db"),
        "publication", F.col("name").alias("article"), F.col("dest_table").alias("destination_object"),
        F.col("dest_owner").alias("destination_owner"),
        decode(F.col("type"), ARTICLE_TYPES,
               otherwise=F.concat(F.lit("Type "), F.col("type").cast("string"))).alias("article_type"))


def publisher_subscriptions(subscriptions: DataFrame, articles: DataFrame, publications: DataFrame) -> DataFrame:
    """Per-article subscriptions collapsed per publication; virtual,
    unknown and unnamed subscribers are dropped."""
    scope = ["source_server", "database_name"]
    arts = articles.select(*scope, "artid", "pubid")
    pubs = publications.select(*scope, "pubid", F.col("name").alias("publication"))
    s = (subscriptions.filter(F.col("srvname").isNotNull() & ~F.col("srvname").isin(EXCLUDED_SUBSCRIBERS))
         .join(arts, [*scope, "artid"]).join(pubs, [*scope, "pubid"]))
    return s.select(
        F.col("source_server").alias("publisher_server"), F.col("database_name").alias("publisher_db"),
        "publication", F.col("srvname").alias("subscriber_server"), F.col("dest_db").alias("subscriber_db"),
        decode(F.col("subscription_type"), SUBSCRIPTION_TYPES).alias("subscription_type"),
        decode(F.col("status"), SUBSCRIPTION_STATUS).alias("subscription_status")).distinct()


def fold(c: str) -> Column:
    """Lookup-key form of a column: null equals empty, case ignored."""
    return F.lower(F.coalesce(F.col(c).cast("string"), F.lit("")))


def merge_observations(frames: list[tuple[str, DataFrame]], keys: list[str]) -> DataFrame:
    """One row per key across observations.  ``frames`` are (side, frame)
    pairs in preference order (distributor side first); the survivor is the
    first by (side, source server, every other column), a total order."""
    tagged = [df.withColumn("_side", F.lit(i)) for i, (_, df) in enumerate(frames)]
    allrows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    others = [c for c in allrows.columns if c not in keys and c != "_side"]
    return first_per_key(allrows, [fold(k) for k in keys], ["_side", *others]).drop("_side")


PUBLICATION_KEY = ["publisher_server", "publisher_db", "publication"]
ARTICLE_KEY = PUBLICATION_KEY + ["article"]
SUBSCRIPTION_KEY = PUBLICATION_KEY + ["subscriber_server", "subscriber_db"]
SCHEDULE_KEY = ["publisher_db", "publication", "subscriber_server", "subscriber_db"]


def _first_by_key(df: DataFrame, keys: list[str], cols: list[str], marker: str) -> DataFrame:
    first = first_per_key(df, [fold(k) for k in keys], df.columns)
    return first.select(*[fold(k).alias(f"_k_{k}") for k in keys], *cols, F.lit(True).alias(marker))


def replication_topology(subscriptions: DataFrame, publications: DataFrame, articles: DataFrame,
                         schedules: DataFrame) -> DataFrame:
    """Exactly one 14-column row per merged subscription.  Defaults apply
    when a lookup finds no row (tested with a match marker), not when a
    matched value is null."""
    pub = _first_by_key(publications, PUBLICATION_KEY,
                        [F.col("publication_type").alias("_ptype"), F.col("status").alias("_pstatus")], "_pub_hit")
    counts = (articles.groupBy(*[fold(k).alias(f"_k_{k}") for k in PUBLICATION_KEY])
              .agg(F.count(F.lit(1)).alias("_articles")))
    sched = _first_by_key(schedules, SCHEDULE_KEY,
                          [F.col("distributor_server").alias("_sdist"), F.col("agent_name").alias("_agent"),
                           F.col("schedule_frequency").alias("_freq"), F.col("job_enabled").alias("_enabled")],
                          "_sched_hit")
    fallback = _first_by_key(subscriptions.filter(F.col("distributor_server").isNotNull()),
                             ["publisher_db", "publication"],
                             [F.col("distributor_server").alias("_fdist")], "_fb_hit")
    s = subscriptions.select("*", *[fold(k).alias(f"_k_{k}") for k in SUBSCRIPTION_KEY])
    pk = [f"_k_{k}" for k in PUBLICATION_KEY]
    j = (s.join(pub, pk, "left").join(counts, pk, "left")
         .join(sched, [f"_k_{k}" for k in SCHEDULE_KEY], "left")
         .join(fallback, ["_k_publisher_db", "_k_publication"], "left"))
    hit = lambda m: F.coalesce(F.col(m), F.lit(False))
    return j.select(
        F.when(hit("_sched_hit"), F.col("_sdist"))
        .when(hit("_fb_hit"), F.col("_fdist")).otherwise(F.lit("Unknown")).alias("DistributorServer"),
        F.col("publisher_server").alias("PublisherServer"), F.col("publisher_db").alias("PublisherDB"),
        F.col("publication").alias("PublicationName"),
        F.when(hit("_pub_hit"), F.col("_ptype")).otherwise(F.lit("Unknown")).alias("ReplicationType"),
        F.when(hit("_pub_hit"), F.col("_pstatus")).otherwise(F.lit("Unknown")).alias("PublicationStatus"),
        F.coalesce(F.col("_articles"), F.lit(0)).cast("bigint").alias("ArticleCount"),
        F.col("subscriber_server").alias("SubscriberServer"), F.col("subscriber_db").alias("SubscriberDB"),
        F.col("subscription_type").alias("SubscriptionType"),
        F.col("subscription_status").alias("SubscriptionStatus"),
        F.when(hit("_sched_hit"), F.col("_agent")).otherwise(F.lit("N/A")).alias("AgentName"),
        F.when(hit("_sched_hit"), F.col("_freq")).otherwise(F.lit("N/A")).alias("ScheduleFrequency"),
        F.when(hit("_sched_hit"), F.col("_enabled")).alias("JobEnabled"))
