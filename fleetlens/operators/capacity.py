"""Log capacity: how full each transaction log is and how fast it grows.

Counter samples arrive as one row per (sample, counter); they are pivoted
to one row per database sample, carried forward where a counter is
missing, and compared with the previous sample of the same database.
Every window is partitioned by the database, so the work spreads over the
fleet and no window is global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.frames import latest_as_of
from fleetlens.functions.numeric import decimal_half_up, scaled

SIZE_COUNTER = "Log File(s) Size (KB)"
USED_COUNTER = "Log File(s) Used Size (KB)"
DB = ["source_server", "database_name"]
SAMPLE_COLUMNS = [*DB, "sample_ts", "size_mb", "used_mb"]


def _by_db():
    return Window.partitionBy(*DB).orderBy("sample_ts")


BUCKET_SECONDS = 3600


def _bucket(ts_col: str = "sample_ts", seconds: int = BUCKET_SECONDS):
    return F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(seconds)).cast("long")


def _per_sample(counters: DataFrame) -> DataFrame:
    """One row per (database, sample_ts) with the raw size and used KB."""
    name = F.rtrim(F.col("counter_name"))
    value = F.col("cntr_value")
    return (counters
            .filter(name.isin(SIZE_COUNTER, USED_COUNTER))
            .select("source_server", F.rtrim("instance_name").alias("database_name"),
                    "sample_ts", name.alias("_counter"), value)
            .groupBy(*DB, "sample_ts")
            .agg(F.max(F.when(F.col("_counter") == SIZE_COUNTER, value)).alias("_size_kb"),
                 F.max(F.when(F.col("_counter") == USED_COUNTER, value)).alias("_used_kb")))


def _database_states(states: DataFrame) -> DataFrame:
    return states.select("source_server", F.col("name").alias("database_name"), "observed_at", "log_reuse_wait_desc")


def pivot_log_counters(counters: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                       states: DataFrame | None = None) -> DataFrame:
    """One row per database sample with log size and used MB.

    Counter and instance names are compared without trailing blanks;
    repeated rows count once; a counter missing from a sample keeps the
    database's previous value.

    The carry-forward is a two-pass scan so that no database has to fit in
    one task: samples are windowed per (database, hour bucket), and the
    values carried into each bucket come from a small per-bucket summary
    scanned per database.  ``_prev_used_kb``, ``_has_prev`` and
    ``_prev_ts`` give the growth step what precedes each bucket.

    With ``states`` the result also has the ``log_reuse_wait_desc`` that
    ``attach_reuse_wait`` would add.  Snapshots travel among the samples, so
    both passes read one shuffle and the counters are scanned once.
    """
    per = _per_sample(counters).withColumn("_is_sample", F.lit(True))
    if states is not None:
        reason = F.struct(F.col("observed_at").alias("t"), F.col("log_reuse_wait_desc").alias("v"))
        snapshots = _database_states(states).select(*DB, F.col("observed_at").alias("sample_ts"), reason.alias("_state"),
                                                    F.lit(False).alias("_is_sample"))
        per = per.unionByName(snapshots, allowMissingColumns=True)
    # Both passes need the same rows, or the optimizer would not share the shuffle.
    per = (per.withColumn("_bucket", _bucket(seconds=bucket_seconds))
           .filter(F.col("source_server").isNotNull() & F.col("database_name").isNotNull() & F.col("_bucket").isNotNull())
           .repartition(*DB, "_bucket"))
    # A snapshot counts for the sample of its own time.
    wb = (Window.partitionBy(*DB, "_bucket").orderBy("sample_ts", "_is_sample")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (per.withColumn("_size_in", F.last("_size_kb", ignorenulls=True).over(wb))
              .withColumn("_used_in", F.last("_used_kb", ignorenulls=True).over(wb)))
    if states is not None:
        inside = inside.withColumn("_state_in", F.max("_state").over(wb))
    summary = per.groupBy(*DB, "_bucket").agg(
        F.max_by("_size_kb", F.when(F.col("_size_kb").isNotNull(), F.col("sample_ts"))).alias("_last_size"),
        F.max_by("_used_kb", F.when(F.col("_used_kb").isNotNull(), F.col("sample_ts"))).alias("_last_used"),
        F.max(F.when(F.col("_is_sample"), F.col("sample_ts"))).alias("_last_ts"),
        F.count_if("_is_sample").alias("_n"),
        *([F.max("_state").alias("_last_state")] if states is not None else []))
    before = (Window.partitionBy(*DB).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(
        *DB, "_bucket",
        F.last("_last_size", ignorenulls=True).over(before).alias("_prev_size_kb"),
        F.last("_last_used", ignorenulls=True).over(before).alias("_prev_used_kb"),
        F.max("_last_ts").over(before).alias("_prev_ts"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prev_count"),
        *([F.max("_last_state").over(before).alias("_prev_state")] if states is not None else []))
    j = inside.filter("_is_sample").join(carried, [*DB, "_bucket"])
    return j.select(
        *DB, "sample_ts", "_bucket", "_prev_used_kb", "_prev_ts", "_prev_count",
        F.col("_prev_ts").isNotNull().alias("_has_prev"),
        scaled(F.coalesce("_size_in", "_prev_size_kb"), 1024).alias("size_mb"),
        scaled(F.coalesce("_used_in", "_prev_used_kb"), 1024).alias("used_mb"),
        *([F.greatest("_state_in", "_prev_state")["v"].alias("log_reuse_wait_desc")] if states is not None else []))


def log_utilization(samples: DataFrame) -> DataFrame:
    """Adds ``pct_used`` from the rounded MB values; 0 unless size > 0."""
    size, used = F.col("size_mb"), F.col("used_mb")
    pct = decimal_half_up(used * F.lit(100) / size, 5, 2)
    return samples.withColumn(
        "pct_used", F.when(size > 0, pct).otherwise(F.lit(0).cast("decimal(5,2)")))


def log_growth(samples: DataFrame, interval_sec: float | None = 30) -> DataFrame:
    """Adds ``delta_mb`` (used MB since the previous sample, the first from
    0) and ``rate_mb_min`` (delta per minute).  With ``interval_sec=None``
    the elapsed time since the previous sample is used instead of the
    nominal interval.  The previous sample of a bucket's first row comes
    from the bucket summary carried by ``pivot_log_counters``."""
    wb = Window.partitionBy(*DB, "_bucket").orderBy("sample_ts")
    first_in_bucket = F.lag("sample_ts").over(wb).isNull()
    carried_used = F.when(F.col("_has_prev"), scaled(F.col("_prev_used_kb"), 1024)).otherwise(
        F.lit(0).cast("decimal(18,2)"))
    prev = F.when(first_in_bucket, carried_used).otherwise(F.lag("used_mb").over(wb))
    out = (samples.withColumn("delta_mb", decimal_half_up(F.col("used_mb") - prev, 18, 2))
           .withColumn("_first", first_in_bucket & ~F.col("_has_prev")))
    if interval_sec is None:
        prev_ts = F.when(first_in_bucket, F.col("_prev_ts")).otherwise(F.lag("sample_ts").over(wb))
        elapsed = F.unix_micros("sample_ts") - F.unix_micros(prev_ts)
        rate = F.col("delta_mb") * F.lit(60_000_000) / elapsed.cast("decimal(20,0)")
    else:
        rate = F.col("delta_mb") * F.lit(60) / F.lit(interval_sec).cast("decimal(20,6)")
    return out.withColumn("rate_mb_min", decimal_half_up(rate, 18, 2))


def attach_reuse_wait(samples: DataFrame, states: DataFrame,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds the database's ``log_reuse_wait_desc`` as of each sample: the
    reason of the database's latest snapshot at or before the sample (the
    greatest reason among snapshots of the same time), null before the
    first snapshot.  The lookup is ``latest_as_of`` over hour buckets, so a
    database with a huge share of the samples or snapshots is spread over
    many tasks.
    """
    return latest_as_of(samples, _database_states(states), DB, "sample_ts", "observed_at", F.col("log_reuse_wait_desc"),
                        "log_reuse_wait_desc", bucket_seconds)


def log_alerts(samples: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Every sample strictly above the threshold; repeats are kept."""
    return samples.filter(F.col("pct_used") > F.lit(threshold))


def log_pressure(samples: DataFrame, pause_pct: float = 50.0, check_every: int = 1) -> DataFrame:
    """Numbers samples per database as ``batch_no`` and flags those at which
    a bulk load must pause: checked batches whose usage, rounded to one
    decimal, is at or above ``pause_pct``."""
    if "_bucket" in samples.columns:
        wb = Window.partitionBy(*DB, "_bucket").orderBy("sample_ts")
        batch = (F.col("_prev_count") + F.row_number().over(wb)).cast("int")
    else:
        batch = F.row_number().over(_by_db())
    out = samples.withColumn("batch_no", batch)
    return out.withColumn(
        "must_pause",
        (F.pmod(F.col("batch_no"), F.lit(check_every)) == 0)
        & F.coalesce(F.round(F.col("pct_used"), 1) >= F.lit(pause_pct), F.lit(False)))


def capacity_monitor(counters: DataFrame, states: DataFrame, interval_sec: float | None = 30,
                     threshold: float = 85.0) -> DataFrame:
    """Pivot, utilization, growth, reuse wait and alert flag per sample."""
    out = log_growth(log_utilization(pivot_log_counters(counters, states=states)), interval_sec)
    return out.select(*SAMPLE_COLUMNS, "pct_used", "delta_mb", "rate_mb_min",
                      "log_reuse_wait_desc",
                      (F.col("pct_used") > F.lit(threshold)).alias("is_alert"))


def log_growth_hourly(counters: DataFrame, interval_sec: float | None = 30) -> DataFrame:
    """Per database and UTC hour: samples, growth (the database's first
    sample excluded), peak usage and the size at the hour's last sample."""
    from fleetlens.functions.events import utc_hour
    g = log_growth(log_utilization(pivot_log_counters(counters)), interval_sec)
    return (g.groupBy(*DB, utc_hour(F.col("sample_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.sum(F.when(~F.col("_first"), F.col("delta_mb"))).alias("growth_mb"),
                 F.max("pct_used").alias("peak_pct"),
                 F.max_by("size_mb", "sample_ts").alias("last_size_mb")))


def latest_state(states: DataFrame, keys=("source_server", "database_id")) -> DataFrame:
    """Each database's row with the latest ``observed_at``.

    ``max`` over a struct led by the time is deterministic on ties and
    aggregates map-side before the shuffle.
    """
    cols = [c for c in states.columns if c not in keys and c != "observed_at"]
    return (states.groupBy(*keys)
            .agg(F.max(F.struct("observed_at", *cols)).alias("_s"))
            .select(*keys, "_s.*"))


def growth_labels(states: DataFrame) -> DataFrame:
    """Adds ``autogrowth`` and ``max_size`` labels of the log file."""
    growth = F.col("log_growth").cast("long")
    max_size = F.col("log_max_size").cast("long")
    autogrowth = (F.when(F.col("log_is_percent_growth"), F.concat(growth.cast("string"), F.lit("%")))
                  .when(growth == 0, F.lit("DISABLED!"))
                  .otherwise(F.concat(F.floor(growth * 8 / 1024).cast("string"), F.lit(" MB"))))
    max_label = (F.when(max_size == -1, F.lit("Unlimited"))
                 .when(max_size == 268435456, F.lit("2 TB"))
                 .otherwise(F.concat(F.floor(max_size * 8 / 1024).cast("string"), F.lit(" MB"))))
    return states.withColumn("autogrowth", autogrowth).withColumn("max_size", max_label)


def log_growth_policy(states: DataFrame) -> DataFrame:
    """Autogrowth and maximum-size labels from each database's latest row."""
    return (growth_labels(latest_state(states))
            .select("source_server", "database_id", F.col("name").alias("database_name"),
                    "autogrowth", "max_size"))


def log_space_report(states: DataFrame) -> DataFrame:
    """Current log size, used and free MB, percent used, reuse wait,
    recovery model, growth policy and virtual log file count."""
    cur = growth_labels(latest_state(states))
    size = F.col("log_size_pages").cast("decimal(20,0)") * 8 / 1024
    used = F.col("used_log_space_in_bytes").cast("decimal(20,0)") / 1048576
    return cur.select(
        "source_server", "database_id", F.col("name").alias("database_name"),
        decimal_half_up(size, 18, 2).alias("log_size_mb"),
        decimal_half_up(used, 18, 2).alias("used_mb"),
        decimal_half_up(size - used, 18, 2).alias("free_mb"),
        decimal_half_up(F.col("used_log_space_in_percent"), 5, 1).alias("used_pct"),
        "log_reuse_wait_desc", "recovery_model_desc", "autogrowth", "max_size", "vlf_count")


def volume_full_forecast(states: DataFrame) -> DataFrame:
    """When each volume runs full at its present trend.

    The trend is the least-squares slope of free bytes over time; databases
    that share a volume report the same samples, which count once.
    """
    samples = states.select("source_server", "volume_mount_point", "observed_at", "volume_available_bytes").distinct()
    free, at = F.col("volume_available_bytes"), F.col("observed_at")
    days = F.unix_micros(at) / F.lit(86_400_000_000.0)
    trend = (samples.groupBy("source_server", "volume_mount_point")
             .agg(F.count(F.lit(1)).alias("samples"),
                  F.max(F.struct(at, (-free).alias("less")))["less"].alias("_less"),
                  (F.min(at) < F.max(at)).alias("_moves"), F.regr_slope(free, days).alias("_slope"))
             .withColumn("bytes_per_day", F.when(F.col("_moves"), F.col("_slope"))))
    slope = F.col("bytes_per_day")
    return trend.select("source_server", "volume_mount_point", "samples", (-F.col("_less")).alias("available_bytes"),
                        slope, F.when(slope <= -1, F.col("_less") / slope).alias("days_left"))


def database_outages(states: DataFrame) -> DataFrame:
    """Unbroken runs of snapshots in which a database was not online.

    Runs are found within each day of a database first and joined across
    days over one row per run, so no task sorts all snapshots of a database.
    """
    database = ["source_server", "database_id"]
    down = F.col("state") != 0
    seen = (states.groupBy(*database, "observed_at")
            .agg(F.max(down).alias("down"), F.max("name").alias("name"),
                 F.sort_array(F.collect_set(F.when(down, F.col("state_desc")))).alias("states"))
            .withColumn("_day", F.floor(F.unix_seconds("observed_at") / F.lit(86_400))))

    def numbered(df: DataFrame, keys: list[str], order: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(order)
        return (df.withColumn("_new", (~F.lag("down").over(w).eqNullSafe(F.col("down"))).cast("int"))
                .withColumn("_run", F.sum("_new").over(w)))

    states_seen = F.array_sort(F.array_distinct(F.flatten(F.collect_set("states"))))
    by_day = (numbered(seen, [*database, "_day"], "observed_at").groupBy(*database, "_day", "_run", "down")
              .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"),
                   F.count(F.lit(1)).alias("snapshots"), states_seen.alias("states"),
                   F.max_by("name", "observed_at").alias("name")).drop("_run"))
    following = F.lead("first").over(Window.partitionBy(*database).orderBy("first"))
    return (numbered(by_day, database, "first").withColumn("_following", following)
            .filter("down").groupBy(*database, "_run")
            .agg(F.max_by("name", "last").alias("database_name"), F.min("first").alias("started_at"),
                 F.max("last").alias("last_down_at"), F.max_by("_following", "last").alias("ended_at"),
                 F.sum("snapshots").alias("snapshots"), states_seen.alias("states"))
            .select(*database, "database_name", "started_at", "last_down_at", "ended_at", "snapshots", "states"))
