"""Activity audit: who logged in, from where, and did it succeed.

Raw rows are extended-event records read from rollover files:
``source_server, file_name, file_offset, timestamp_utc, event_data``.
The envelope time ``timestamp_utc`` (epoch microseconds) is filtered before
any parsing so the filter reaches the Parquet scan; the XML payload is parsed
once per row into a struct from which every column is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.events import (bit_value, event_time_millis, first_value,
                                        is_well_formed, parse_payload, utc_day)
from fleetlens.functions.text import wildcard_regex
from fleetlens.session import checkpoint_root

RAW_COLUMNS = ["source_server", "file_name", "file_offset", "timestamp_utc", "event_data"]
SHRED_COLUMNS = ["source_server", "file_name", "event_time_utc", "event_name", "database_name",
                 "server_principal_name", "client_app_name", "client_hostname",
                 "client_ip_address", "session_id", "success_raw"]


def to_epoch_micros(value) -> int:
    """Epoch microseconds of an int (already micros) or a datetime (naive = UTC)."""
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"unsupported time bound: {value!r}")


def previous_utc_day(now: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """The default audit window: the whole UTC day before ``now``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    end = dt.datetime(now.year, now.month, now.day, tzinfo=dt.timezone.utc)
    return end - dt.timedelta(days=1), end


def events_in_window(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= timestamp_utc < end`` by envelope (arrival) time.

    Bounds are literals, so Parquet row groups outside the window are
    skipped.  ``None`` leaves that side open.
    """
    ts = F.col("timestamp_utc")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(to_epoch_micros(start)))
    if end is not None:
        cond = cond & (ts < F.lit(to_epoch_micros(end)))
    return raw.filter(cond)


def spread_over_cores(raw: DataFrame) -> DataFrame:
    """Deal the rows of fewer files than cores over all cores.

    A small file often is one row group, which a scan gives to a single task;
    parsing its payloads there takes far longer than moving them.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    return raw.repartition(cores) if len(raw.inputFiles()) < cores else raw


def with_parsed(raw: DataFrame) -> DataFrame:
    """Adds ``_ev`` (the parsed payload) and ``_ok`` (well-formed).

    The parse is produced by a one-element ``explode`` so that it is
    evaluated exactly once per row: a plain projection would be copied into
    every later filter that the optimizer pushes below it.
    """
    payload = F.explode(F.array(parse_payload(F.col("event_data"))))
    return (spread_over_cores(raw).select("*", payload.alias("_xml"))
            .withColumns({"_ok": is_well_formed(F.col("event_data"), F.col("_xml")),
                          "_ev": F.get("_xml.event", F.lit(0))})
            .drop("_xml"))


def parse_events(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Keep rows with a well-formed ``<event>`` payload.

    ``drop`` discards null and malformed payloads.  ``fail`` raises as soon
    as a malformed non-null payload is read, and keeps null payloads.
    The parsed struct stays available as ``_ev`` for later steps.
    """
    parsed = with_parsed(raw)
    if on_error == "drop":
        return parsed.filter(F.col("_ok"))
    if on_error == "fail":
        bad = F.col("event_data").isNotNull() & ~F.col("_ok")
        return parsed.filter(
            F.when(bad, F.raise_error(F.concat(
                F.lit("malformed event payload in "), F.col("file_name"),
                F.lit(" at offset "), F.col("file_offset").cast("string"))))
            .otherwise(F.lit(True)))
    raise ValueError("on_error must be 'drop' or 'fail'")


def shred_events(parsed: DataFrame) -> DataFrame:
    """Typed columns of each parsed event; absent elements give null."""
    ev = F.col("_ev")
    return parsed.select(
        "source_server", "file_name",
        event_time_millis(ev["_timestamp"]).alias("event_time_utc"),
        ev["_name"].alias("event_name"),
        first_value(ev["action"], "database_name").alias("database_name"),
        first_value(ev["action"], "server_principal_name").alias("server_principal_name"),
        first_value(ev["action"], "client_app_name").alias("client_app_name"),
        first_value(ev["action"], "client_hostname").alias("client_hostname"),
        first_value(ev["data"], "client_ip").alias("client_ip_address"),
        first_value(ev["action"], "session_id").try_cast("int").alias("session_id"),
        first_value(ev["data"], "success").alias("success_raw"),
        *[c for c in parsed.columns if c.startswith("_key")],
    )


def login_outcomes(shredded: DataFrame) -> DataFrame:
    """Adds the three-valued ``is_success``: the parsed flag of ``login``
    events, null for every other event."""
    return shredded.withColumn(
        "is_success",
        F.when(F.col("event_name") == "login", bit_value(F.col("success_raw")))
        .otherwise(F.lit(None).cast("boolean")))


def audit_timeline(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Window, parse, shred and judge; newest first."""
    out = login_outcomes(shred_events(parse_events(events_in_window(raw, start, end))))
    return (out.select(
        "event_time_utc", "event_name",
        F.col("source_server").alias("server_instance_name"),
        "database_name", "server_principal_name", "client_app_name", "client_hostname",
        "client_ip_address", "session_id", "is_success",
        F.col("file_name").alias("xe_file_name"))
        # Materialize the parsed rows in a shuffle first: the range sort
        # samples its input, which would otherwise parse every payload twice.
        .repartition(F.col("event_time_utc"))
        .orderBy(F.col("event_time_utc").desc_nulls_last()))


def distinct_logins(raw: DataFrame) -> DataFrame:
    """Parsed, well-formed ``login`` events with exact repeated input rows removed.

    Row identity is the four envelope columns plus a SHA-256 of the payload,
    so the de-duplicating shuffle carries a 32-byte digest instead of the
    XML text; the payload is parsed before the shuffle.
    """
    keyed = parse_events(raw).withColumn(
        "_key_payload", F.unhex(F.sha2(F.col("event_data"), 256)))
    shredded = shred_events(keyed.withColumn("_key_offset", F.col("file_offset"))
                            .withColumn("_key_ts", F.col("timestamp_utc")))
    return shredded.filter(F.col("event_name") == "login").dropDuplicates(
        ["source_server", "file_name", "_key_offset", "_key_ts", "_key_payload"])


def failed_logins_daily(raw: DataFrame) -> DataFrame:
    """Per server, principal and UTC day: login attempts, failures, unknown
    outcomes and distinct client addresses."""
    logins = login_outcomes(distinct_logins(raw))
    ok = F.col("is_success")
    return (logins.groupBy("source_server", "server_principal_name",
                           utc_day(F.col("event_time_utc")).alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(ok == F.lit(False)).alias("failures"),
                 F.count_if(ok.isNull()).alias("unknown"),
                 F.countDistinct("client_ip_address").alias("distinct_ips")))


def distinct_principals_approx(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per server and UTC day: exact event count and HLL estimates of
    distinct principals and client hosts (about 1.6% standard error at
    ``lg_config_k`` 12; small counts are held exactly by the sketch).
    Sketches merge map-side, so no group is ever collected whole."""
    ev = shred_events(parse_events(raw))
    return (ev.groupBy("source_server", utc_day(F.col("event_time_utc")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("server_principal_name", lg_config_k))
                 .alias("principals"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("client_hostname", lg_config_k))
                 .alias("hosts")))


def top_login_clients(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Per server, the ``top_n`` client applications with the most logins."""
    counts = (distinct_logins(raw)
              .groupBy("source_server", "client_app_name")
              .agg(F.count(F.lit(1)).alias("logins")))
    w = Window.partitionBy("source_server").orderBy(
        F.col("logins").desc(), F.col("client_app_name").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top_n)
            .select("source_server", "rank", "client_app_name", "logins"))


def session_history(raw: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """One row per successful login with the time its session ended.

    The next logout of the same server and session id ends the session,
    unless another successful login lies strictly between: the id was reused
    and the end is unknown.  Time is cut into buckets, so that no task sorts
    all events of a busy session id; one row per bucket carries the first
    login and logout of later buckets backwards.
    """
    keyed = parse_events(raw).withColumns({
        "_key_payload": F.unhex(F.sha2(F.col("event_data"), 256)), "_key_offset": F.col("file_offset"),
        "_key_ts": F.col("timestamp_utc")})
    session = ["source_server", "session_id"]
    logout = F.col("event_name") == "logout"
    # Stored once: both uses below would else parse the payloads again.
    checkpoint_root(raw.sparkSession)
    events = (login_outcomes(shred_events(keyed))
              .filter(F.col("session_id").isNotNull() & F.col("event_time_utc").isNotNull() & (F.col("is_success") | logout))
              .select(*session, "server_principal_name", "client_app_name", "client_hostname", logout.alias("_out"),
                      F.unix_millis("event_time_utc").alias("_at"), "file_name", "_key_offset", "_key_ts", "_key_payload")
              .distinct()
              .withColumn("_b", F.floor(F.col("_at") / F.lit(bucket_seconds * 1000))).checkpoint())
    out_at, in_at = F.when(F.col("_out"), F.col("_at")), F.when(~F.col("_out"), F.col("_at"))
    later = Window.partitionBy(*session).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (events.groupBy(*session, "_b").agg(F.min(out_at).alias("_o"), F.min(in_at).alias("_i"))
               .select(*session, "_b", F.min("_o").over(later).alias("_later_out"), F.min("_i").over(later).alias("_later_in")))
    after = Window.partitionBy(*session, "_b").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    rows = (events.withColumns({"_next_out": F.min(out_at).over(after), "_next_in": F.min(in_at).over(after)})
            .filter(~F.col("_out")).join(buckets, [*session, "_b"]))
    end, reused = F.coalesce("_next_out", "_later_out"), F.coalesce("_next_in", "_later_in")
    return (rows.withColumn("_end", F.when(reused.isNull() | (reused >= end), end))
            .select(*session, "server_principal_name", "client_app_name", "client_hostname",
                    F.timestamp_millis("_at").alias("started_at"), F.timestamp_millis("_end").alias("ended_at"),
                    (F.col("_end") - F.col("_at")).alias("duration_ms")))


def scan_event_glob(raw: DataFrame, pattern: str) -> DataFrame:
    """Rows whose file name matches a '*' / '?' wildcard, ignoring case."""
    return raw.filter(F.col("file_name").rlike(wildcard_regex(pattern)))


def scan_event_files(raw: DataFrame, paths) -> DataFrame:
    """Rows of the listed files, once per time a file is listed.

    ``paths`` is a list of names or a one-column DataFrame of names.
    """
    if isinstance(paths, DataFrame):
        listed = paths.toDF("file_name")
    else:
        listed = raw.sparkSession.createDataFrame([(p,) for p in paths], "file_name string")
        listed = F.broadcast(listed)
    return raw.join(listed, "file_name").select(*RAW_COLUMNS)


def active_event_files(sessions: DataFrame, targets: DataFrame, session_name: str) -> DataFrame:
    """(source_server, file_name) of each server's current file of the named
    session, read from the first ``EventFileTarget/File/@name`` of its
    ``event_file`` target definition."""
    s = sessions.filter(F.col("name") == session_name).select("source_server", "address")
    t = (targets.filter(F.col("name") == "event_file")
         .select("source_server", F.col("event_session_address").alias("address"),
                 F.from_xml("target_data", "File array<struct<_name:string>>")["File"][0]["_name"].alias("file_name")))
    return s.join(t, ["source_server", "address"]).select("source_server", "file_name").distinct()


def scan_active_events(raw: DataFrame, sessions: DataFrame, targets: DataFrame,
                       session_name: str = "login_audit") -> DataFrame:
    """Rows of the current file of the named session only (one file per
    server)."""
    files = active_event_files(sessions, targets, session_name)
    return raw.join(files, ["source_server", "file_name"], "left_semi")
