"""Hand-worked cases of the activity audit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import audit as ops
from fleetlens.plans.audit import write_timeline

SCHEMA = "source_server string, file_name string, file_offset long, timestamp_utc long, event_data string"


def _event(name, success=None, principal="u1", ip="10.0.0.1"):
    # A made-up extended-event payload for the test.
    data = f'<data name="success"><value>{success}</value></data>' if success is not None else ""
    return (f'<event name="{name}" timestamp="2026-10-01T00:00:00.1234Z">{data}'
            f'<data name="client_ip"><value>{ip}</value></data>'
            f'<action name="server_principal_name"><value>{principal}</value></action>'
            f'<action name="session_id"><value>n/a</value></action></event>')


def _raw(spark, payloads, ts=0):
    return spark.createDataFrame([("s", "f.xel", i, ts + i, p) for i, p in enumerate(payloads)], SCHEMA)


def test_window_is_half_open(spark):
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    s, e = ops.to_epoch_micros(start), ops.to_epoch_micros(end)
    raw = spark.createDataFrame([("s", "f", 0, s, None), ("s", "f", 1, e, None), ("s", "f", 2, e - 1, None)], SCHEMA)
    got = sorted(r.file_offset for r in ops.events_in_window(raw, start, end).collect())
    assert got == [0, 2]


def test_window_filter_reaches_the_scan(spark, scratch_dir):
    path = f"{scratch_dir}/events"
    _raw(spark, [_event("login", "true")], ts=100).write.parquet(path)
    plan = ops.events_in_window(spark.read.parquet(path), 0, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp_utc), GreaterThanOrEqual(timestamp_utc,0)" in plan


def test_malformed_payloads(spark):
    # Deliberately cut-short payload made up for the test.
    raw = _raw(spark, [_event("login", "true"), "<event", None, '<foo name="x"></foo>',
                       _event("login", "true") + "junk"])
    kept = ops.parse_events(raw).collect()
    assert [r.file_offset for r in kept] == [0]
    with pytest.raises(Exception, match="malformed"):
        ops.parse_events(raw, on_error="fail").collect()
    tolerant_nulls = ops.parse_events(_raw(spark, [_event("logout"), None]), on_error="fail").count()
    assert tolerant_nulls == 2


def test_one_event_root_is_required(spark):
    # Payloads made up for the test, some of them deliberately malformed.
    event = _event("login", "true")
    good = [event, '<?xml version="1.0" encoding="utf-8"?>\n' + event, f"<!-- a -->{event}", f"{event}\n<!-- b --> ",
            '<event name="login"/>', '<!-- c --><event name="a > b" />']
    bad = [event + event, f"{event}text", f"text{event}", f"{event}</event>", f"{event}<other/>", f"<other/>{event}",
           f"<other>{event}</other>", event[:-8], "<!-- <event/> -->", "", " "]
    kept = ops.parse_events(_raw(spark, good + bad)).select("file_offset").collect()
    assert sorted(r.file_offset for r in kept) == list(range(len(good)))
    assert ops.parse_events(_raw(spark, good), on_error="fail").count() == len(good)
    for payload in bad:
        with pytest.raises(Exception, match="malformed"):
            ops.parse_events(_raw(spark, [payload]), on_error="fail").collect()


def test_success_flags(spark):
    payloads = [_event("login", v) for v in ("true", "0", "2", "yes", "", " True ", "-1", "FALSE")]
    payloads.append(_event("logout", "true"))
    out = ops.login_outcomes(ops.shred_events(ops.parse_events(_raw(spark, payloads))))
    got = [r.is_success for r in out.orderBy("success_raw").collect()]
    flags = {r.success_raw: r.is_success for r in out.filter(F.col("event_name") == "login").collect()}
    assert flags == {"true": True, "0": False, "2": True, "yes": None, "": False, " True ": True,
                     "-1": True, "FALSE": False}
    assert out.filter(F.col("event_name") == "logout").first().is_success is None
    assert len(got) == 9


def test_shredded_values(spark):
    row = ops.shred_events(ops.parse_events(_raw(spark, [_event("login", "true", "CORP\\Ärger ", "&lt;local machine&gt;")]))).first()
    assert row.server_principal_name == "CORP\\Ärger "
    assert row.client_ip_address == "<local machine>"
    assert row.session_id is None
    assert row.event_time_utc == dt.datetime(2026, 10, 1, 0, 0, 0, 123000)


def test_event_files_listed_twice_are_read_twice(spark):
    raw = _raw(spark, [_event("login", "true")])
    assert ops.scan_event_files(raw, ["f.xel", "f.xel", "other"]).count() == 2
    assert ops.scan_event_glob(raw, "F.X?L").count() == 1
    assert ops.scan_event_glob(raw, "*.trc").count() == 0


def test_repeated_rows_count_once(spark):
    one = _event("login", "false")
    raw = spark.createDataFrame([("s", "f", 1, 5, one), ("s", "f", 1, 5, one), ("s", "f", 2, 6, one)], SCHEMA)
    r = ops.failed_logins_daily(raw).first()
    assert (r.attempts, r.failures, r.unknown, r.distinct_ips) == (2, 2, 0, 1)


def test_distinct_estimates_are_close(spark):
    from tests.conftest import data_dir
    from fleetlens.sources.tables import read_table
    raw = read_table(spark, data_dir("sf0.01"), "login_events")
    approx = ops.distinct_principals_approx(raw)
    exact = (ops.shred_events(ops.parse_events(raw))
             .groupBy("source_server", F.to_date("event_time_utc").alias("day"))
             .agg(F.countDistinct("server_principal_name").alias("p"), F.countDistinct("client_hostname").alias("h")))
    rows = approx.join(exact, ["source_server", "day"]).collect()
    assert rows
    for r in rows:
        for est, true in ((r.principals, r.p), (r.hosts, r.h)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_a_day_with_most_events_is_written_by_many_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        at = F.timestamp_seconds(F.when(F.col("id") % 50 == 0, 1_790_100_000).otherwise(1_790_000_000) + F.col("id") % 999)
        events = spark.range(0, 200_000, 1, 8).select(at.alias("event_time_utc"), F.sha2(F.col("id").cast("string"), 256).alias("client"))
        write_timeline(events, f"{scratch_dir}/days")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = spark.read.parquet(f"{scratch_dir}/days")
    files = written.groupBy(F.input_file_name().alias("file")).count().collect()
    assert sum(r["count"] for r in files) == 200_000 and len(files) > 8 and max(r["count"] for r in files) < 60_000
