"""Hand-worked cases of the log capacity jobs."""

import datetime as dt
from decimal import Decimal

from fleetlens.operators import capacity as ops

PAD = " " * 10
COUNTERS = ("source_server string, sample_ts timestamp, object_name string, counter_name string, "
            "instance_name string, cntr_value long")


def _counters(spark, samples):
    rows = []
    t0 = dt.datetime(2026, 10, 1)
    for i, (size_kb, used_kb) in enumerate(samples):
        ts = t0 + dt.timedelta(seconds=30 * i)
        if size_kb is not None:
            rows.append(("s", ts, "SQLServer:Databases", ops.SIZE_COUNTER + PAD, "db" + PAD, size_kb))
        if used_kb is not None:
            rows.append(("s", ts, "SQLServer:Databases", ops.USED_COUNTER + PAD, "db" + PAD, used_kb))
    return spark.createDataFrame(rows, COUNTERS)


def test_growth_carry_forward_and_alerts(spark):
    mb = 1024
    c = _counters(spark, [(1000 * mb, 100 * mb), (1000 * mb, 850 * mb), (1000 * mb, 851 * mb),
                          (1000 * mb, None), (1000 * mb, 200 * mb)])
    g = ops.log_growth(ops.log_utilization(ops.pivot_log_counters(c))).orderBy("sample_ts").collect()
    assert [r.delta_mb for r in g] == [Decimal(x) for x in ("100.00", "750.00", "1.00", "0.00", "-651.00")]
    assert [r.rate_mb_min for r in g] == [Decimal(x) for x in ("200.00", "1500.00", "2.00", "0.00", "-1302.00")]
    alerts = ops.log_alerts(ops.log_utilization(ops.pivot_log_counters(c))).orderBy("sample_ts").collect()
    assert [r.pct_used for r in alerts] == [Decimal("85.10"), Decimal("85.10")]


def test_zero_size_gives_zero_percent(spark):
    c = _counters(spark, [(0, 10)])
    assert ops.log_utilization(ops.pivot_log_counters(c)).first().pct_used == Decimal("0.00")


def test_pressure_single_threshold(spark):
    rows = spark.createDataFrame(
        [("s", "db", dt.datetime(2026, 10, 1, 0, 0, i), Decimal(p)) for i, p in enumerate(["49.90", "50.00", "49.90"])],
        "source_server string, database_name string, sample_ts timestamp, pct_used decimal(5,2)")
    got = [r.must_pause for r in ops.log_pressure(rows, 50.0, 1).orderBy("sample_ts").collect()]
    assert got == [False, True, False]
    got5 = [r.must_pause for r in ops.log_pressure(rows, 50.0, 2).orderBy("sample_ts").collect()]
    assert got5 == [False, True, False]


STATES = ("source_server string, database_id int, name string, observed_at timestamp, "
          "log_reuse_wait_desc string, recovery_model_desc string, used_log_space_in_bytes long, "
          "used_log_space_in_percent double, log_size_pages long, log_growth int, "
          "log_is_percent_growth boolean, log_max_size int, vlf_count int")


def test_space_report_and_policy(spark):
    t = dt.datetime(2026, 10, 1)
    states = spark.createDataFrame([
        ("s", 5, "a", t, "NOTHING", "FULL", 10485760, 33.33, 3840, 129, False, -1, 4),
        ("s", 6, "b", t, None, "SIMPLE", 0, 0.0, 8, 0, True, 268435456, 1),
        ("s", 7, "c", t, None, "SIMPLE", 0, 0.0, 8, 0, False, 2560, 1),
    ], STATES)
    rep = {r.database_id: r for r in ops.log_space_report(states).collect()}
    a = rep[5]
    assert (a.log_size_mb, a.used_mb, a.free_mb, a.used_pct) == (
        Decimal("30.00"), Decimal("10.00"), Decimal("20.00"), Decimal("33.3"))
    assert (a.autogrowth, a.max_size) == ("1 MB", "Unlimited")
    assert (rep[6].autogrowth, rep[6].max_size) == ("0%", "2 TB")
    assert (rep[7].autogrowth, rep[7].max_size) == ("DISABLED!", "20 MB")


def test_reuse_wait_as_of(spark):
    t = dt.datetime(2026, 10, 1)
    samples = spark.createDataFrame(
        [("s", "a", t), ("s", "a", t + dt.timedelta(hours=1)), ("s", "a", t + dt.timedelta(hours=3))],
        "source_server string, database_name string, sample_ts timestamp")
    states = spark.createDataFrame([
        ("s", 5, "a", t, "LOG_BACKUP", "FULL", 0, 0.0, 8, 0, False, -1, 1),
        ("s", 5, "a", t + dt.timedelta(hours=2), None, "FULL", 0, 0.0, 8, 0, False, -1, 1),
    ], STATES)
    got = [r.log_reuse_wait_desc for r in ops.attach_reuse_wait(samples, states).orderBy("sample_ts").collect()]
    assert got == ["LOG_BACKUP", "LOG_BACKUP", None]


def test_carry_and_deltas_cross_hour_buckets(spark):
    mb = 1024
    t = dt.datetime(2026, 10, 1, 0, 59, 30)
    rows = [("s", t, "o", ops.SIZE_COUNTER, "db", 1000 * mb), ("s", t, "o", ops.USED_COUNTER, "db", 100 * mb),
            ("s", t + dt.timedelta(seconds=30), "o", ops.SIZE_COUNTER, "db", 1000 * mb),
            ("s", t + dt.timedelta(hours=2), "o", ops.USED_COUNTER, "db", 300 * mb)]
    c = spark.createDataFrame(rows, COUNTERS)
    g = ops.log_pressure(ops.log_growth(ops.log_utilization(ops.pivot_log_counters(c)), None)).orderBy("sample_ts").collect()
    assert [r.used_mb for r in g] == [Decimal("100.00")] * 2 + [Decimal("300.00")]
    assert [r.size_mb for r in g] == [Decimal("1000.00")] * 3
    assert [r.delta_mb for r in g] == [Decimal("100.00"), Decimal("0.00"), Decimal("200.00")]
    assert g[0].rate_mb_min is None and g[2].rate_mb_min == Decimal("1.67")
    assert [r.batch_no for r in g] == [1, 2, 3]
