"""Hand-worked cases of the fleet inventory."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetlens.operators import fleet as ops

GB = 1073741824


def test_free_space_counts_distinct_rounded_pairs(spark):
    rows = [("s", "C:\\", 10 * GB), ("s", "C:\\", 10 * GB), ("s", "D:\\", 5 * GB),
            ("s", "D:\\", int(5.01 * GB))]
    df = spark.createDataFrame(rows, "source_server string, volume_mount_point string, volume_available_bytes long")
    assert ops.volume_free_space(df).first().free_space_gb == Decimal("20.01")


def test_health_labels(spark):
    df = spark.createDataFrame([(1, v) for v in ("NOT_HEALTHY", "Inactive", "HEALTHY", "DISCONNECTED", None, "x")],
                               "id int, status string")
    got = [r.label for r in ops.classify_health(df, ["id"], ["status"]).orderBy("id").collect()]
    assert got == ["warn", "warn", "good", "good", None, None]
    anchored = [r.label for r in ops.classify_health(df, ["id"], ["status"], whole_word=True).collect()]
    assert anchored[3] is None


def test_roster_rules(spark):
    df = spark.createDataFrame([(" SrvA ",), ("srva",), ("   ",), (None,), ("srvB",)], "roster_name string")
    assert [(r.server_key) for r in ops.read_roster(df).collect()] == ["srva", "srvb"]
    with pytest.raises(ValueError):
        ops.read_roster(df.filter("roster_name = '   '"))
    with pytest.raises(ValueError):
        ops.read_roster(df.withColumnRenamed("roster_name", "other"))


def test_unreachable_server_is_marked(spark):
    t = dt.datetime(2026, 10, 1)
    probes = spark.createDataFrame(
        [("srvA", t, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None)],
        "roster_name string, snapshot_at timestamp, server_name string, product_version string, "
        "product_level string, edition string, engine_edition int, collation string, is_clustered int, "
        "is_hadr_enabled int, is_fulltext_installed int, local_tcp_port int, cpu_count int, socket_count int, "
        "windows_release string, total_physical_memory_kb long, available_physical_memory_kb long, "
        "settings array<struct<name:string,value_in_use:long>>")
    states = spark.createDataFrame(
        [("srva", 5, "db", t, 0, 0, 0, "C:\\", GB)],
        "source_server string, database_id int, name string, observed_at timestamp, is_cdc_enabled int, "
        "is_published int, is_distributor int, volume_mount_point string, volume_available_bytes long")
    row = ops.inventory(ops.read_roster(probes), probes, states).first()
    assert (row.product_version, row.server_name, row.cpu_count, row.has_cdc) == ("UNREACHABLE", "N/A", None, False)


def test_inventory_has_the_latest_probe_of_every_server(spark):
    from fleetlens.plans import fleet as job
    from tests.conftest import data_dir
    root = data_dir("sf0.001")
    rows = job.server_inventory(spark, root).collect()
    want = {r.server_key: r for r in job.fleet_inventory_report(spark, root).orderBy("snapshot_at").collect()}
    assert len(ops.INVENTORY_COLUMNS) == 39 and len(rows) == len(want)
    for r in rows:
        w = want[r.server_key]
        shared = set(w.__fields__) & set(r.__fields__)
        assert {c: r[c] for c in shared} == {c: w[c] for c in shared}
    assert any(r.machine_name and r.max_memory_mb for r in rows)


def test_cdc_job_without_job_row_keeps_nulls(spark):
    cfg = spark.createDataFrame([("s", 5, "j1", "CAPTURE", 1, 1, 1, 5, 10, 20), ("s", 5, "j2", "cleanup", 1, 1, 1, 5, 10, 20),
                                 ("s", 6, "j3", "capture", 1, 1, 1, 5, 10, 20)],
                                "source_server string, database_id int, job_id string, job_type string, maxtrans int, "
                                "maxscans int, continuous int, pollinginterval int, retention long, threshold long")
    jobs = spark.createDataFrame([("s", "j1", "cdc_capture", 0)], "source_server string, job_id string, name string, enabled int")
    dbs = spark.createDataFrame([("s", 5, "sales")], "source_server string, database_id int, database_name string")
    got = sorted((r.job_type, r.job_name, r.job_status) for r in ops.cdc_jobs(cfg, jobs, dbs).collect())
    assert got == [("Capture", "cdc_capture", "Disabled"), ("Cleanup", None, None)]


def test_listeners_without_addresses_are_kept(spark):
    groups = spark.createDataFrame([("s", "g", "ag1")], "source_server string, group_id string, name string")
    listeners = spark.createDataFrame([("s", "l1", "g", "lsn1", 1433), ("s", "l2", "g", "lsn2", 1434)],
                                      "source_server string, listener_id string, group_id string, dns_name string, port int")
    addresses = spark.createDataFrame([("s", "l1", "10.0.0.1", "255.0.0.0", "ONLINE")],
                                      "source_server string, listener_id string, ip_address string, "
                                      "ip_subnet_mask string, state_desc string")
    hadr = spark.createDataFrame([("s",)], "server_key string")
    got = sorted((r.dns_name, r.ip_address) for r in ops.ag_listeners(groups, listeners, addresses, hadr).collect())
    assert got == [("lsn1", "10.0.0.1"), ("lsn2", None)]


def test_report_tables_round_trip(spark, scratch_dir):
    from fleetlens.plans import fleet as job
    from tests.conftest import data_dir
    root = data_dir("sf0.001")
    got = {r.dataset: r.rows for r in job.export_report_tables(spark, root, scratch_dir, "r1").collect()}
    want = {name: df.count() for name, df in job.report_tables(spark, root).items() if df.count()}
    assert got == want
    back = spark.read.option("header", True).csv(f"{scratch_dir}/server_inventory_r1")
    assert set(back.columns) == set(job.server_inventory(spark, root).columns)


def test_facts_at_each_probe_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # One busy database with most snapshots, several in the same hour as a probe;
    # few sizes, so that databases often report the same volume and space.
    states = [(rnd.choice(["srv1", "SRV2"]), 5 if i % 4 else rnd.randrange(2, 9), f"db{i}",
               t0 + dt.timedelta(minutes=rnd.randrange(0, 600), seconds=i % 60, microseconds=i), rnd.choice(["C:\\", "D:\\", None]),
               rnd.choice([None, 2**30, 3 * 2**29, 5 * 2**30]), rnd.choice([0, 1, None]), 0, 0) for i in range(400)]
    probes = [(name, t0 + dt.timedelta(minutes=m)) for name in (" SRV1 ", "srv2", "srv3") for m in (-5, 0, 37, 125, 300, 301, 599, 900)]
    sdf = spark.createDataFrame(states, "source_server string, database_id int, name string, observed_at timestamp, "
                                "volume_mount_point string, volume_available_bytes long, is_cdc_enabled int, "
                                "is_published int, is_distributor int")
    pdf = spark.createDataFrame(probes, "roster_name string, snapshot_at timestamp")
    got = {(r.server_key, r.snapshot_at.astimezone(dt.timezone.utc)): tuple(r)[2:] for r in ops.fleet_facts_as_of(pdf, sdf).collect()}
    want = {}
    for name, at in probes:
        latest = {}
        for s in sorted((s for s in states if s[0].lower() == name.strip().lower() and s[3] <= at), key=lambda s: s[3]):
            latest[s[1]] = s
        free = {(s[4], s[5]) for s in latest.values() if s[5] is not None}
        want[name.strip().lower(), at] = (
            len(latest), sum(d > 4 for d in latest), sum(d <= 4 for d in latest), any(s[6] == 1 for s in latest.values()),
            Decimal(sum(b for _, b in free)) / 2**30 if free else None)
    assert got == want
