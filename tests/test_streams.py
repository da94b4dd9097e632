"""Streams equal their batch forms across micro-batches and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators import capacity, keyed_copy
from fleetlens.operators import audit
from fleetlens.plans import streams
from fleetlens.sources.tables import read_table
from fleetlens.streaming import audit_stream, copy_stream, log_monitor
from fleetlens.testing import diff_multisets, spark_rows
from tests.conftest import data_dir


def _split(df, folder, parts, order_col=None):
    """Land ``df`` as ``parts`` files, in a shuffled arrival order."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def _stream(spark, folder, schema, files_per_trigger=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_log_monitor_stream_equals_batch_after_restart(spark, scratch_dir):
    root = data_dir("sf0.01")
    counters = read_table(spark, root, "log_counters")
    states = read_table(spark, root, "database_states")
    landing, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _split(counters, landing, 6)
    schema = counters.schema
    # First run sees only part of the files, then stops.
    first = sorted(os.listdir(landing))[:3]
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    for d in first:
        os.rename(f"{landing}/{d}", f"{staged}/{d}")
    log_monitor.run_log_monitor(_stream(spark, staged, schema), states, out, ck).awaitTermination()
    for d in sorted(os.listdir(landing)):
        os.rename(f"{landing}/{d}", f"{staged}/{d}")
    log_monitor.run_log_monitor(_stream(spark, staged, schema), states, out, ck).awaitTermination()
    got = spark_rows(log_monitor.read_monitor(spark, out))
    want = spark_rows(capacity.capacity_monitor(counters, states))
    assert diff_multisets(got, want) == ""


def test_log_monitor_takes_samples_ten_days_late(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(log_monitor, "MERGED_TOGETHER", 2)
    day = dt.datetime(2026, 10, 20)
    names = {capacity.SIZE_COUNTER: 102400, capacity.USED_COUNTER: 51200}

    def rows(minute, late=0):
        at = day - dt.timedelta(days=late) + dt.timedelta(minutes=minute)
        return [("S1", at, "o", name, "db1  ", value + minute) for name, value in names.items()]

    schema = "source_server string, sample_ts timestamp, object_name string, counter_name string, instance_name string, cntr_value bigint"
    landing, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    states = read_table(spark, data_dir("sf0.001"), "database_states")
    parts = [rows(0) + rows(5000), rows(6000), rows(3, late=10) + rows(4)[:1]]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/{number}")
        counters = spark.read.schema(schema).parquet(f"{landing}/*")
        log_monitor.run_log_monitor(_stream(spark, landing, counters.schema), states, out, ck).awaitTermination()
        if number == 1:
            # As if the batch had stopped before its end; it runs again.
            os.remove(f"{ck}/commits/1")
            os.remove(f"{ck}/commits/.1.crc")
    got = spark_rows(log_monitor.read_monitor(spark, out))
    assert diff_multisets(got, spark_rows(capacity.capacity_monitor(counters, states))) == ""


def test_merged_samples_cover_every_batch_once(monkeypatch):
    monkeypatch.setattr(log_monitor, "MERGED_TOGETHER", 4)
    folders = []
    for batch in range(0, 600, 2):
        folders.append(log_monitor.Part(batch, batch, 0).folder)
        merged = log_monitor.merged_part(log_monitor.live_parts(folders, batch + 1))
        if merged:
            folders.append(merged.folder)
        live = log_monitor.live_parts(folders, batch + 1)
        assert len(live) <= 3 * 5 and live[0].first == 0 and live[-1].last == batch
        assert all(a.last + 2 == b.first for a, b in zip(live, live[1:]))


def test_log_monitor_reads_only_the_days_around_a_change(spark):
    size, used = capacity.SIZE_COUNTER, capacity.USED_COUNTER
    both = [("S1", "a", day, c) for day in (1, 2, 5, 6, 9) for c in (size, used)]
    # b has no used value between days 2 and 8; c is new.
    b = [("S1", "b", day, size) for day in range(1, 10)] + [("S1", "b", 2, used), ("S1", "b", 8, used)]
    calendar = spark.createDataFrame([*both, *b, ("S2", "c", 4, size)], log_monitor.DAY_SCHEMA)

    def around(server, database, day):
        changed = spark.createDataFrame([(server, database, day, size)], log_monitor.DAY_SCHEMA)
        return log_monitor.days_around(calendar, changed)

    assert around("S1", "a", 9) == [6, 7, 8, 9] and around("S1", "a", 5) == [2, 3, 4, 5, 6]
    assert around("S1", "b", 4) == list(range(2, 9)) and around("S2", "c", 4) == [4]


def test_copy_stream_picks_up_late_low_keys_once(spark, scratch_dir):
    src = read_table(spark, data_dir("sf0.001"), "copy_source")
    landing, target, ck = f"{scratch_dir}/in", f"{scratch_dir}/t", f"{scratch_dir}/ck"
    high = keyed_copy.keyset_after(src, keyed_copy.COPY_KEYS, ("8", "", 0))
    low = src.exceptAll(high)
    high.write.parquet(f"{landing}/a")
    copy_stream.run_copy_stream(_stream(spark, landing, src.schema), target, ck).awaitTermination()
    low.write.parquet(f"{landing}/b")
    copy_stream.run_copy_stream(_stream(spark, landing, src.schema), target, ck).awaitTermination()
    out = spark.read.parquet(target)
    assert out.count() == src.count()
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_audit_stream_equals_batch(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "login_events")
    landing, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _split(raw, landing, 3)
    audit_stream.run_audit_stream(_stream(spark, landing, raw.schema), out, ck).awaitTermination()
    audit_stream.run_audit_stream(_stream(spark, landing, raw.schema), out, ck).awaitTermination()
    got = spark_rows(spark.read.parquet(out))
    want = spark_rows(audit.login_outcomes(audit.shred_events(audit.parse_events(raw)))
                      .select(*audit_stream.OUTPUT_COLUMNS))
    assert diff_multisets(got, want) == ""


def test_small_files_share_a_micro_batch(spark, scratch_dir):
    spark.range(60).repartition(6).write.parquet(f"{scratch_dir}/copy_source.parquet")
    runs = f"{spark.conf.get('spark.checkpoint.dir')}/streams/copy"
    earlier = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    assert streams.stream_copy(spark, scratch_dir).count() == 60
    (run,) = set(os.listdir(runs)) - earlier
    assert [name for name in os.listdir(f"{runs}/{run}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_small_counter_files_share_a_micro_batch(spark, scratch_dir):
    for name in ("log_counters", "database_states"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    runs = f"{spark.conf.get('spark.checkpoint.dir')}/streams/log_monitor"
    earlier = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    assert streams.stream_log_monitor(spark, scratch_dir).count() > 0
    (run,) = set(os.listdir(runs)) - earlier
    assert os.listdir(f"{runs}/{run}/out/rows") == ["batch=0"]
