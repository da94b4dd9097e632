"""Resumable copy of a large keyed table into Parquet.

The copy moves the source in key order, in batches of ``batch_size`` rows,
and records every batch in an append-only ledger (batch number, last key,
running total, times).  The source is read once: what is left of it is staged beside
the ledger in key order, one key range per file, and every later step reads
only the ranges it needs.  Data moves to the target in *waves* of many batches,
each wave to its own folder, and a wave's ledger rows are appended only after
its data is committed.  Readers trust only ledgered waves, so a stop at any
point followed by a restart gives the same final target: the restart
resumes after the last ledgered key and rewrites an unledgered wave in
place.  Only the size of each key range reaches the driver.

Presets mirror three operating modes: ``CONSERVATIVE`` (small batches,
preflight, log throttle at 50% before every batch, final count check),
``MINIMAL`` (large batches, no preflight or throttle) and ``FAST`` (large
batches, throttle at 90% checked every fifth batch).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import keyed_copy as ops
from fleetlens.operators.keyed_copy import COPY_KEYS
from fleetlens.session import checkpoint_root
from fleetlens.sources.storage import has_entries, has_parquet_files, list_dirs, make_dirs, path_exists, remove_own
from fleetlens.sources.tables import COLLECTED_TABLES, read_table


@dataclass(frozen=True)
class CopyPreset:
    batch_size: int
    preflight: bool
    pause_pct: float | None
    check_every: int
    final_check: bool


CONSERVATIVE = CopyPreset(batch_size=5_000, preflight=True, pause_pct=50.0, check_every=1,
                          final_check=True)
MINIMAL = CopyPreset(batch_size=200_000, preflight=False, pause_pct=None, check_every=1,
                     final_check=False)
FAST = CopyPreset(batch_size=250_000, preflight=True, pause_pct=90.0, check_every=5,
                  final_check=False)

WAVE_PREFIX = "wave="
# Kept beside the copied columns: a row's batch, and when the batch's first and
# last rows were written.
BATCH, WRITTEN = "_batch_no", "_written_ms"
# Rows each task slot writes per wave by default: a few hundred MB of
# typical rows, large enough that task start-up is a small share.
ROWS_PER_TASK = 2_000_000


class CopyRefused(RuntimeError):
    """The copy cannot start safely."""


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    """The checkpoint ledger, or None when no batch was ever recorded."""
    if not has_parquet_files(spark, ledger_path):
        return None
    return spark.read.parquet(ledger_path)


def read_target(spark: SparkSession, target_path: str, ledger_path: str,
                columns: list[str] | None = None) -> DataFrame:
    """The copied rows of ledgered waves only."""
    ledger = read_ledger(spark, ledger_path)
    waves = [] if ledger is None else [r[0] for r in ledger.select("wave").distinct().collect()]
    present = set(list_dirs(spark, target_path))
    paths = [f"{target_path}/{WAVE_PREFIX}{w}" for w in sorted(waves) if f"{WAVE_PREFIX}{w}" in present]
    if not paths:
        return None
    df = spark.read.option("basePath", target_path).parquet(*paths)
    return df.select(*(columns or [c for c in df.columns if c not in ("wave", BATCH, WRITTEN)]))


def _log_wait(usage: Callable[[], float] | None, pause_pct: float | None,
              poll_sec: float) -> None:
    if usage is None or pause_pct is None:
        return
    while round(float(usage()), 1) >= pause_pct:
        time.sleep(poll_sec)


def _write_wave(staged: DataFrame, offsets: list[tuple[int, int]], begin: int, end: int, size: int,
                first_batch: int, path: str) -> None:
    """Write the staged rows of ranks ``begin`` to ``end`` (from 0), reading only their key ranges.

    ``offsets`` holds the number of each of these ranges and the rank it begins with.
    """
    spark = staged.sparkSession
    known = F.broadcast(spark.createDataFrame(offsets, "_part int, _offset bigint"))
    rank = F.col("_pos") + F.col("_offset")
    edge = (rank % size == 0) | (rank % size == size - 1) | (rank == end - 1)
    now = F.expr("CAST(java_method('java.lang.System', 'currentTimeMillis') AS BIGINT)")
    rows = (staged.filter(F.col("_part").between(offsets[0][0], offsets[-1][0])).join(known, "_part")
            .filter((rank >= begin) & (rank < end)))
    (rows.withColumns({BATCH: (F.floor(rank / size) + first_batch).cast("bigint"), WRITTEN: F.when(edge, now)})
     .drop("_part", "_pos", "_offset").write.mode("overwrite").parquet(path))


def resumable_copy(source: DataFrame, target_path: str, ledger_path: str,
                   keys: list[str] = COPY_KEYS, preset: CopyPreset = CONSERVATIVE,
                   log_usage: Callable[[], float] | None = None, poll_sec: float = 15.0,
                   rows_per_wave: int | None = None, stop_after_waves: int | None = None,
                   run_id: str | None = None) -> int:
    """Copy ``source`` into ``target_path``; returns the ledger's total.

    ``log_usage`` returns the target's current log usage in percent; the
    copy waits while it is at or above the preset's pause threshold before
    any wave containing a checked batch.  ``stop_after_waves`` stops early
    (as an interruption would) so restarts can be exercised.

    A wave is one Spark job and the unit redone after a stop.  By default it
    holds ``ROWS_PER_TASK`` rows per task slot of the cluster (at least
    5,000,000 rows), so every wave keeps all executors busy and the number
    of sequential jobs does not grow with the cluster's share of the data.
    """
    spark = source.sparkSession
    run_id = run_id or uuid.uuid4().hex
    if preset.preflight and not path_exists(spark, target_path):
        raise CopyRefused(f"target {target_path} does not exist")
    check = ops.copy_key_check(source, keys).first()
    if not check["ok"]:
        raise CopyRefused(f"source keys are not usable: {check.asDict()}")

    ledger = read_ledger(spark, ledger_path)
    begun = f"{ledger_path}/_begun"
    if ledger is None:
        if preset.preflight and has_entries(spark, target_path) and not path_exists(spark, begun):
            raise CopyRefused("target is not empty and has no checkpoint")
        # An unfinished first wave is told from foreign data by this mark.
        make_dirs(spark, begun)
        cursor, next_batch, total = None, 1, 0
    else:
        last = ledger.orderBy(F.col("batch_no").desc()).first()
        cursor = [last["last_key"][k] for k in keys]
        next_batch, total = last["batch_no"] + 1, last["total_rows"]

    if rows_per_wave is None:
        rows_per_wave = max(5_000_000, spark.sparkContext.defaultParallelism * ROWS_PER_TASK)
    batches_per_wave = max(1, rows_per_wave // preset.batch_size)

    staging = f"{ledger_path}/_staged-{uuid.uuid4().hex}"
    staged = ops.staged_in_order(ops.keyset_after(source, keys, cursor), keys, staging)
    ranges = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    ends = list(accumulate(r["n"] for r in ranges))
    left, copied = (ends[-1] if ends else 0), total
    size = preset.batch_size
    last_batch = next_batch - 1 - (-left // size)

    done, first = 0, next_batch
    while first <= last_batch:
        if log_usage is None:
            after = first + batches_per_wave
        else:
            # Every checked batch begins a wave, so the log is looked at before it.
            after = (first // preset.check_every + 1) * preset.check_every
        after = min(after, last_batch + 1)
        if any(b % preset.check_every == 0 for b in range(first, min(after, first + preset.check_every))):
            _log_wait(log_usage, preset.pause_pct, poll_sec)
        begin, end = (first - next_batch) * size, min((after - next_batch) * size, left)
        path = f"{target_path}/{WAVE_PREFIX}{first}"
        _write_wave(staged, [(r["_part"], e - r["n"]) for r, e in zip(ranges, ends) if e > begin and e - r["n"] < end],
                    begin, end, size, next_batch, path)
        batch_end = F.least((F.col(BATCH) - next_batch + 1) * size, F.lit(left))
        at = lambda ms: F.timestamp_millis(ms)
        (spark.read.parquet(path).groupBy(BATCH)
         .agg(F.count(F.lit(1)).alias("batch_rows"), F.max(F.struct(*keys)).alias("last_key"),
              at(F.min(WRITTEN)).alias("started_at"), at(F.max(WRITTEN)).alias("updated_at"))
         .select(F.lit(run_id).alias("run_id"), F.col(BATCH).alias("batch_no"), F.lit(first).cast("bigint").alias("wave"),
                 "batch_rows", (batch_end + copied).cast("bigint").alias("total_rows"), "last_key", "started_at", "updated_at")
         .coalesce(1).write.mode("append").parquet(ledger_path))
        total, first, done = copied + end, after, done + 1
        if stop_after_waves is not None and done >= stop_after_waves:
            return total
    remove_own(spark, staging)

    if preset.final_check:
        target = read_target(spark, target_path, ledger_path)
        copied = 0 if target is None else target.count()
        if copied != total:
            raise RuntimeError(f"target holds {copied} rows but the checkpoint says {total}")
    return total


def _copy_into_fresh_target(spark: SparkSession, root: str, preset: CopyPreset):
    base = f"{checkpoint_root(spark)}/copies/{uuid.uuid4().hex}"
    target, ledger = f"{base}/target", f"{base}/ledger"
    make_dirs(spark, target)
    source = read_table(spark, root, "copy_source")
    resumable_copy(source, target, ledger, COPY_KEYS, preset)
    return source, target, ledger


def resumable_copy_conservative(spark: SparkSession, root: str) -> DataFrame:
    """Copy ``copy_source`` with the conservative preset; returns the target."""
    _, target, ledger = _copy_into_fresh_target(spark, root, CONSERVATIVE)
    return read_target(spark, target, ledger, ["ticket", "io_type", "seq", "value"])


def resumable_copy_minimal(spark: SparkSession, root: str) -> DataFrame:
    _, target, ledger = _copy_into_fresh_target(spark, root, MINIMAL)
    return read_target(spark, target, ledger, ["ticket", "io_type", "seq", "value"])


def resumable_copy_fast(spark: SparkSession, root: str) -> DataFrame:
    _, target, ledger = _copy_into_fresh_target(spark, root, FAST)
    return read_target(spark, target, ledger, ["ticket", "io_type", "seq", "value"])


def copy_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch progress of a conservative copy of ``copy_source``."""
    source, _, ledger = _copy_into_fresh_target(spark, root, CONSERVATIVE)
    return ops.copy_progress(spark.read.parquet(ledger), source.count())


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Target count against the checkpoint total after a copy."""
    _, target, ledger = _copy_into_fresh_target(spark, root, CONSERVATIVE)
    estimate = ops.estimate_row_counts({"copy_source": read_table(spark, root, "copy_source")})
    return ops.reconcile_counts(read_target(spark, target, ledger), spark.read.parquet(ledger),
                                estimate)


def estimate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every collected table from Parquet metadata."""
    spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return ops.estimate_row_counts({t: read_table(spark, root, t) for t in COLLECTED_TABLES})


def _source(spark, root):
    return read_table(spark, root, "copy_source")


def scan_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The copy source with only the copied columns read (keys, then value)."""
    return ops.scan_table(_source(spark, root), columns or [*COPY_KEYS, "value"])


def keyset_after(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return ops.keyset_after(_source(spark, root), COPY_KEYS, cursor)


def keyset_page(spark: SparkSession, root: str, cursor=None, n: int = 5000) -> DataFrame:
    return ops.keyset_page(_source(spark, root), COPY_KEYS, cursor, n)


def high_water_key(spark: SparkSession, root: str, cursor=None, n: int = 5000) -> DataFrame:
    return ops.high_water_key(ops.keyset_page(_source(spark, root), COPY_KEYS, cursor, n), COPY_KEYS)


def nth_key(spark: SparkSession, root: str, cursor=None, n: int = 5000) -> DataFrame:
    return ops.nth_key(_source(spark, root), COPY_KEYS, cursor, n)


def assign_batches(spark: SparkSession, root: str, batch_size: int = 5000) -> DataFrame:
    return ops.assign_batches(_source(spark, root), COPY_KEYS, batch_size)


def copy_key_check(spark: SparkSession, root: str) -> DataFrame:
    return ops.copy_key_check(_source(spark, root), COPY_KEYS)


APPLIED_PREFIX = "applied="


def catch_up(copied: DataFrame, changes: DataFrame, versions_path: str) -> DataFrame:
    """Bring a finished copy up to date and return it.

    Every run writes the target as a new folder below ``versions_path``,
    named by the last commit_lsn it holds, so data and position are saved
    together.  The next run starts from the latest complete folder
    (``copied`` if there is none) and applies only later changes; a run that
    stopped half way left no complete folder and is done again.
    """
    spark = copied.sparkSession
    complete = [(int(name[len(APPLIED_PREFIX):].split("-")[0]), name) for name in list_dirs(spark, versions_path)
                if name.startswith(APPLIED_PREFIX) and path_exists(spark, f"{versions_path}/{name}/_SUCCESS")]
    saved, target = 0, copied
    if complete:
        saved, name = max(complete)
        target = spark.read.parquet(f"{versions_path}/{name}")
        changes = changes.filter(F.col("commit_lsn") > saved)
    newest = changes.agg(F.max("commit_lsn")).first()[0]
    if newest is None and complete:
        return target
    path = f"{versions_path}/{APPLIED_PREFIX}{newest or saved}-{uuid.uuid4().hex}"
    ops.apply_changes(target, changes).write.parquet(path)
    return spark.read.parquet(path)


def catch_up_copy(spark: SparkSession, root: str) -> DataFrame:
    """The copied table with every captured change applied."""
    return catch_up(_source(spark, root).select(*COPY_KEYS, "value"), read_table(spark, root, "copy_changes"),
                    f"{checkpoint_root(spark)}/copies/{uuid.uuid4().hex}/caught_up")
