"""Resumable keyed copy: move a large keyed table in restartable batches.

The key is an ordered list of columns, compared column by column (strings
by code point).  Batches are consecutive key ranges of ``batch_size`` rows.
Batch numbers are exact without a global sort in one task: keys are range
partitioned, each partition is sorted and counted, and partition offsets
(one row per partition) turn local positions into global ranks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

COPY_KEYS = ["ticket", "io_type", "seq"]


def _key_after(keys: list[str], cursor, inclusive: bool = False) -> Column:
    """Expanded OR-of-ANDs form of ``key > cursor`` (or ``>=``).  Unlike a
    struct comparison this form reaches the Parquet reader as filters."""
    terms = []
    for i, k in enumerate(keys):
        last = i == len(keys) - 1
        cmp = (F.col(k) >= F.lit(cursor[i])) if (last and inclusive) else (F.col(k) > F.lit(cursor[i]))
        eqs = [F.col(keys[j]) == F.lit(cursor[j]) for j in range(i)]
        terms.append(reduce(lambda a, b: a & b, eqs, cmp))
    return reduce(lambda a, b: a | b, terms)


def _key_at_most(keys: list[str], bound) -> Column:
    """``key <= bound`` in the same expanded form."""
    return ~_key_after(keys, bound)


def keyset_after(df: DataFrame, keys: list[str], cursor=None) -> DataFrame:
    """Rows whose key is strictly after ``cursor`` (all rows for None)."""
    if cursor is None:
        return df
    return df.filter(_key_after(keys, list(cursor)))


def keyset_page(df: DataFrame, keys: list[str], cursor=None, n: int = 5000) -> DataFrame:
    """The next ``n`` rows in key order (planned as a top-n, no full sort)."""
    return keyset_after(df, keys, cursor).orderBy(*keys).limit(n)


def high_water_key(batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row holding the greatest key of ``batch``; none when it is empty."""
    return (batch.agg(F.max(F.struct(*keys)).alias("_k"))
            .filter(F.col("_k").isNotNull()).select("_k.*"))


def nth_key(df: DataFrame, keys: list[str], cursor=None, n: int = 1) -> DataFrame:
    """The key at position ``n`` (from 1) after the cursor; none if fewer remain."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return (keyset_after(df, keys, cursor).select(*keys).orderBy(*keys)
            .offset(n - 1).limit(1))


def ranked_rows(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` with each row's exact global ``rank`` (from 1) in key order.

    Rows are range partitioned and sorted within partitions; the frame is
    checkpointed to the shared checkpoint folder so that the sampled range
    bounds are fixed before partition sizes are counted.  Partition
    offsets form a table of one row per partition, which is broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *keys)
             .sortWithinPartitions(*keys)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_part").cast("long"), 33)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
                    .alias("rank")))


def staged_in_order(df: DataFrame, keys: list[str], path: str, num_partitions: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as one key range per file, sorted, and read it back.

    ``_part`` numbers the ranges in key order and ``_pos`` the rows of each,
    from 0, so a row's global rank needs only the sizes of earlier ranges, and a
    filter on ``_part`` skips the files outside it.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
     .write.parquet(path))
    return spark.read.parquet(path)


def ranked_keys(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Keys with their exact global rank (from 1) in key order."""
    return ranked_rows(df.select(*keys), keys, num_partitions)


def ranked_within(df: DataFrame, group: list[str], order: list[str],
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank``: from 1 within each group in ``order``, nulls first.

    The whole row carries its global rank, less the smallest one of its group
    (an aggregate, combined per task before the shuffle).  No row is joined
    back, so null keys keep their rows, and a group that holds a large share
    of the rows is spread over every range partition.
    """
    rows = ranked_rows(df, [*group, *order], num_partitions)
    first = (rows.groupBy(*group).agg(F.min("rank").alias("_first"))
             .withColumnsRenamed({g: f"_g_{g}" for g in group}))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group])
    return rows.join(first, same).select(*df.columns, (F.col("rank") - F.col("_first") + 1).alias("rank"))


def scan_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Projected scan: only ``columns`` are read from columnar storage."""
    return df.select(*columns)


def assign_batches(df: DataFrame, keys: list[str], batch_size: int = 5000,
                   first_batch: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Keys with ``batch_no``: consecutive key ranges of ``batch_size`` rows,
    numbered from ``first_batch``; only the last batch is short."""
    r = ranked_keys(df, keys, num_partitions)
    return r.select(*keys, (F.floor((F.col("rank") - 1) / F.lit(batch_size)) + first_batch)
                    .cast("bigint").alias("batch_no"))


def copy_key_check(df: DataFrame, keys: list[str] = COPY_KEYS, fold_case=("ticket", "io_type")) -> DataFrame:
    """One row: total rows, rows with a null key part, rows repeating an
    exact key, rows whose key collides with a different key only when
    ``fold_case`` columns ignore case, and ``ok`` (no null or repeated key)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    exact = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Folding keeps nulls null, so a folded group holds null-key rows only
    # or none; its exact keys are its variants.  Repeated rows are all rows
    # minus the distinct exact keys.
    folded_keys = [F.lower(F.col(k)).alias(k) if k in fold_case else F.col(k) for k in keys]
    per_folded = (exact.groupBy(*folded_keys)
                  .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"),
                       F.max(any_null).alias("_null")))
    totals = per_folded.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_variants")), F.lit(0)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_variants") > 1), F.col("_rows"))),
                   F.lit(0)).alias("case_variant_keys"))
    return totals.select(F.col("total_rows").cast("bigint"), F.col("null_keys").cast("bigint"),
                         F.col("duplicate_keys").cast("bigint"),
                         F.col("case_variant_keys").cast("bigint"),
                         ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("ok"))


def copy_progress(ledger: DataFrame, source_rows: int | None) -> DataFrame:
    """Per ledgered batch: rows, running total, last key, duration, percent
    done (when the source size is known and positive) and rows per second
    of the batch's run so far (null when no time has passed)."""
    w_run = (Window.partitionBy("run_id").orderBy("batch_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run_start = F.min("started_at").over(Window.partitionBy("run_id"))
    run_rows = F.sum("batch_rows").over(w_run)
    secs = F.unix_seconds("updated_at") - F.unix_seconds(run_start)
    pct = (F.col("total_rows").cast("decimal(20,0)") * 100
           / F.lit(source_rows).cast("decimal(20,0)")) if source_rows else F.lit(None)
    return ledger.select(
        "run_id", "batch_no", "batch_rows", "total_rows", "last_key",
        (F.unix_seconds("updated_at") - F.unix_seconds("started_at")).alias("duration_sec"),
        pct.cast("decimal(9,2)").alias("percent_done"),
        F.when(secs > 0, F.floor(run_rows / secs)).cast("bigint").alias("rows_per_sec"))


def reconcile_counts(target_rows: DataFrame, ledger: DataFrame, estimate: DataFrame | None = None) -> DataFrame:
    """One row comparing the target's row count with the checkpoint total;
    the source estimate is shown but not compared."""
    # The inputs meet in one aggregate; ``_src`` tells their rows apart.
    parts = [target_rows.select(F.lit(0).alias("_src")),
             ledger.select(F.lit(1).alias("_src"), "total_rows", "batch_no")]
    if estimate is not None:
        parts.append(estimate.select(F.lit(2).alias("_src"), "row_count"))
    src = F.col("_src")
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(
        F.count_if(src == 0).alias("target_rows"),
        F.max_by(F.when(src == 1, F.col("total_rows")), F.when(src == 1, F.col("batch_no"))).alias("ledger_total"),
        (F.sum(F.when(src == 2, F.col("row_count"))) if estimate is not None
         else F.lit(None).cast("bigint")).alias("source_estimate"))
    return out.withColumn("ok", F.coalesce(F.col("target_rows") == F.col("ledger_total"),
                                           F.col("target_rows") == 0))


def estimate_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table from Parquet footers: a global count over a
    Parquet scan is answered from metadata when aggregate push-down is on."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Captured operations: a delete, an insert, and the row after an update.
# The row before an update (3) changes nothing.
DELETE, INSERT, UPDATED = 1, 2, 4


def apply_changes(target: DataFrame, changes: DataFrame, keys: list[str] = COPY_KEYS,
                  value: str = "value") -> DataFrame:
    """``target`` after the captured ``changes``: per key the latest change
    by (commit_lsn, change_no) decides, and a key without one keeps its row.
    Repeated change rows have no further effect."""
    change = F.struct("commit_lsn", "change_no", "operation", value)
    latest = changes.filter(F.col("operation").isin(DELETE, INSERT, UPDATED)).select(*keys, change.alias("_c"))
    # A null position sorts before every change.
    stored = target.select(*keys, F.struct(
        F.lit(None).cast("long").alias("commit_lsn"), F.lit(None).cast("int").alias("change_no"),
        F.lit(INSERT).alias("operation"), F.col(value)).alias("_c"))
    return (stored.unionByName(latest).groupBy(*keys).agg(F.max("_c").alias("_c"))
            .filter(F.col("_c.operation") != DELETE).select(*keys, F.col(f"_c.{value}").alias(value)))
