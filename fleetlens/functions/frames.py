"""DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may copy a projected expression into every expression
    that refers to it; for costly expressions referenced several times
    (nested array transforms, XML parsing) that multiplies the work.  A
    one-row ``inline`` is a generator, which expressions are never copied
    through.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def first_per_key(df: DataFrame, keys: list[Column], order: list[str], *,
                  nulls_last: bool = True) -> DataFrame:
    """One row per key: the least row in ``order`` (ascending, nulls last by
    default), with every column of ``df`` kept.

    A ``min`` over a struct is an aggregate, so each task reduces its own
    rows to one candidate per key before the shuffle; a key holding a large
    share of all rows costs one row per task, not one task holding them all
    as a window sort would.  Columns outside ``order`` follow as tie-breakers
    so the survivor is the same on every run.
    """
    rest = [c for c in df.columns if c not in order]
    parts = []
    for c in order + rest:
        if nulls_last:
            parts.append(F.col(c).isNull().alias(f"_n_{c}"))
        parts.append(F.col(c).alias(c))
    keyed = df.select(*[k.alias(f"_key{i}") for i, k in enumerate(keys)], F.struct(*parts).alias("_row"))
    best = keyed.groupBy(*[f"_key{i}" for i in range(len(keys))]).agg(F.min("_row").alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])


def latest_as_of(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                 right_time: str, value: Column, name: str,
                 bucket_seconds: int = 3600) -> DataFrame:
    """``left`` with ``name``: ``value`` of the latest ``right`` row of the
    same keys at or before ``left_time`` (null if none).  Ties in time take
    the greatest value.

    An as-of join without a range join or a sort of one key's rows in one
    task.  Time is cut into buckets: ``right`` rows are reduced to their
    latest per (keys, bucket), an aggregate combined in each task before the
    shuffle; each distinct (keys, left time) takes the greater of the latest
    row of its own bucket at or before it (an equi-join on the bucket) and
    the running maximum of earlier buckets' summaries (a window over one row
    per bucket, joined back on the bucket).  The result joins ``left`` once
    on (keys, time).
    """
    def bucket(c: str) -> Column:
        return F.floor(F.unix_seconds(F.col(c)) / F.lit(bucket_seconds)).cast("long")

    r = right.select(*keys, F.col(right_time).alias("_rt"), bucket(right_time).alias("_b"),
                     F.struct(F.col(right_time).alias("t"), value.alias("v")).alias("_s"))
    times = left.select(*keys, F.col(left_time).alias("_lt")).distinct().withColumn("_b", bucket("_lt"))
    t_, r_ = times.alias("t_"), r.alias("r_")
    inside = (t_.join(r_, [F.col(f"t_.{c}") == F.col(f"r_.{c}") for c in [*keys, "_b"]]
                      + [F.col("r_._rt") <= F.col("t_._lt")], "left")
              .groupBy(*[F.col(f"t_.{c}").alias(c) for c in [*keys, "_lt", "_b"]])
              .agg(F.max("r_._s").alias("_in")))
    summaries = r.groupBy(*keys, "_b").agg(F.max("_s").alias("_s")).withColumn("_kind", F.lit(1))
    # One row per bucket holding left times; it sorts before the summary of
    # its own bucket, so the frame ending at it covers earlier buckets only.
    before = Window.partitionBy(*keys).orderBy("_b", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = (times.select(*keys, "_b").distinct().withColumn("_kind", F.lit(0))
               .unionByName(summaries, allowMissingColumns=True)
               .withColumn("_before", F.max("_s").over(before))
               .filter(F.col("_kind") == 0)
               .select(*keys, "_b", "_before"))
    found = (inside.join(carried, [*keys, "_b"])
             .select(*keys, F.col("_lt").alias(left_time),
                     F.greatest("_in", "_before")["v"].alias(name)))
    return left.join(found, [*keys, left_time], "left").select(*left.columns, name)
