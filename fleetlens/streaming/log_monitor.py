"""Continuous log monitor.

Counter rows stream in, one per sample and counter, in any order and however
late.  Each micro-batch stores its rows, finds which samples they change, and
computes those again with the batch operators.  The result is therefore the
batch result at any time, with no limit on lateness, and no database is held
by one task.

A changed sample alters the rows after it only up to the next size and the next
used value of its database, and depends on nothing before the last ones.
Samples are stored by day, with a small calendar of the days on which each
database has which counter; a micro-batch reads the days around its changes
and no others, however long the history is.  Small folders of a day are merged
as they add up.  The computed rows go to one folder per micro-batch; the
current value of a sample is its row from the latest batch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.capacity import DB, SIZE_COUNTER, USED_COUNTER, capacity_monitor
from fleetlens.sources.storage import list_dirs, matching_dirs

MONITOR_COLUMNS = [*DB, "sample_ts", "size_mb", "used_mb", "pct_used", "delta_mb", "rate_mb_min",
                   "log_reuse_wait_desc", "is_alert"]
SAMPLE_SCHEMA = "source_server string, sample_ts timestamp, counter_name string, instance_name string, cntr_value bigint"
DAY_SCHEMA = "source_server string, database_name string, day int, counter string"
DAY_SECONDS = 86_400
MERGED_TOGETHER = 16


class Part(NamedTuple):
    """A folder of one day's samples: those that batches ``first`` to ``last`` brought."""

    first: int
    last: int
    level: int

    @property
    def folder(self) -> str:
        return f"part={self.first}-{self.last}-{self.level}"


def _day(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS)).cast("int")


def live_parts(folders: list[str], before: int) -> list[Part]:
    """The parts to read of those that batches earlier than ``before`` wrote,
    in order; merged ones replace what they hold."""
    parts = [Part(*map(int, name.removeprefix("part=").split("-"))) for name in folders if name.startswith("part=")]
    live: list[Part] = []
    for part in sorted((p for p in parts if p.last < before), key=lambda p: (p.first, -p.last, -p.level)):
        if not live or part.first > live[-1].last:
            live.append(part)
    return live


def merged_part(live: list[Part]) -> Part | None:
    """The part that the newest ones are merged into, if enough have one level."""
    first, level = len(live), 0
    while True:
        begin = first - MERGED_TOGETHER + (level > 0)
        if begin < 0 or any(p.level != level for p in live[begin:first]):
            break
        first, level = begin, level + 1
    return Part(live[first].first, live[-1].last, level) if level else None


class SampleStore:
    """Counter samples below ``path``, by day and micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def parts(self, day: int, batch_id: int, own: bool) -> list[Part]:
        """A day's parts as batch ``batch_id`` finds them, with its ``own`` one."""
        earlier = live_parts(list_dirs(self.spark, f"{self.path}/day={day}"), batch_id)
        return [*earlier, Part(batch_id, batch_id, 0)] if own else earlier

    def read(self, parts: list[tuple[int, Part]]) -> DataFrame:
        paths = [f"{self.path}/day={day}/{part.folder}" for day, part in parts]
        return self.spark.read.schema(SAMPLE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SAMPLE_SCHEMA)

    def add(self, counters: DataFrame, batch_id: int) -> list[int]:
        """Store a batch's samples, replacing those of an earlier try.  Returns their days."""
        own = Part(batch_id, batch_id, 0)
        (counters.filter(F.rtrim("counter_name").isin(SIZE_COUNTER, USED_COUNTER) & F.col("sample_ts").isNotNull())
         .select("source_server", "sample_ts", "counter_name", "instance_name", "cntr_value", _day("sample_ts").alias("day"), F.lit(own.folder.removeprefix("part=")).alias("part"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "part").parquet(self.path))
        return sorted(int(path.split("/day=")[1].split("/")[0]) for path in matching_dirs(self.spark, f"{self.path}/day=*/{own.folder}"))

    def merge(self, days: list[int], batch_id: int) -> None:
        """Merge the small parts of the days; what they replace stays, unread."""
        for day in days:
            live = self.parts(day, batch_id, True)
            merged = merged_part(live)
            if merged:
                rows = self.read([(day, part) for part in live if part.first >= merged.first])
                (rows.repartitionByRange("sample_ts").sortWithinPartitions("sample_ts")
                 .write.mode("overwrite").parquet(f"{self.path}/day={day}/{merged.folder}"))


def counter_days(counters: DataFrame) -> DataFrame:
    """Days on which each database has a size, a used value or (null) neither."""
    counter = F.when(F.col("cntr_value").isNotNull(), F.rtrim("counter_name"))
    return counters.select("source_server", F.rtrim("instance_name").alias("database_name"), _day("sample_ts").alias("day"),
                           counter.alias("counter")).distinct()


def _neighbours(at: str, first: str, last: str) -> list[Column]:
    """Aggregates: the earliest of the last values of ``at`` before ``first`` on which
    a change depends, and the latest of the next ones after ``last`` that end its effect."""
    at, counter = F.col(at), F.col("counter")
    before = [F.max(F.when(known & (at < F.col(first)), at))
              for known in (counter == SIZE_COUNTER, counter == USED_COUNTER, F.lit(True))]
    size, used = (F.min(F.when((counter == name) & (at > F.col(last)), at)) for name in (SIZE_COUNTER, USED_COUNTER))
    return [F.least(*before, F.min(first)).alias("from"),
            F.when(size.isNotNull() & used.isNotNull(), F.greatest(size, used)).alias("to")]


def days_around(calendar: DataFrame, changed: DataFrame) -> list[int]:
    """Days that hold what the changed days (of ``counter_days``) alter and depend on."""
    days = changed.select(*DB, F.col("day").alias("changed")).distinct()
    spans = (calendar.join(days, DB).groupBy(*DB, "changed")
             .agg(*_neighbours("day", "changed", "changed"), F.max("day").alias("end")))
    end = F.greatest(F.coalesce("to", "end"), "changed")
    return sorted(r[0] for r in spans.select(F.explode(F.sequence("from", end))).distinct().collect())


def affected_ranges(near: DataFrame, changed: DataFrame) -> DataFrame:
    """What the changed samples of each database and day alter (``since`` to
    ``to``, null: the end) and depend on (``from``)."""
    database = F.rtrim("instance_name").alias("database_name")
    ranges = (changed.groupBy("source_server", database, _day("sample_ts").alias("day"))
              .agg(F.min("sample_ts").alias("since"), F.max("sample_ts").alias("until")))
    rows = near.select("source_server", database, "sample_ts",
                       F.when(F.col("cntr_value").isNotNull(), F.rtrim("counter_name")).alias("counter"))
    return (rows.join(ranges, DB).groupBy(*DB, "day", "since", "until")
            .agg(*_neighbours("sample_ts", "since", "until")))


def _within(rows: DataFrame, ranges: DataFrame, first: str) -> DataFrame:
    """Rows of a database between ``first`` and ``to`` (null: no end) of any of its ranges."""
    r = ranges.select(*[F.col(c).alias(f"_{c}") for c in DB], F.col(first).alias("_first"), F.col("to").alias("_to"))
    return rows.join(r, (F.col("source_server") == F.col("_source_server")) & (F.col("database_name") == F.col("_database_name"))
                     & (F.col("sample_ts") >= F.col("_first")) & (F.col("_to").isNull() | (F.col("sample_ts") <= F.col("_to"))), "left_semi")


def affected_samples(near: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counter rows from which to compute what the changed ones alter, and
    the ranges to keep of the result."""
    ranges = affected_ranges(near, changed)
    rows = near.withColumn("database_name", F.rtrim("instance_name"))
    return _within(rows, ranges, "from").drop("database_name"), ranges


def run_log_monitor(counter_stream: DataFrame, states: DataFrame, output_path: str,
                    checkpoint_path: str, interval_sec: float = 30, threshold: float = 85.0,
                    available_now: bool = True):
    """Start the monitor; ``states`` are the database snapshots that give the
    reuse-wait reason.  Samples without a time are left out."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = SampleStore(spark, f"{output_path}/samples")
        days = store.add(batch, batch_id)
        changed = store.read([(day, Part(batch_id, batch_id, 0)) for day in days])
        earlier = [name for name in list_dirs(spark, f"{output_path}/days") if int(name.removeprefix("batch=")) < batch_id]
        calendar = spark.read.schema(DAY_SCHEMA).parquet(*[f"{output_path}/days/{name}" for name in earlier]) if earlier \
            else spark.createDataFrame([], DAY_SCHEMA)
        own_days = counter_days(changed)
        new_days = own_days.subtract(calendar)
        if not new_days.isEmpty():
            new_days.write.mode("overwrite").parquet(f"{output_path}/days/batch={batch_id}")
        around = days_around(calendar.union(own_days), own_days)
        near = store.read([(day, part) for day in around for part in store.parts(day, batch_id, day in days)])
        needed, ranges = affected_samples(near, changed)
        (_within(capacity_monitor(needed, states, interval_sec, threshold), ranges, "since").select(*MONITOR_COLUMNS)
         .write.mode("overwrite").parquet(f"{output_path}/rows/batch={batch_id}"))
        store.merge(days, batch_id)

    writer = (counter_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_monitor(spark: SparkSession, output_path: str) -> DataFrame:
    """Current monitor rows: each sample's row from the latest batch."""
    rows = spark.read.parquet(f"{output_path}/rows")
    key = [*DB, "sample_ts"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in MONITOR_COLUMNS if c not in key]), "batch").alias("_r"))
    return latest.select(*key, "_r.*")
