"""Hand-worked cases and recovery of the resumable keyed copy."""

import pytest

from fleetlens.operators import keyed_copy as ops
from fleetlens.plans import keyed_copy as job
from fleetlens.sources.storage import make_dirs

KEYS = ["ticket", "io_type", "seq"]
SCHEMA = "ticket string, io_type string, seq int, value string"


def _five(spark):
    return spark.createDataFrame([("A", "I", 1, "v"), ("A", "I", 2, None), ("A", "O", 1, "x"),
                                  ("B", "I", 1, "y"), ("B", "I", 2, "z")], SCHEMA)


def test_batches_and_high_water_keys(spark):
    df = _five(spark)
    got = [(r.ticket, r.io_type, r.seq, r.batch_no)
           for r in ops.assign_batches(df, KEYS, 2, num_partitions=3).orderBy(*KEYS).collect()]
    assert [g[3] for g in got] == [1, 1, 2, 2, 3]
    page1 = ops.keyset_page(df, KEYS, None, 2)
    assert tuple(ops.high_water_key(page1, KEYS).first()) == ("A", "I", 2)
    page2 = ops.keyset_page(df, KEYS, ("A", "I", 2), 2)
    assert tuple(ops.high_water_key(page2, KEYS).first()) == ("B", "I", 1)
    assert tuple(ops.nth_key(df, KEYS, ("B", "I", 1), 1).first()) == ("B", "I", 2)
    assert ops.nth_key(df, KEYS, ("B", "I", 2), 1).count() == 0
    assert ops.keyset_after(df, KEYS, ("A", "I", 2)).count() == 3


def test_case_matters_in_key_order(spark):
    df = spark.createDataFrame([("a", "I", 1, None), ("B", "I", 1, None), ("A", "I", 1, None)], SCHEMA)
    order = [r.ticket for r in ops.keyset_page(df, KEYS, None, 3).collect()]
    assert order == ["A", "B", "a"]
    check = ops.copy_key_check(df).first()
    assert (check.case_variant_keys, check.ok) == (2, True)


def test_rejections_before_any_write(spark, scratch_dir):
    target, ledger = f"{scratch_dir}/t", f"{scratch_dir}/l"
    dup = _five(spark).unionByName(_five(spark).limit(1))
    make_dirs(spark, target)
    with pytest.raises(job.CopyRefused):
        job.resumable_copy(dup, target, ledger, KEYS)
    with pytest.raises(job.CopyRefused):
        job.resumable_copy(_five(spark), f"{scratch_dir}/missing", ledger, KEYS)
    _five(spark).write.parquet(f"{target}/wave=1")
    with pytest.raises(job.CopyRefused):
        job.resumable_copy(_five(spark), target, ledger, KEYS)


def test_stop_and_resume_gives_exact_copy(spark, scratch_dir):
    src = spark.range(0, 2000).selectExpr(
        "lpad(cast(id % 37 as string), 36, '0') as ticket",
        "case when id % 3 = 0 then 'I' when id % 3 = 1 then 'O' else 'R' end as io_type",
        "cast(id as int) as seq", "case when id % 11 = 0 then null else repeat('x', cast(id % 50 as int)) end as value")
    preset = job.CopyPreset(batch_size=150, preflight=True, pause_pct=50.0, check_every=1, final_check=True)
    target, ledger = f"{scratch_dir}/t", f"{scratch_dir}/l"
    make_dirs(spark, target)
    usage = iter([60.0, 10.0] + [0.0] * 100)
    total = job.resumable_copy(src, target, ledger, KEYS, preset, log_usage=lambda: next(usage),
                               poll_sec=0, rows_per_wave=450, stop_after_waves=6)
    assert total == 900
    # A wave written but never ledgered (an interruption between the data and
    # the checkpoint) must be ignored and rewritten.
    src.limit(10).write.mode("overwrite").parquet(f"{target}/wave=999")
    total = job.resumable_copy(src, target, ledger, KEYS, preset, rows_per_wave=450)
    assert total == 2000
    out = job.read_target(spark, target, ledger, ["ticket", "io_type", "seq", "value"])
    assert out.count() == 2000
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    batches = spark.read.parquet(ledger).orderBy("batch_no").collect()
    assert [b.batch_no for b in batches] == list(range(1, 15))
    assert batches[-1].total_rows == 2000
    progress = ops.copy_progress(spark.read.parquet(ledger), 2000).orderBy("batch_no").collect()
    assert str(progress[-1].percent_done) == "100.00"


def test_key_check_counts_nulls_repeats_and_case_variants(spark):
    rows = [("a", "I", 1, None), ("A", "I", 1, None), ("A", "I", 1, "again"), (None, "I", 1, None),
            (None, "I", 1, None), ("b", None, 2, None), ("c", "o", 3, None), ("C", "O", 3, None),
            ("d", "I", 4, None)]
    check = ops.copy_key_check(spark.createDataFrame(rows, SCHEMA)).first()
    # 9 rows; 3 with a null key part; repeats: ("A","I",1) once and (None,"I",1) once;
    # case variants: the a/A group (3 rows) and the c/C group (2 rows).
    assert tuple(check) == (9, 3, 2, 5, False)


def test_copy_stopped_before_its_first_ledger_row_can_restart(spark, scratch_dir):
    rows = [(f"{i:04d}", "I", i, "v") for i in range(50)]
    source = spark.createDataFrame(rows, "ticket string, io_type string, seq int, value string")
    target, ledger = f"{scratch_dir}/target", f"{scratch_dir}/ledger"
    make_dirs(spark, target)
    job.resumable_copy(source, target, ledger)
    lost = f"{scratch_dir}/ledger-lost"
    make_dirs(spark, f"{lost}/_begun")  # what a stop between the data and the ledger leaves
    job.resumable_copy(source, target, lost)
    assert sorted(job.read_target(spark, target, lost).collect()) == sorted(source.collect())


def test_copy_refuses_a_target_with_foreign_files(spark, scratch_dir):
    source = spark.createDataFrame([("a", "I", 1, "v")], "ticket string, io_type string, seq int, value string")
    source.write.parquet(f"{scratch_dir}/target")
    with pytest.raises(job.CopyRefused):
        job.resumable_copy(source, f"{scratch_dir}/target", f"{scratch_dir}/ledger")


def test_source_is_read_equally_often_for_one_wave_and_for_many(spark, scratch_dir):
    rows = spark.createDataFrame([(f"{i:04d}", "I", i, "v") for i in range(400)], SCHEMA).coalesce(1)
    reads = []
    for waves, rows_per_wave in enumerate((400, 40)):
        seen = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        target, ledger = f"{scratch_dir}/target{waves}", f"{scratch_dir}/ledger{waves}"
        make_dirs(spark, target)
        preset = job.CopyPreset(batch_size=20, preflight=True, pause_pct=None, check_every=1, final_check=True)
        assert job.resumable_copy(rows.mapInPandas(count, SCHEMA), target, ledger, KEYS, preset, rows_per_wave=rows_per_wave) == 400
        reads.append(seen.value)
        batches = spark.read.parquet(ledger).orderBy("batch_no").collect()
        assert [b.total_rows for b in batches] == list(range(20, 401, 20))
        assert all(b.started_at <= b.updated_at for b in batches)
    assert reads[0] == reads[1]
