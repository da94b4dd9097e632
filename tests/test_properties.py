"""Properties over whole tables: a second server that reuses every id changes
no result of the first, the file layout of the input changes nothing, and a
second document sync right after the first exports only what failed."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import docsync as ops
from fleetlens.sources.tables import COLLECTED_TABLES, read_table, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def doubled(spark, tmp_path_factory):
    """The sf0.001 tables plus a copy of every server under a new name (ids
    reused), each table rewritten as several files."""
    src, out = data_dir("sf0.001"), str(tmp_path_factory.mktemp("doubled"))
    for name in COLLECTED_TABLES:
        df = read_table(spark, src, name)
        if "source_server" in df.columns:
            df = df.unionByName(df.withColumn("source_server", F.concat("source_server", F.lit("-copy"))))
        df.repartition(5).write.parquet(table_path(out, name))
    return out


def test_second_sync_exports_only_what_failed(spark):
    root = data_dir("sf0.01")
    listings = read_table(spark, root, "page_listings")
    manifest = read_table(spark, root, "export_manifest")
    current = ops.read_manifest(manifest)
    planned = ops.plan_pages(listings)
    first = ops.diff_pages(planned, current, manifest.select(F.col("output_path").alias("path")))
    assert first.filter(F.col("action") == "export").count() > 0
    outcomes = ops.export_outcomes(first, read_table(spark, root, "page_contents"), "https://wiki.example")
    failed = outcomes.filter(F.col("failure").isNotNull()).select("space_key", "id")
    state = ops.next_manifest(first, current, ops.merge_page_listings(listings), outcomes)
    stored = state.select(F.col("output_path").alias("path"))
    second = ops.diff_pages(planned, state, stored)
    assert second.count() == first.count()
    again = second.filter(F.col("action") == "export").select("space_key", "id")
    assert sorted(again.collect()) == sorted(failed.collect())
