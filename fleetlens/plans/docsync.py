"""Document sync jobs: plan an incremental export of every wiki space."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import docsync as ops
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import read_table

WIKI_URL = "https://wiki.example"


def _listings(spark, root):
    return read_table(spark, root, "page_listings")


def _manifest(spark, root):
    return read_table(spark, root, "export_manifest")


def _plan(spark, root, mode="Incremental", export_root="export", stored=None):
    listings = _listings(spark, root)
    manifest = _manifest(spark, root)
    current = ops.read_manifest(manifest)
    if stored is None:
        stored = manifest.select(F.col("output_path").alias("path"))
    planned = ops.plan_pages(listings, export_root)
    return ops.diff_pages(planned, current, stored, mode), current, listings


def document_export_plan(spark: SparkSession, root: str, mode: str = "Incremental",
                         export_root: str = "export", stored: DataFrame | None = None) -> DataFrame:
    """For every listed page: keep or export, its folder and path, and the
    path it had before."""
    plan, _, _ = _plan(spark, root, mode, export_root, stored)
    return plan.select("space_key", "id", "title", "version", "folder", "output_path",
                       "prior_path", "action")


def merge_page_listings(spark: SparkSession, root: str) -> DataFrame:
    return ops.merge_page_listings(_listings(spark, root))


def discovery_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.discovery_totals(ops.merge_page_listings(_listings(spark, root)))


def normalize_pages(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_pages(ops.merge_page_listings(_listings(spark, root)))


def page_folders(spark: SparkSession, root: str, export_root: str = "export") -> DataFrame:
    listings = _listings(spark, root)
    pages = ops.normalize_pages(ops.merge_page_listings(listings))
    return ops.page_folders(pages, ops.home_ids(listings), export_root).select(
        "space_key", "id", "folder")


def destination_paths(spark: SparkSession, root: str, export_root: str = "export") -> DataFrame:
    return ops.plan_pages(_listings(spark, root), export_root).select(
        "space_key", "id", "output_path")


def diff_pages(spark: SparkSession, root: str, mode: str = "Incremental") -> DataFrame:
    plan, _, _ = _plan(spark, root, mode)
    return plan.select("space_key", "id", "version", "output_path", "action")


def stale_outputs(spark: SparkSession, root: str) -> DataFrame:
    plan, current, listings = _plan(spark, root)
    return ops.stale_outputs(current, ops.merge_page_listings(listings), plan)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return ops.read_manifest(_manifest(spark, root)).select(
        "space_key", "id", "position", "title", "version", "output_path", "folder", "format",
        "attachments_path")


def render_fallback(spark: SparkSession, root: str, base_url: str = WIKI_URL) -> DataFrame:
    """The fallback document of every listed page."""
    pages = ops.normalize_pages(ops.merge_page_listings(_listings(spark, root)))
    return ops.render_fallback(pages, page_bodies(spark, root), base_url)


def page_bodies(spark: SparkSession, root: str) -> DataFrame:
    """One fetched body per page."""
    return (read_table(spark, root, "page_contents").groupBy("space_key", "id").agg(F.max("body").alias("body_html"))
            .withColumn("error", F.when(F.col("body_html").isNull(), F.lit("no body fetched"))))


def run_state(spark: SparkSession, root: str, run_at: dt.datetime | None = None,
              base_url: str = WIKI_URL) -> tuple[DataFrame, DataFrame]:
    """The next manifest and the summary of one run.

    Both need the plan several times, so it is stored once below the checkpoint
    folder, without the pages' ancestors, which only the folders are made from.
    Outputs of failed pages are not retired.
    """
    checkpoint_root(spark)
    plan, current, listings = _plan(spark, root)
    plan = plan.select("space_key", "id", "title", "version", "folder", "output_path", "prior_path", "action").checkpoint()
    contents = read_table(spark, root, "page_contents")
    merged = ops.merge_page_listings(listings)
    outcomes = ops.export_outcomes(plan, contents, base_url)
    kept = ops.kept_documents(plan, contents, base_url)
    stored = plan.join(outcomes.filter(F.col("failure").isNotNull()), ["space_key", "id"], "left_anti")
    stale = ops.stale_outputs(current, merged, stored)
    return (ops.next_manifest(plan, current, merged, outcomes),
            ops.export_summary(plan, outcomes, kept, stale, run_at or dt.datetime.now(dt.timezone.utc)))


def next_manifest(spark: SparkSession, root: str, base_url: str = WIKI_URL) -> DataFrame:
    """The state that the next incremental run starts from."""
    return run_state(spark, root, base_url=base_url)[0]


def export_summary(spark: SparkSession, root: str, run_at: dt.datetime | None = None,
                   base_url: str = WIKI_URL) -> DataFrame:
    """Counts per space and the failed pages of a run."""
    return run_state(spark, root, run_at, base_url)[1]


def page_link_map(spark: SparkSession, root: str) -> DataFrame:
    """Where each link between pages leads after the export, dead links included."""
    return ops.page_link_map(destination_paths(spark, root), read_table(spark, root, "page_contents"))
