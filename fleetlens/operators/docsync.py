"""Incremental document sync: which wiki pages changed, where they go, and
which old outputs to retire.

Work runs per space over landed listings (one row per page sighting in a
listing) and the prior export manifest.  The per-page decisions are joins,
windows and Column expressions; no page is handled on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.frames import with_columns_once
from fleetlens.functions.text import clean_file_name, has_text, shorten_clean_name
from fleetlens.operators.keyed_copy import ranked_within

HOME_RANK = 4
TITLE_LIMITS = [60, 40, 20, 8]
FOLDER_TITLE_LIMIT = 60
MAX_PATH = 235
MIN_PAYLOAD_BYTES = 100


def merge_page_listings(listings: DataFrame) -> DataFrame:
    """One row per (space, id): the sighting with the smallest
    (source_rank, position) wins; blank ids are dropped."""
    return (listings.filter(has_text(F.col("id")))
            .groupBy("space_key", "id")
            .agg(F.min_by(F.struct("title", "version", "ancestors", "source_rank"),
                          F.struct("source_rank", "position")).alias("_w"))
            .select("space_key", "id", "_w.title", "_w.version", "_w.ancestors",
                    F.col("_w.source_rank").alias("winning_source")))


def discovery_totals(merged: DataFrame) -> DataFrame:
    """New ids contributed by each listing, and the unique total, per space."""
    ws = F.col("winning_source")
    return merged.groupBy("space_key").agg(
        F.count_if(ws == 1).alias("content_new"), F.count_if(ws == 2).alias("search_new"),
        F.count_if(ws == 3).alias("descendants_new"), F.count_if(ws == 4).alias("home_new"),
        F.count(F.lit(1)).alias("unique_total"))


def normalize_pages(merged: DataFrame) -> DataFrame:
    """Blank titles become 'Untitled-<n>' (numbered per space in (title, id)
    order, among blank-titled pages only); the version text becomes an int,
    0 when missing or not a number."""
    blank = ~has_text(F.col("title"))
    number = F.col("version.number")
    version = F.coalesce(
        F.when(number.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(number).try_cast("int")),
        F.lit(0))
    base = merged.select("space_key", "id", "title", version.alias("version"), "ancestors",
                         blank.alias("_blank"))
    blanks = base.filter("_blank")
    untitled = (ranked_within(blanks, ["space_key"], ["title", "id"])
                .withColumn("title", F.concat(F.lit("Untitled-"), F.col("rank").cast("string"))))
    return base.filter(~F.col("_blank")).unionByName(untitled.drop("rank")).drop("_blank")


def home_ids(listings: DataFrame) -> DataFrame:
    """(space_key, home_ids): ids listed as the space's home page."""
    return (listings.filter(F.col("source_rank") == HOME_RANK)
            .groupBy("space_key").agg(F.collect_set("id").alias("home_ids")))


def page_folders(pages: DataFrame, homes: DataFrame, root: str = "export") -> DataFrame:
    """Adds ``folder``: root/space, then each ancestor's compacted title in
    list order, skipping blank ids and the home page."""
    p = pages.join(homes, "space_key", "left")
    hid = F.coalesce(F.col("home_ids"), F.array().cast("array<string>"))
    kept = F.filter("ancestors", lambda a: has_text(a["id"]) & ~F.array_contains(hid, a["id"]))
    # Clean each title once, then shorten the cleaned lambda variable.
    cleaned = F.transform(kept, lambda a: clean_file_name(a["title"]))
    names = F.transform(cleaned, lambda s: shorten_clean_name(s, FOLDER_TITLE_LIMIT))
    base = F.concat(F.lit(root.rstrip("/") + "/"), F.col("space_key"))
    folder = F.concat(base, F.concat_ws("", F.transform(names, lambda n: F.concat(F.lit("/"), n))))
    return with_columns_once(p, {"folder": folder}).drop("home_ids")


def destination_paths(pages: DataFrame, max_path: int = MAX_PATH) -> DataFrame:
    """Adds ``output_path``: folder/<title>-<id>.doc with the first title
    limit of 60, 40, 20, 8 that fits ``max_path`` characters, else
    folder/<id>.doc (not checked)."""
    clean = with_columns_once(pages, {"_clean": clean_file_name(F.col("title"))})
    clean = with_columns_once(clean, {"_md5": F.md5(F.col("_clean"))})
    cand_cols = {f"_c{lim}": F.concat(F.col("folder"), F.lit("/"),
                                      shorten_clean_name(F.col("_clean"), lim, F.col("_md5")),
                                      F.lit("-"), F.col("id"), F.lit(".doc"))
                 for lim in TITLE_LIMITS}
    cands = with_columns_once(clean, cand_cols)
    fits = [F.when(F.length(F.col(c)) <= max_path, F.col(c)) for c in cand_cols]
    fallback = F.concat(F.col("folder"), F.lit("/"), F.col("id"), F.lit(".doc"))
    return (cands.withColumn("output_path", F.coalesce(*fits, fallback))
            .drop("_clean", "_md5", *cand_cols))


def read_manifest(manifest: DataFrame) -> DataFrame:
    """Current prior state: per (space, id) the row with the greatest
    position; blank ids dropped."""
    cols = [c for c in manifest.columns if c not in ("space_key", "id")]
    return (manifest.filter(has_text(F.col("id")))
            .groupBy("space_key", "id")
            .agg(F.max_by(F.struct(*cols), F.col("position")).alias("_m"))
            .select("space_key", "id", *[F.col(f"_m.{c}").alias(c) for c in cols]))


def plan_pages(listings: DataFrame, root: str = "export") -> DataFrame:
    """Normalized pages with folder and output path."""
    pages = normalize_pages(merge_page_listings(listings))
    return destination_paths(page_folders(pages, home_ids(listings), root))


def diff_pages(planned: DataFrame, current: DataFrame, stored: DataFrame,
               mode: str = "Incremental") -> DataFrame:
    """Adds ``prior_path`` and ``action``: 'keep' only in Incremental mode
    when the current manifest has the same version and path and the path
    is stored; otherwise 'export'."""
    if mode not in ("Incremental", "Full"):
        raise ValueError("mode must be 'Incremental' or 'Full'")
    m = current.select("space_key", "id", F.col("version").alias("_pv"),
                       F.col("output_path").alias("prior_path"))
    s = stored.select(F.col("path").alias("output_path")).distinct().withColumn("_stored", F.lit(True))
    j = (planned.join(m, ["space_key", "id"], "left")
         .join(s, "output_path", "left"))
    keep = ((F.col("_pv") == F.col("version")) & (F.col("prior_path") == F.col("output_path"))
            & F.coalesce(F.col("_stored"), F.lit(False)))
    if mode == "Full":
        keep = F.lit(False)
    return (j.withColumn("action", F.when(keep, F.lit("keep")).otherwise(F.lit("export")))
            .drop("_pv", "_stored"))


def stale_outputs(current: DataFrame, merged: DataFrame, plan: DataFrame) -> DataFrame:
    """Paths to retire, one row per (space, path): outputs of ids no longer
    listed ('vanished') and old paths of pages exported under a new path
    ('replaced').  A space without listed pages retires nothing."""
    listed_spaces = merged.select("space_key").distinct()
    gone = (current.join(merged.select("space_key", "id"), ["space_key", "id"], "left_anti")
            .join(listed_spaces, "space_key", "left_semi")
            .withColumn("reason", F.lit("vanished")))
    moved = (plan.filter(F.col("action") == "export")
             .select("space_key", "id", F.col("output_path").alias("_new"))
             .join(current, ["space_key", "id"])
             .filter(~F.col("output_path").eqNullSafe(F.col("_new")))
             .withColumn("reason", F.lit("replaced")))
    rows = gone.select("space_key", "id", "reason", "output_path", "attachments_path").unionByName(
        moved.select("space_key", "id", "reason", "output_path", "attachments_path"))
    paths = (rows.select("space_key", F.col("output_path").alias("path"), "id", "reason")
             .unionByName(rows.filter(F.col("attachments_path").isNotNull())
                          .select("space_key", F.col("attachments_path").alias("path"), "id", "reason")))
    return (paths.groupBy("space_key", "path").agg(F.min(F.struct("id", "reason")).alias("_r"))
            .select("space_key", "path", "_r.id", "_r.reason"))


def next_manifest(plan: DataFrame, current: DataFrame, merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The new state: kept pages with their prior format and attachment
    folder, exported pages with those of their new export.  A page whose export
    failed keeps its prior entry, if any, so the next run tries it again;
    spaces without listed pages keep their prior state untouched."""
    columns = ["title", "version", "output_path", "folder", "format", "attachments_path"]
    prior = current.select("space_key", "id", F.struct(*columns).alias("_prior"))
    done = outcomes.select("space_key", "id", "format", "attachments_path", "failure")
    kept = F.col("action") == "keep"
    entry = F.struct("title", "version", "output_path", "folder",
                     F.when(kept, F.col("_prior.format")).otherwise(F.col("format")).alias("format"),
                     F.when(kept, F.col("_prior.attachments_path")).otherwise(F.col("attachments_path"))
                     .alias("attachments_path"))
    listed = (plan.join(prior, ["space_key", "id"], "left").join(done, ["space_key", "id"], "left")
              .withColumn("_entry", F.when(F.col("failure").isNull(), entry).otherwise(F.col("_prior")))
              .filter(F.col("_entry").isNotNull())
              .select("space_key", "id", *[F.col(f"_entry.{c}").alias(c) for c in columns]))
    untouched = (current.join(merged.select("space_key").distinct(), "space_key", "left_anti")
                 .select("space_key", "id", *columns))
    return listed.unionByName(untouched)


def export_summary(plan: DataFrame, outcomes: DataFrame, kept: DataFrame, stale: DataFrame, run_at,
                   mode: str = "Incremental") -> DataFrame:
    """What a run did, stamped with its time and mode.

    One row per space (``entry`` is 'space') counts its pages, exports by
    format, attachments, bytes (those of unchanged documents included),
    failures and retired outputs.  Every failed page follows as a row of its
    own ('failure') with its id, title and reason, so a space with many
    failures needs no long list in one row.
    """
    per = plan.groupBy("space_key").agg(
        F.count(F.lit(1)).alias("total_pages"),
        F.count_if(F.col("action") == "keep").alias("unchanged_count"))
    saved = F.coalesce("size_bytes", F.lit(0)) + F.col("attachment_bytes")
    done = outcomes.groupBy("space_key").agg(
        F.count_if(F.col("format") == "doc").alias("doc_count"),
        F.count_if(F.col("format") == "html").alias("html_count"),
        F.count("format").alias("exported_count"),
        F.count("failure").alias("failed_count"),
        F.sum("attachment_count").alias("attachment_count"),
        F.sum("attachment_bytes").alias("attachment_bytes"),
        F.sum(saved).alias("saved_bytes"))
    unchanged = kept.groupBy("space_key").agg(F.sum("size_bytes").alias("kept_bytes"))
    retired = stale.groupBy("space_key").agg(F.count(F.lit(1)).alias("retired_paths"))
    counts = ["total_pages", "exported_count", "doc_count", "html_count", "unchanged_count", "failed_count",
              "attachment_count", "attachment_bytes", "total_bytes", "retired_paths"]
    total = F.coalesce("saved_bytes", F.lit(0)) + F.coalesce("kept_bytes", F.lit(0))
    spaces = (per.join(done, "space_key", "left").join(unchanged, "space_key", "left").join(retired, "space_key", "left")
              .withColumn("total_bytes", total)
              .select(F.lit("space").alias("entry"), "space_key",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
    failures = (outcomes.filter(F.col("failure").isNotNull())
                .select(F.lit("failure").alias("entry"), "space_key", "id", "title", "failure"))
    return (spaces.unionByName(failures, allowMissingColumns=True)
            .select(F.lit(run_at).cast("timestamp").alias("run_at_utc"), F.lit(mode).alias("export_mode"), "*"))


ANCESTORS_TYPE = "array<struct<id:string,title:string>>"


def resolve_ancestors(pages: DataFrame, fetched: DataFrame) -> DataFrame:
    """Replace each page's inline ancestor list by the separately fetched
    one when that fetch succeeded; the fetched JSON may be a bare array or a
    ``{"results": [...]}`` envelope."""
    text = F.trim(F.col("ancestors_json"))
    bare = F.from_json(F.col("ancestors_json"), ANCESTORS_TYPE)
    env = F.from_json(F.col("ancestors_json"), f"struct<results:{ANCESTORS_TYPE}>")["results"]
    parsed = F.when(text.startswith("["), bare).otherwise(env)
    f = fetched.select("space_key", "id", parsed.alias("_fetched"), F.col("ok").alias("_ok"))
    return (pages.join(f, ["space_key", "id"], "left")
            .withColumn("ancestors", F.when(F.coalesce(F.col("_ok"), F.lit(False)) & F.col("_fetched").isNotNull(),
                                            F.col("_fetched")).otherwise(F.col("ancestors")))
            .drop("_fetched", "_ok"))


def fallback_document(base_url: str, body: str = "body_html"):
    """HTML document of a page with columns ``id`` and ``title``: escaped
    title, source link, and the body as is or a placeholder for a blank one."""
    from fleetlens.functions.text import html_encode
    url = F.concat(F.lit(base_url.rstrip("/") + "/pages/viewpage.action?pageId="), F.col("id"))
    title = html_encode(F.col("title"))
    content = F.when(has_text(F.col(body)), F.col(body)).otherwise(F.lit("<p>(This page has no content.)</p>"))
    return F.concat(F.lit('<html><head><meta charset="utf-8"><title>'), title,
                    F.lit("</title></head><body><h1>"), title, F.lit('</h1><p>Source: <a href="'),
                    url, F.lit('">'), url, F.lit("</a></p>"), content, F.lit("</body></html>"))


def render_fallback(pages: DataFrame, bodies: DataFrame, base_url: str) -> DataFrame:
    """A simple HTML document per page: escaped title, a source link and the
    stored body as is; a blank body gets a placeholder paragraph."""
    return (pages.join(bodies.select("space_key", "id", "body_html", F.col("error").alias("body_error")),
                       ["space_key", "id"], "left")
            .select("space_key", "id", fallback_document(base_url).alias("document"), "body_error"))


def _fetched_documents(pages: DataFrame, contents: DataFrame, base_url: str) -> DataFrame:
    """Pages with what was fetched for them and the ``format`` and ``size_bytes``
    of the document that it makes."""
    usable = F.coalesce(F.col("primary_bytes") >= MIN_PAYLOAD_BYTES, F.lit(False))
    # Bodies travel only where the primary export is no use.
    fetched = (contents.groupBy("space_key", "id")
               .agg(F.max(F.struct("primary_bytes", F.when(~usable, F.col("body")).alias("body"), "attachments")).alias("_c"))
               .select("space_key", "id", "_c.*"))
    size = F.when(usable, F.col("primary_bytes")).when(
        F.col("body").isNotNull(), F.octet_length(fallback_document(base_url, "body")))
    return (pages.select("space_key", "id", "title", "output_path").join(fetched, ["space_key", "id"], "left")
            .withColumn("format", F.when(usable, F.lit("doc")).when(F.col("body").isNotNull(), F.lit("html")))
            .withColumn("size_bytes", size.cast("bigint")))


def export_outcomes(plan: DataFrame, contents: DataFrame, base_url: str) -> DataFrame:
    """What became of every page to export, from what was fetched for it.

    ``contents`` holds ``primary_bytes`` (size of the primary export, null if
    it failed), ``body`` (null if it could not be fetched) and ``attachments``
    (title, bytes, saved).  Returns ``format`` ('doc' for a primary export of at
    least 100 bytes, else 'html' for the rendered body), ``size_bytes``,
    ``failure`` (the reason when there is neither) and the attachments saved.
    Of repeated rows for a page, the one with the largest export counts.
    """
    pages = _fetched_documents(plan.filter(F.col("action") == "export"), contents, base_url)
    saved = (pages.filter(F.col("format").isNotNull())
             .select("space_key", "id", F.posexplode("attachments").alias("position", "a"))
             .filter("a.saved").select("space_key", "id", "position", "a.title", "a.bytes"))
    return (pages.select("space_key", "id", "title", "output_path", "format", "size_bytes",
                         F.when(F.col("format").isNull(), F.lit("neither export nor body fetched")).alias("failure"))
            .join(_attachment_totals(pages, saved), ["space_key", "id"]))


def kept_documents(plan: DataFrame, contents: DataFrame, base_url: str) -> DataFrame:
    """``size_bytes`` of every document that stays as an earlier run stored it
    (null where its content is unknown)."""
    kept = _fetched_documents(plan.filter(F.col("action") == "keep"), contents, base_url)
    return kept.select("space_key", "id", "size_bytes")


def choose_payloads(pages: DataFrame, primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary export when it has at least 100 bytes ('doc'), else the
    fallback document ('html'), else a failure with its reason."""
    p = primary.select("space_key", "id", F.col("content").alias("_primary"), F.col("error").alias("_perr"))
    f = fallback.select("space_key", "id", F.col("document").alias("_fallback"),
                        F.col("body_error").alias("_ferr"))
    j = pages.join(p, ["space_key", "id"], "left").join(f, ["space_key", "id"], "left")
    big = F.coalesce(F.octet_length("_primary") >= MIN_PAYLOAD_BYTES, F.lit(False))
    has_fb = F.col("_fallback").isNotNull()
    return j.select(
        "space_key", "id", "output_path",
        F.when(big, F.lit("doc")).when(has_fb, F.lit("html")).alias("format"),
        F.when(big, F.col("_primary")).when(has_fb, F.encode("_fallback", "UTF-8")).alias("content"),
        F.when(~big & ~has_fb, F.coalesce("_ferr", "_perr", F.lit("no payload"))).alias("failure"))


ATTACHMENT_NAME_LIMIT = 80


def attachment_rollup(exported: DataFrame, attachments: DataFrame) -> DataFrame:
    """Per exported page: its attachment folder, and count and bytes of the
    attachments saved.  Items without a link or content are skipped; the first
    saved item with a given compacted name wins; no saved item gives a null folder."""
    saved = (attachments.filter(has_text(F.col("download_link")) & F.col("content").isNotNull())
             .select("space_key", F.col("page_id").alias("id"), "position", "title",
                     F.octet_length("content").alias("bytes")))
    return _attachment_totals(exported, saved)


def _attachment_totals(exported: DataFrame, saved: DataFrame) -> DataFrame:
    from fleetlens.functions.text import compact_name
    per_page = (saved.withColumn("_name", compact_name(F.col("title"), ATTACHMENT_NAME_LIMIT))
                .groupBy("space_key", "id", "_name").agg(F.min_by("bytes", "position").alias("_bytes"))
                .groupBy("space_key", "id")
                .agg(F.count(F.lit(1)).alias("attachment_count"), F.sum("_bytes").cast("bigint").alias("attachment_bytes")))
    base = F.regexp_replace(F.col("output_path"), r"\.doc$", "")
    return (exported.select("space_key", "id", "output_path").join(per_page, ["space_key", "id"], "left")
            .select("space_key", "id",
                    F.when(F.col("attachment_count") > 0, F.concat(base, F.lit("-attachments"))).alias("attachments_path"),
                    F.coalesce("attachment_count", F.lit(0)).alias("attachment_count"),
                    F.coalesce("attachment_bytes", F.lit(0)).alias("attachment_bytes")))


LISTING_RESPONSE_SCHEMA = (
    "space_key string, source_rank int, start long, "
    "results array<struct<id:string,title:string,version:struct<number:string>,"
    f"ancestors:{ANCESTORS_TYPE}>>")


def scan_page_listings(responses: DataFrame) -> DataFrame:
    """Flatten paged listing responses into one row per page sighting;
    ``position`` is the response's start offset plus the index within it."""
    return (responses.select("space_key", "source_rank", "start", F.posexplode("results").alias("_i", "r"))
            .select("space_key", "source_rank", (F.col("start") + F.col("_i")).alias("position"),
                    "r.id", "r.title", "r.version", "r.ancestors"))


_HREF_VALUES = r"""(?i:href=)("[^"]*"|'[^']*')"""
_LINKED_PAGE = r"viewpage\.action\?pageId=([0-9]+)"


def page_link_map(pages: DataFrame, contents: DataFrame) -> DataFrame:
    """Where each link between pages leads after the export.

    ``pages`` has (space_key, id, output_path).  A link leads to the page of
    that id in its own space, else in the first space that has it; links to
    pages that no space lists have no target.
    """
    values = F.regexp_extract_all("body", F.lit(_HREF_VALUES), F.lit(1))
    ids = F.filter(F.transform(values, lambda v: F.regexp_extract(v, _LINKED_PAGE, 1)), lambda i: i != "")
    # Links are taken out before the shuffle, so bodies are never moved.
    links = (contents.select("space_key", "id", ids.alias("_ids")).filter(F.size("_ids") > 0)
             .dropDuplicates(["space_key", "id"])
             .join(pages.select("space_key", "id"), ["space_key", "id"], "left_semi")
             .select("space_key", "id", F.explode("_ids").alias("target_id"))
             .groupBy("space_key", "id", "target_id").agg(F.count(F.lit(1)).alias("links")))
    near = pages.select("space_key", F.col("id").alias("target_id"), F.col("output_path").alias("_near"),
                        F.lit(True).alias("_here"))
    far = (pages.groupBy(F.col("id").alias("target_id"))
           .agg(F.min(F.struct(F.col("space_key").alias("space"), F.col("output_path").alias("path"))).alias("_far")))
    return (links.join(near, ["space_key", "target_id"], "left").join(far, "target_id", "left")
            .select("space_key", "id", "target_id", "links",
                    F.when(F.col("_here"), F.col("space_key")).otherwise(F.col("_far.space")).alias("target_space"),
                    F.when(F.col("_here"), F.col("_near")).otherwise(F.col("_far.path")).alias("target_path")))
