"""Hand-worked cases of the document sync."""

from pyspark.sql import functions as F

from fleetlens.functions.text import compact_name
from fleetlens.operators import docsync as ops
from fleetlens.plans import docsync as plans

LISTINGS = ("space_key string, source_rank int, position long, id string, title string, "
            "version struct<number:string>, ancestors array<struct<id:string,title:string>>")
CONTENTS = ("space_key string, id string, body string, primary_bytes long, "
            "attachments array<struct<title:string, bytes:long, saved:boolean>>")
MANIFEST = ("space_key string, position long, id string, title string, version int, output_path string, "
            "folder string, format string, attachments_path string")


def test_compaction(spark):
    df = spark.createDataFrame([("a/b:  c",), ("   ",), ("a" * 61,), ("tab\there",)], "t string")
    got = [r[0] for r in df.select(compact_name(F.col("t"), 60)).collect()]
    assert got == ["a_b_ c", "untitled", "a" * 51 + "-cced11f7", "tab_here"]


def test_path_limits(spark):
    title = "a" * 61
    rows = [(n, title, "7", "f" * n) for n in (168, 169, 189, 204)]
    df = spark.createDataFrame(rows, "n int, title string, id string, folder string")
    got = {r.n: r.output_path for r in ops.destination_paths(df).collect()}
    head = {n: got[n][n + 1:] for n in got}
    assert len(head[168].split("-7.doc")[0]) == 60
    assert len(head[169].split("-7.doc")[0]) == 40
    assert len(head[189].split("-7.doc")[0]) == 25
    assert head[204] == "7.doc"


def _listing(spark, rows):
    return spark.createDataFrame(rows, LISTINGS)


def test_rename_reexports_subtree_and_retires_old_path(spark):
    anc = [("1", "Parent renamed")]
    listings = _listing(spark, [("S", 1, 0, "1", "Parent renamed", ("3",), []),
                                ("S", 1, 1, "2", "Child", ("5",), anc)])
    manifest = spark.createDataFrame([
        ("S", 0, "1", "Parent", 3, "export/S/Parent-1.doc", "export/S", "doc", None),
        ("S", 1, "2", "Child", 5, "export/S/Parent/Child-2.doc", "export/S/Parent", "doc", "export/S/Parent/Child-2-attachments"),
    ], MANIFEST)
    current = ops.read_manifest(manifest)
    plan = ops.diff_pages(ops.plan_pages(listings), current, manifest.select(F.col("output_path").alias("path")))
    assert {r.id: r.action for r in plan.collect()} == {"1": "export", "2": "export"}
    stale = {(r.path, r.reason) for r in ops.stale_outputs(current, ops.merge_page_listings(listings), plan).collect()}
    assert ("export/S/Parent/Child-2.doc", "replaced") in stale
    assert ("export/S/Parent/Child-2-attachments", "replaced") in stale


def test_unchanged_page_is_kept_and_empty_listing_retires_nothing(spark):
    listings = _listing(spark, [("S", 1, 0, "1", "Page", ("3",), [])])
    manifest = spark.createDataFrame([
        ("S", 0, "1", "Page", 3, "export/S/Page-1.doc", "export/S", "doc", None),
        ("T", 0, "9", "Other", 1, "export/T/Other-9.doc", "export/T", "doc", None),
    ], MANIFEST)
    current = ops.read_manifest(manifest)
    stored = manifest.select(F.col("output_path").alias("path"))
    plan = ops.diff_pages(ops.plan_pages(listings), current, stored)
    assert [r.action for r in plan.collect()] == ["keep"]
    assert ops.stale_outputs(current, ops.merge_page_listings(listings), plan).count() == 0
    outcomes = ops.export_outcomes(plan, spark.createDataFrame([], CONTENTS), "https://wiki.example")
    nxt = ops.next_manifest(plan, current, ops.merge_page_listings(listings), outcomes)
    assert sorted(r.id for r in nxt.collect()) == ["1", "9"]
    full = ops.diff_pages(ops.plan_pages(listings), current, stored, mode="Full")
    assert [r.action for r in full.collect()] == ["export"]


def test_state_and_summary_follow_what_was_fetched(spark):
    listings = _listing(spark, [("007", 1, i, str(i), f"P{i}", ("2",), []) for i in range(1, 6)])
    manifest = spark.createDataFrame([
        ("007", 0, "3", "Old", 1, "export/007/Old-3.doc", "export/007", "doc", None),
        ("007", 1, "5", "P5", 2, "export/007/P5-5.doc", "export/007", "html", "export/007/P5-5-attachments")], MANIFEST)
    # Fetch results made up for the test.
    contents = spark.createDataFrame([
        ("007", "1", "<p>b</p>", 100, [("a.png", 7, False), ("a.png", 5, True), ("a.png", 9, True), ("b.png", 1, True)]),
        ("007", "1", "<p>b</p>", 40, None),
        ("007", "2", "", 99, []),
        ("007", "3", None, None, [("c.png", 3, True)]),
        ("007", "5", None, 1000, [("d.png", 3, True)])], CONTENTS)
    current, merged = ops.read_manifest(manifest), ops.merge_page_listings(listings)
    plan = ops.diff_pages(ops.plan_pages(listings), current, manifest.select(F.col("output_path").alias("path")))
    outcomes = ops.export_outcomes(plan, contents, "https://wiki.example")
    state = {r.id: r for r in ops.next_manifest(plan, current, merged, outcomes).collect()}
    assert {i: (r.title, r.format, r.attachments_path) for i, r in state.items()} == {
        "1": ("P1", "doc", "export/007/P1-1-attachments"), "2": ("P2", "html", None), "3": ("Old", "doc", None),
        "5": ("P5", "html", "export/007/P5-5-attachments")}
    stale = ops.stale_outputs(current, merged, plan.filter("false"))
    kept = ops.kept_documents(plan, contents, "https://wiki.example")
    rows = ops.export_summary(plan, outcomes, kept, stale, None).collect()
    assert sorted((r.id, r.title) for r in rows if r.entry == "failure") == [("3", "P3"), ("4", "P4")]
    (space,) = [r for r in rows if r.entry == "space"]
    assert (space.total_pages, space.exported_count, space.doc_count, space.html_count, space.unchanged_count,
            space.failed_count, space.attachment_count, space.attachment_bytes, space.retired_paths) == (5, 2, 1, 1, 1, 2, 2, 6, 0)
    page = ops.render_fallback(spark.createDataFrame([("007", "2", "P2")], "space_key string, id string, title string"),
                               spark.createDataFrame([("007", "2", "", None)], "space_key string, id string, body_html string, error string"),
                               "https://wiki.example").first().document
    assert space.total_bytes == 100 + 6 + len(page) + 1000


def test_first_sighting_wins_and_untitled_numbering(spark):
    listings = _listing(spark, [("S", 2, 0, "1", "from search", ("1",), []),
                                ("S", 1, 5, "1", "from content", ("2",), []),
                                ("S", 1, 0, " ", "blank id", None, []),
                                ("S", 1, 1, "3", "  ", None, []),
                                ("S", 1, 2, "4", None, ("x",), [])])
    merged = ops.merge_page_listings(listings)
    norm = {r.id: (r.title, r.version) for r in ops.normalize_pages(merged).collect()}
    assert norm == {"1": ("from content", 2), "3": ("Untitled-2", 0), "4": ("Untitled-1", 0)}


def test_payload_choice_threshold(spark):
    pages = spark.createDataFrame([("S", "1", "p1"), ("S", "2", "p2"), ("S", "3", "p3")],
                                  "space_key string, id string, output_path string")
    primary = spark.createDataFrame([("S", "1", b"x" * 99, None), ("S", "2", b"x" * 100, None), ("S", "3", None, "timeout")],
                                    "space_key string, id string, content binary, error string")
    fallback = spark.createDataFrame([("S", "1", "<html/>", None), ("S", "2", "<html/>", None)],
                                     "space_key string, id string, document string, body_error string")
    got = {r.id: (r.format, r.failure) for r in ops.choose_payloads(pages, primary, fallback).collect()}
    assert got == {"1": ("html", None), "2": ("doc", None), "3": (None, "timeout")}


def test_attachments_need_a_success(spark):
    exported = spark.createDataFrame([("S", "1", "export/S/A-1.doc"), ("S", "2", "export/S/B-2.doc")],
                                     "space_key string, id string, output_path string")
    # Attachment rows made up for the test.
    att = spark.createDataFrame([
        ("S", "1", 0, "a.png", "/d/1", b"abc"), ("S", "1", 1, "a.png", "/d/2", b"zzzzz"),
        ("S", "1", 2, "b.png", None, b"q"), ("S", "2", 0, "c.png", "/d/3", None)],
        "space_key string, page_id string, position int, title string, download_link string, content binary")
    got = {r.id: (r.attachments_path, r.attachment_count, r.attachment_bytes)
           for r in ops.attachment_rollup(exported, att).collect()}
    assert got == {"1": ("export/S/A-1-attachments", 1, 3), "2": (None, 0, 0)}


def test_documents_never_leave_the_root(spark, scratch_dir):
    import pytest
    from fleetlens.sources import sinks
    docs = spark.createDataFrame([("S", "export/S/../../etc/x.doc", "doc", b"x")],
                                 "space_key string, path string, format string, content binary")
    with pytest.raises(Exception, match="leaves the export root"):
        sinks.write_documents(docs, f"{scratch_dir}/docs", "r1")
    ok = spark.createDataFrame([("S", "export/S/a.doc", "doc", b"1")], docs.schema)
    sinks.write_documents(ok, f"{scratch_dir}/docs", "r1")
    sinks.write_documents(ok.withColumn("content", F.lit(b"2")), f"{scratch_dir}/docs", "r2")
    cur = sinks.read_documents(spark, f"{scratch_dir}/docs").collect()
    assert [(r.path, bytes(r.content)) for r in cur] == [("export/S/a.doc", b"2")]


def test_listing_responses_round_trip(spark):
    resp = spark.createDataFrame([("S", 1, 100, [("7", "T", ("3",), [])])], ops.LISTING_RESPONSE_SCHEMA)
    r = ops.scan_page_listings(resp).first()
    assert (r.position, r.id, r.version.number) == (100, "7", "3")


def test_fetched_ancestors_shapes(spark):
    pages = spark.createDataFrame([("S", "1", [("9", "old")]), ("S", "2", [("9", "old")]), ("S", "3", [("9", "old")])],
                                  "space_key string, id string, ancestors array<struct<id:string,title:string>>")
    fetched = spark.createDataFrame([("S", "1", '[{"id":"9","title":"new"}]', True),
                                     ("S", "2", '{"results":[{"id":"9","title":"env"}]}', True),
                                     ("S", "3", '[{"id":"9","title":"bad"}]', False)],
                                    "space_key string, id string, ancestors_json string, ok boolean")
    got = {r.id: r.ancestors[0].title for r in ops.resolve_ancestors(pages, fetched).collect()}
    assert got == {"1": "new", "2": "env", "3": "old"}


def test_compaction_of_unicode_blanks_and_control_characters(spark):
    rows = [(" 　Plan  B ",), ("\x01a\x1fb",), ("  ",), (" x\t\ny ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(compact_name(F.col("t"), 60)).collect()]
    # Tab and newline are control characters, so they become "_" rather than blanks.
    assert got == ["Plan B", "_a_b", "untitled", "x__y"]


def test_run_state_reads_ancestors_only_for_the_plan(spark, scratch_dir):
    version, above = ("2",), [("9", "Above")]
    tables = {
        "page_listings": ([("S", 1, 1, "1", "One", version, above), ("S", 1, 2, "2", " ", version, above)], LISTINGS),
        "export_manifest": ([("S", 1, "3", "Gone", 1, "export/S/Gone-3.doc", "export/S", "doc", None)], MANIFEST),
        "page_contents": ([("S", "1", None, 500, []), ("S", "2", None, None, [])], CONTENTS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    manifest, summary = plans.next_manifest(spark, scratch_dir), plans.export_summary(spark, scratch_dir)
    assert [(r.id, r.output_path, r.format) for r in manifest.collect()] == [("1", "export/S/Above/One-1.doc", "doc")]
    counts = summary.filter("entry = 'space'").first()
    assert (counts.total_pages, counts.exported_count, counts.failed_count, counts.retired_paths) == (2, 1, 1, 1)
    for frame in (manifest, summary):
        scans = [line for line in frame._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
        assert scans and not any("ancestors" in line for line in scans)
