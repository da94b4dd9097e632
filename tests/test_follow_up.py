"""Hand-worked cases of jobs that follow up on access, sessions, copies and links."""

import datetime as dt

import pytest

from fleetlens.operators import access, audit, capacity, catalogs, docsync
from fleetlens.plans.keyed_copy import catch_up

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _event(name, at, session, principal="ann", success="true"):
    # Login records made up for the test.
    action = "".join(f'<action name="{k}"><value>{v}</value></action>' for k, v in
                     (("session_id", session), ("server_principal_name", principal)))
    data = f'<data name="success"><value>{success}</value></data>' if name == "login" else ""
    return f'<event name="{name}" timestamp="{at.isoformat()}">{data}{action}</event>'


def test_sessions_end_at_their_own_logout(spark):
    h = dt.timedelta(hours=1)
    events = [
        ("login", T0, 1), ("logout", T0 + 50 * h, 1),                       # ends two days later
        ("login", T0, 2), ("login", T0 + 30 * h, 2), ("logout", T0 + 31 * h, 2),  # number reused
        ("login", T0, 3), ("logout", T0, 3),                                # same instant is not later
        ("login", T0, 4), ("login", T0 + h, 4), ("logout", T0 + h, 4),      # login at the logout's instant
    ]
    rows = [("s", "f", i, 0, _event(n, at, sid)) for i, (n, at, sid) in enumerate(events)]
    rows += [rows[0], ("s", "f", 99, 0, _event("login", T0, 5, success="false")), ("s", "f", 100, 0, "<event"),
             ("s", "f", 101, 0, None)]
    raw = spark.createDataFrame(rows, "source_server string, file_name string, file_offset long, timestamp_utc long, event_data string")
    for bucket in (3600, 86_400, 10**9):
        got = sorted((r.session_id, r.started_at, r.duration_ms) for r in audit.session_history(raw, bucket)
                     .selectExpr("session_id", "unix_millis(started_at) DIV 3600000 - 494136 AS started_at", "duration_ms").collect())
        start = int(T0.timestamp()) // 3600 - 494136
        hour = 3_600_000
        assert sorted(got, key=str) == sorted([
            (1, start, 50 * hour), (2, start, None), (2, start + 30, hour), (3, start, None),
            (4, start, hour), (4, start + 1, None)], key=str)


def test_roles_in_a_cycle_and_deep_roles_are_reached_once(spark):
    # u is in r1, r1 in r2 ... r9, and r9 in r1 again.
    edges = [(100, 1)] + [(i, i + 1) for i in range(1, 9)] + [(9, 1)]
    members = spark.createDataFrame([("s", "d", r, m) for m, r in edges + edges[:2]],
                                    "source_server string, database_name string, role_principal_id int, member_principal_id int")
    got = sorted(r.role_principal_id for r in access.roles_acted_as(members).filter("member_principal_id = 100").collect())
    assert got == list(range(1, 10))
    assert access.roles_acted_as(members.limit(0)).count() == 0


def test_access_is_unused_after_more_than_the_idle_days(spark):
    day = dt.timedelta(days=1)
    report = spark.createDataFrame(
        [("s", "d", u, u, t) for u, t in (("edge", "SQL_LOGIN"), ("old", "SQL_LOGIN"), ("never", "SQL_LOGIN"),
                                          ("failed", None), ("group", "WINDOWS_GROUP"), (None, None))],
        "source_server string, database_name string, database_user string, server_login string, server_login_type string")
    outcomes = spark.createDataFrame(
        [("s", "edge", T0, True), ("s", "old", T0 - dt.timedelta(seconds=1), True), ("s", "failed", T0 + day, False),
         ("other", "never", T0 + day, True), ("s", None, T0 + 30 * day, None), ("s", "edge ", T0 + 2 * day, True)],
        "source_server string, server_principal_name string, event_time_utc timestamp, is_success boolean")
    got = {r.database_user: r.unused for r in access.unused_write_access(report, outcomes).collect()}
    assert got == {"edge": False, "old": True, "never": True, "failed": True}


def test_catching_up_applies_each_change_once(spark, scratch_dir):
    key = "ticket string, io_type string, seq int, value string"
    copied = spark.createDataFrame([("A", "I", 1, "1"), ("B", "I", 1, "1"), ("a", "I", 1, "keep")], key)
    schema = f"commit_lsn long, change_no int, operation int, {key}"
    first = [(5, 1, 4, "A", "I", 1, "2"), (6, 1, 1, "A", "I", 1, "2"), (7, 1, 2, "A", "I", 1, "3"),
             (7, 2, 3, "B", "I", 1, "old"), (8, 1, 1, "C", "I", 1, None), (5, 1, 4, "A", "I", 1, "2")]
    later = [(9, 1, 1, "B", "I", 1, "1"), (9, 2, 2, "D", "I", 1, None)]

    def run(changes):
        return sorted((r.ticket, r.value) for r in
                      catch_up(copied, spark.createDataFrame(changes, schema), f"{scratch_dir}/versions").collect())

    once = [("A", "3"), ("B", "1"), ("a", "keep")]
    assert run(first) == once
    assert run(first) == once
    assert run(first + later) == [("A", "3"), ("D", None), ("a", "keep")]
    # Changes at or before the saved position are not applied again.
    assert run([(5, 1, 1, "A", "I", 1, None)]) == [("A", "3"), ("D", None), ("a", "keep")]


def test_links_lead_to_their_own_space_first(spark):
    pages = spark.createDataFrame([("X", "1", "x/1"), ("X", "2", "x/2"), ("Y", "2", "y/2"), ("Y", "3", "y/3"), ("Z", "3", "z/3")],
                                  "space_key string, id string, output_path string")
    link = "viewpage.action?pageId="
    body = (f'<a href="/p/{link}2">a</a> <A HREF=\'{link}2&x=1\'>b</A> <a href="{link}3">c</a> <a href="{link}03">d</a>'
            f'<a href="{link}x"> {link}7 <a href="VIEWPAGE.action?pageId=1"> <a href="{link}1">self</a>')
    contents = spark.createDataFrame([("X", "1", body), ("X", "1", body), ("X", "2", None), ("Q", "1", body)],
                                     "space_key string, id string, body string")
    got = sorted((r.space_key, r.id, r.target_id, r.links, r.target_space, r.target_path)
                 for r in docsync.page_link_map(pages, contents).collect())
    assert got == [("X", "1", "03", 1, None, None), ("X", "1", "1", 1, "X", "x/1"), ("X", "1", "2", 2, "X", "x/2"),
                   ("X", "1", "3", 1, "Y", "y/3")]


def test_an_outage_runs_across_days_and_changing_states(spark):
    day = dt.timedelta(hours=16)
    states = ["ONLINE", "OFFLINE", "SUSPECT", "OFFLINE", "ONLINE", "OFFLINE"]
    rows = [("s", 5, f"db{i}", T0 + i * day, int(s != "ONLINE"), s) for i, s in enumerate(states)]
    df = spark.createDataFrame(rows + rows[:2], "source_server string, database_id int, name string, observed_at timestamp, state int, state_desc string")
    got = sorted((r.database_name, r.snapshots, r.states, r.ended_at is None) for r in capacity.database_outages(df).collect())
    assert got == [("db3", 3, ["OFFLINE", "SUSPECT"], False), ("db5", 1, ["OFFLINE"], True)]


def test_null_status_is_a_status_of_its_own(spark):
    schema = ("kind string, publisher string, publisher_db string, publication string, article string, "
              "subscriber string, subscriber_db string, status int")
    def rows(*codes):
        return spark.createDataFrame([("subscription", "p", "d", "x", None, "s", "t", c) for c in codes], schema)
    same = lambda a, b: catalogs.replication_reconciliation(rows(*a), rows(*b)).first()["same_status"]
    assert same([None, 2], [2, None, 2]) is True
    assert same([2], [2, None]) is False


def test_volumes_run_full_at_their_trend(spark):
    day = dt.timedelta(days=1)
    free = {"C": [100, 90, 80], "D": [80, 90, 100], "E": [50], "F": [7, 7, 7], "G": [90, 70, 80]}
    rows = [("s", v, T0 + i * day, gb * 10**9) for v, seen in free.items() for i, gb in enumerate(seen)]
    rows.append(("s", "E", T0, 40 * 10**9))  # two databases read the volume at the same time
    df = spark.createDataFrame(rows + rows[:1], "source_server string, volume_mount_point string, observed_at timestamp, volume_available_bytes long")
    got = {r.volume_mount_point: r for r in capacity.volume_full_forecast(df).collect()}
    assert got["C"].days_left == pytest.approx(8) and got["C"].samples == 3
    assert got["G"].days_left == pytest.approx(16) and got["G"].available_bytes == 80 * 10**9
    assert got["D"].bytes_per_day == pytest.approx(10**10) and got["D"].days_left is None
    assert (got["E"].bytes_per_day, got["E"].available_bytes, got["E"].samples) == (None, 40 * 10**9, 2)
    assert got["F"].days_left is None
