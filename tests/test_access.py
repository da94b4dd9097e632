"""Hand-worked cases of the access audit."""

import pytest

from fleetlens.operators import access as ops

S, D = "srv1", "db1"


def _tables(spark, members, principals, perms=(), logins=(), objects=()):
    # Catalog rows made up for the test.
    m = spark.createDataFrame([(S, D, r, m) for m, r in members],
                              "source_server string, database_name string, role_principal_id int, member_principal_id int")
    p = spark.createDataFrame(
        [(S, D, pid, name, typ, "x", "INSTANCE", None, sid) for pid, name, typ, sid in principals],
        "source_server string, database_name string, principal_id int, name string, type string, "
        "type_desc string, authentication_type_desc string, default_schema_name string, sid binary")
    perm = spark.createDataFrame(
        [(S, D, cls, cdesc, major, 0, grantee, 1, "x", pname, state, sdesc)
         for cls, cdesc, major, grantee, pname, state, sdesc in perms],
        "source_server string, database_name string, class int, class_desc string, major_id int, "
        "minor_id int, grantee_principal_id int, grantor_principal_id int, type string, "
        "permission_name string, state string, state_desc string")
    lg = spark.createDataFrame([(S, sid, n, "SQL_LOGIN", 0) for sid, n in logins],
                               "source_server string, sid binary, name string, type_desc string, is_disabled int")
    ob = spark.createDataFrame([(S, D, oid, n, sch, sn, "U", "USER_TABLE") for oid, n, sch, sn in objects],
                               "source_server string, database_name string, object_id int, name string, "
                               "schema_id int, schema_name string, type string, type_desc string")
    return m, p, perm, lg, ob


def _report(m, p, perm, lg, ob):
    users = ops.database_users(p, lg)
    reach = ops.reachable_roles(m)
    grants = ops.write_grants(ops.resolve_securables(perm, ob))
    return ops.access_report(ops.direct_grants(users, grants),
                             ops.role_grants(users, reach, p, grants),
                             ops.fixed_role_grants(users, reach, p))


def test_diamond_gives_two_paths_and_one_report_row(spark):
    # u(10) -> a(20), u -> b(21), a -> c(22), b -> c; c holds INSERT.
    m, p, perm, lg, ob = _tables(
        spark, members=[(10, 20), (10, 21), (20, 22), (21, 22)],
        principals=[(10, "u", "S", b"\x01"), (20, "a", "R", None), (21, "b", "R", None),
                    (22, "c", "R", None)],
        perms=[(0, "DATABASE", 0, 22, "INSERT", "G", "GRANT")])
    closure = ops.role_closure(m, p)
    paths = sorted(r.role_path for r in closure.filter("member_principal_id = 10 AND role_principal_id = 22").collect())
    assert paths == ["a -> c", "b -> c"]
    rows = _report(m, p, perm, lg, ob).collect()
    assert [(r.database_user, r.grant_source, r.via_role, r.securable_name) for r in rows] == [
        ("u", "ROLE GRANT", "c", D)]


def test_cycle_fails_instead_of_truncating(spark):
    m, p, *_ = _tables(spark, members=[(20, 21), (21, 20)],
                       principals=[(20, "a", "R", None), (21, "b", "R", None)])
    with pytest.raises(Exception, match="RECURSION"):
        ops.role_closure(m, p).collect()
    with pytest.raises(Exception, match="RECURSION"):
        ops.reachable_roles(m).collect()


def test_deny_does_not_remove_role_grant(spark):
    m, p, perm, lg, ob = _tables(
        spark, members=[(10, 20)],
        principals=[(10, "u", "S", None), (20, "writers", "R", None)],
        perms=[(0, "DATABASE", 0, 10, "INSERT", "D", "DENY"),
               (0, "DATABASE", 0, 20, "INSERT", "G", "GRANT")])
    rows = _report(m, p, perm, lg, ob).collect()
    assert [(r.grant_source, r.via_role, r.state_desc) for r in rows] == [("ROLE GRANT", "writers", "GRANT")]


def test_user_without_login_and_bracket_quoting(spark):
    m, p, perm, lg, ob = _tables(
        spark, members=[],
        principals=[(10, "u", "S", b"\x09"), (11, "dbo", "S", None)],
        perms=[(1, "OBJECT_OR_COLUMN", 500, 10, "UPDATE", "W", "GRANT_WITH_GRANT_OPTION"),
               (1, "OBJECT_OR_COLUMN", 500, 10, "UPDATE", "W", "GRANT_WITH_GRANT_OPTION")],
        objects=[(500, "a]b", 1, "dbo")])
    users = ops.database_users(p, lg).collect()
    assert [(u.database_user, u.server_login) for u in users] == [("u", None)]
    rows = _report(m, p, perm, lg, ob).collect()
    assert [(r.securable_name, r.grant_source) for r in rows] == [("[dbo].[a]]b]", "DIRECT GRANT")]


def test_fixed_roles(spark):
    m, p, perm, lg, ob = _tables(
        spark, members=[(10, 16384), (11, 16390)],
        principals=[(10, "owner", "U", None), (11, "writer", "U", None),
                    (16384, "db_owner", "R", None), (16390, "db_datawriter", "R", None)])
    rows = {(r.database_user, r.securable_name) for r in _report(m, p, perm, lg, ob).collect()}
    assert rows == {("owner", D), ("writer", "All user tables")}


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_report_broadcasts_no_catalog(spark):
    tables = _tables(spark, members=[(10, 20)], principals=[(10, "u", "S", b"\x01"), (20, "a", "R", None)],
                     perms=[(0, "DATABASE", 0, 20, "INSERT", "G", "GRANT")], logins=[(b"\x01", "l")],
                     objects=[(500, "t", 1, "dbo")])
    assert "Broadcast" not in _plan(_report(*tables))


def test_role_map_broadcasts_no_names(spark):
    m, p, *_ = _tables(spark, members=[(10, 20)], principals=[(20, "a", "R", None)])
    assert "Broadcast" not in _plan(ops.user_role_map(ops.role_closure(m, p), p))


def test_role_paths_read_named_memberships_once(spark):
    m, p, *_ = _tables(spark, members=[(10, 20), (20, 21)], principals=[(20, "a", "R", None), (21, "b", "R", None)])
    closure = ops.role_closure(m, p)
    assert "min(name" not in closure._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.role_path for r in closure.collect()) == ["a", "a -> b", "b"]


def test_permissions_of_an_object_are_listed_last(spark):
    m, p, perm, _, ob = _tables(
        spark, members=[(10, 20)], principals=[(10, "u", "S", None), (20, "a", "R", None)],
        perms=[(0, "DATABASE", 0, 20, "CONTROL", "G", "GRANT"), (1, "OBJECT_OR_COLUMN", 500, 10, "UPDATE", "D", "DENY")],
        objects=[(500, "t", 1, "dbo")])
    access = ops.effective_write_access(p, m, perm, ob)
    assert sorted(r.permission_name for r in access.collect()) == ["DELETE", "INSERT"]
    plan = _plan(access)
    assert plan.index("Generate") < plan.index("Aggregate")
