"""Access audit: who can write to what, and through which role.

Inputs are catalog snapshots gathered from every server and database, each
row carrying its scope (``source_server``, ``database_name``).  Every join
and grouping includes the scope, so ids that repeat across databases never
mix.  Role membership is a directed graph; it is walked with a recursive
CTE that Spark runs as a loop of joins.

The report lists grants *held*: DENY rows are filtered out, never
subtracted, and only explicit role memberships are followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import quote_name
from fleetlens.session import checkpoint_root

SCOPE = ["source_server", "database_name"]

# Write-capable permissions and the grant states that give them.
WRITE_PERMISSIONS = ["INSERT", "UPDATE", "DELETE", "CONTROL"]
GRANT_STATES = ["G", "W"]
# Built-in principals that are never audited as users.
BUILTIN_USERS = ["dbo", "guest", "INFORMATION_SCHEMA", "sys"]
USER_TYPES = ["S", "U", "G"]

REPORT_COLUMNS = [
    "source_server", "database_name", "database_user", "database_user_type",
    "authentication_type_desc", "server_login", "server_login_type",
    "grant_source", "via_role", "permission_name", "securable_class",
    "securable_name", "state_desc",
]
REPORT_ORDER = ["source_server", "database_name", "database_user", "grant_source",
                "via_role", "permission_name", "securable_class", "securable_name"]

_DEFAULT_MAX_DEPTH = 100
# A route that comes back to where it started repeats forever, so it is
# reported as soon as it closes instead of after the level limit.
_CYCLE_ERROR = "RECURSION_LEVEL_LIMIT_EXCEEDED: role membership cycle"


def _allow_large_recursion(spark) -> None:
    # The recursive CTE stops at a row limit as well as at its level limit;
    # path counts grow with the fleet, so only the level limit may apply.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def unbroadcast(table: DataFrame) -> DataFrame:
    """``table`` for a join that sorts both sides.

    Catalogs repeat their values, so their files are far smaller than their
    rows; Spark would judge by the files and collect the rows to broadcast them.
    """
    return table.hint("merge")


def principal_names(principals: DataFrame) -> DataFrame:
    """(scope, principal_id, name), one row per principal id."""
    return (principals.groupBy(*SCOPE, "principal_id")
            .agg(F.min("name").alias("name")))


def role_closure(members: DataFrame, principals: DataFrame,
                 max_depth: int = _DEFAULT_MAX_DEPTH) -> DataFrame:
    """Every membership path from a member to each role it reaches.

    A direct membership is a path of ``lvl`` 1; each further membership of
    the path's current role extends it by one.  ``role_path`` joins the role
    names from the first role to ``role_principal_id`` with ' -> ' (null
    when a role on the path has no principal row).  Diamonds and repeated
    membership rows give one row per route.  A path longer than
    ``max_depth`` (a cycle, for example) makes the query fail.
    """
    spark = members.sparkSession
    _allow_large_recursion(spark)
    names = principal_names(principals).select(
        *SCOPE, F.col("principal_id").alias("role_principal_id"),
        F.col("name").alias("role_name"))
    # Materialized once: the recursion reads it at every level.
    checkpoint_root(spark)
    edges = (members.select(*SCOPE, "member_principal_id", "role_principal_id")
             .join(unbroadcast(names), [*SCOPE, "role_principal_id"], "left").checkpoint())
    return spark.sql(
        f"""
        WITH RECURSIVE closure (source_server, database_name, member_principal_id,
                                role_principal_id, role_path, lvl)
        MAX RECURSION LEVEL {int(max_depth)} AS (
            SELECT source_server, database_name, member_principal_id,
                   role_principal_id, role_name, 1
            FROM {{edges}}
            UNION ALL
            SELECT /*+ MERGE(e) */ c.source_server, c.database_name, c.member_principal_id,
                   e.role_principal_id, concat(c.role_path, ' -> ', e.role_name),
                   CASE WHEN e.role_principal_id = c.member_principal_id
                        THEN raise_error('{_CYCLE_ERROR}') ELSE c.lvl + 1 END
            FROM closure c
            JOIN {{edges}} e
              ON e.source_server = c.source_server
             AND e.database_name = c.database_name
             AND e.member_principal_id = c.role_principal_id
        )
        SELECT source_server, database_name, member_principal_id,
               role_principal_id, role_path, lvl
        FROM closure
        """, edges=edges)


def reachable_roles(members: DataFrame, max_depth: int = _DEFAULT_MAX_DEPTH) -> DataFrame:
    """Distinct (scope, member_principal_id, role_principal_id) reachability.

    Only role-to-role edges are closed recursively (roles are few next to
    users), keeping distinct (start role, role) pairs per level with the
    longest level seen; members then join that closure once.  A cycle keeps
    every level of the closure non-empty and hits ``max_depth``; a member
    whose longest path exceeds ``max_depth`` fails the query too, exactly as
    ``role_closure`` would.
    """
    spark = members.sparkSession
    _allow_large_recursion(spark)
    edges = members.select(*SCOPE, "member_principal_id", "role_principal_id").distinct()
    roles = edges.select(*SCOPE, F.col("role_principal_id").alias("member_principal_id")).distinct()
    # Materialized once: the recursion reads it at every level.
    checkpoint_root(spark)
    role_edges = edges.join(unbroadcast(roles), [*SCOPE, "member_principal_id"], "left_semi").checkpoint()
    closure = spark.sql(
        f"""
        WITH RECURSIVE reach (source_server, database_name, start_role, role_principal_id, lvl)
        MAX RECURSION LEVEL {int(max_depth)} AS (
            SELECT source_server, database_name, member_principal_id, role_principal_id, 1
            FROM {{role_edges}}
            UNION ALL
            SELECT /*+ MERGE(e) */ DISTINCT r.source_server, r.database_name, r.start_role,
                   e.role_principal_id,
                   CASE WHEN e.role_principal_id = r.start_role
                        THEN raise_error('{_CYCLE_ERROR}') ELSE r.lvl + 1 END
            FROM reach r
            JOIN {{role_edges}} e
              ON e.source_server = r.source_server
             AND e.database_name = r.database_name
             AND e.member_principal_id = r.role_principal_id
        )
        SELECT source_server, database_name, start_role, role_principal_id, max(lvl) AS lvl
        FROM reach
        GROUP BY source_server, database_name, start_role, role_principal_id
        """, role_edges=role_edges)
    direct = edges.select(*SCOPE, "member_principal_id", "role_principal_id", F.lit(0).alias("_more"))
    further = (edges.select(*SCOPE, "member_principal_id", F.col("role_principal_id").alias("start_role"))
               .join(unbroadcast(closure), [*SCOPE, "start_role"])
               .select(*SCOPE, "member_principal_id", "role_principal_id", F.col("lvl").alias("_more")))
    too_deep = F.col("_more") + 1 > F.lit(max_depth)
    return (direct.unionByName(further)
            .filter(F.when(too_deep, F.raise_error(F.lit(
                f"RECURSION_LEVEL_LIMIT_EXCEEDED: a membership path is longer than {max_depth} levels")))
                .otherwise(F.lit(True)))
            .select(*SCOPE, "member_principal_id", "role_principal_id")
            .distinct())


def user_role_map(closure: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct (member, role id, role name, path) over the closure."""
    names = principal_names(principals).select(
        *SCOPE, F.col("principal_id").alias("role_principal_id"),
        F.col("name").alias("role_name"))
    return (closure.join(unbroadcast(names), [*SCOPE, "role_principal_id"], "left")
            .select(*SCOPE, F.col("member_principal_id").alias("user_principal_id"),
                    "role_principal_id", "role_name", "role_path")
            .distinct())


def audited_users(principals: DataFrame) -> DataFrame:
    """Principals of type S, U or G with id above 4, except built-in ones."""
    return principals.filter(
        F.col("type").isin(USER_TYPES)
        & (F.col("principal_id") > 4)
        & ~F.col("name").isin(BUILTIN_USERS))


def database_users(principals: DataFrame, logins: DataFrame) -> DataFrame:
    """Audited database users with their server login, matched by sid.

    Users are principals of type S, U or G with id above 4, except the
    built-in ones.  The login is the one on the same server with a
    byte-equal sid; users without one are kept with a null login.
    """
    users = audited_users(principals)
    by_sid = (logins.filter(F.col("sid").isNotNull())
              .groupBy("source_server", "sid")
              .agg(F.min(F.struct(F.col("name").alias("server_login"),
                                  F.col("type_desc").alias("server_login_type"))).alias("l"))
              .select("source_server", "sid", "l.server_login", "l.server_login_type"))
    return (users.join(unbroadcast(by_sid), ["source_server", "sid"], "left")
            .select(*SCOPE, "principal_id",
                    F.col("name").alias("database_user"),
                    F.col("type_desc").alias("database_user_type"),
                    "authentication_type_desc", "server_login", "server_login_type",
                    "sid"))


def resolve_securables(permissions: DataFrame, objects: DataFrame) -> DataFrame:
    """Every permission row with ``securable_name``: the database, the schema,
    ``[schema].[object]``, or the class name itself for other classes."""
    objs = objects.groupBy(*SCOPE, F.col("object_id").alias("major_id")).agg(
        F.min(F.concat(quote_name(F.col("schema_name")), F.lit("."),
                       quote_name(F.col("name")))).alias("_object_name"))
    schemas = objects.groupBy(*SCOPE, F.col("schema_id").alias("major_id")).agg(
        F.min("schema_name").alias("_schema_name"))
    cls = F.col("class_desc")
    return (permissions
            .join(unbroadcast(objs), [*SCOPE, "major_id"], "left")
            .join(unbroadcast(schemas), [*SCOPE, "major_id"], "left")
            .withColumn("securable_name",
                        F.when(cls == "DATABASE", F.col("database_name"))
                        .when(cls == "SCHEMA", F.col("_schema_name"))
                        .when(cls == "OBJECT_OR_COLUMN", F.col("_object_name"))
                        .otherwise(cls))
            .drop("_object_name", "_schema_name"))


def write_grants(resolved: DataFrame) -> DataFrame:
    """Granted (G or W) INSERT, UPDATE, DELETE or CONTROL rows."""
    return resolved.filter(F.col("state").isin(GRANT_STATES)
                           & F.col("permission_name").isin(WRITE_PERMISSIONS))


def _user_columns() -> list[str]:
    return [*SCOPE, "database_user", "database_user_type", "authentication_type_desc",
            "server_login", "server_login_type"]


def direct_grants(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Write grants held by a user itself."""
    g = grants.select(*SCOPE, F.col("grantee_principal_id").alias("principal_id"),
                      "permission_name", "class_desc", "securable_name", "state_desc")
    return (users.join(unbroadcast(g), [*SCOPE, "principal_id"])
            .select(*_user_columns(), F.lit("DIRECT GRANT").alias("grant_source"),
                    F.lit(None).cast("string").alias("via_role"), "permission_name",
                    F.col("class_desc").alias("securable_class"), "securable_name",
                    "state_desc")
            .distinct())


def _user_roles(users: DataFrame, reach: DataFrame, principals: DataFrame) -> DataFrame:
    names = principal_names(principals).select(
        *SCOPE, F.col("principal_id").alias("role_principal_id"),
        F.col("name").alias("via_role"))
    r = reach.select(*SCOPE, F.col("member_principal_id").alias("principal_id"),
                     "role_principal_id")
    return (users.join(unbroadcast(r), [*SCOPE, "principal_id"])
            .join(unbroadcast(names), [*SCOPE, "role_principal_id"], "left"))


def role_grants(users: DataFrame, reach: DataFrame, principals: DataFrame,
                grants: DataFrame) -> DataFrame:
    """Write grants held by any role a user reaches; ``via_role`` names the
    role holding the grant."""
    g = grants.select(*SCOPE, F.col("grantee_principal_id").alias("role_principal_id"),
                      "permission_name", "class_desc", "securable_name", "state_desc")
    return (_user_roles(users, reach, principals)
            .join(unbroadcast(g), [*SCOPE, "role_principal_id"])
            .select(*_user_columns(), F.lit("ROLE GRANT").alias("grant_source"),
                    "via_role", "permission_name",
                    F.col("class_desc").alias("securable_class"), "securable_name",
                    "state_desc")
            .distinct())


def fixed_role_grants(users: DataFrame, reach: DataFrame, principals: DataFrame) -> DataFrame:
    """Implied write access of users reaching db_owner (the whole database)
    or db_datawriter (all user tables)."""
    role = F.col("via_role")
    return (_user_roles(users, reach, principals)
            .filter(role.isin("db_owner", "db_datawriter"))
            .select(*_user_columns(), F.lit("FIXED ROLE").alias("grant_source"),
                    "via_role", F.lit("INSERT/UPDATE/DELETE").alias("permission_name"),
                    F.lit("DATABASE_ROLE").alias("securable_class"),
                    F.when(role == "db_owner", F.col("database_name"))
                    .otherwise(F.lit("All user tables")).alias("securable_name"),
                    F.lit("GRANT").alias("state_desc"))
            .distinct())


def access_report(direct: DataFrame, role: DataFrame, fixed: DataFrame) -> DataFrame:
    """Distinct union of the three grant sources in report order."""
    return (direct.select(*REPORT_COLUMNS)
            .unionByName(role.select(*REPORT_COLUMNS))
            .unionByName(fixed.select(*REPORT_COLUMNS))
            .distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_ORDER]))


def orphaned_users(users: DataFrame) -> DataFrame:
    """Audited users with no server login; ``has_sid`` tells an orphan (a sid
    matching no login) from a user created without a login."""
    return (users.filter(F.col("server_login").isNull())
            .select(*SCOPE, "principal_id", "database_user", "database_user_type",
                    F.col("sid").isNotNull().alias("has_sid")))


def writers_per_securable(report: DataFrame) -> DataFrame:
    """Distinct users able to write each securable, in total and per source.

    Users are first reduced to one row per securable (partial aggregation
    keeps this cheap), then counted.
    """
    src = F.col("grant_source")
    per_user = (report.groupBy(*SCOPE, "securable_class", "securable_name", "database_user")
                .agg(F.max((src == "DIRECT GRANT").cast("int")).alias("d"),
                     F.max((src == "ROLE GRANT").cast("int")).alias("r"),
                     F.max((src == "FIXED ROLE").cast("int")).alias("f")))
    return (per_user.groupBy(*SCOPE, "securable_class", "securable_name")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.sum("d").cast("bigint").alias("n_direct"),
                 F.sum("r").cast("bigint").alias("n_role"),
                 F.sum("f").cast("bigint").alias("n_fixed")))


# Table and view permissions that change rows; CONTROL implies all of them.
ROW_PERMISSIONS = ["INSERT", "UPDATE", "DELETE"]
PUBLIC_ID = 0
DATABASE_CLASS, OBJECT_CLASS, SCHEMA_CLASS = 0, 1, 3


def roles_acted_as(members: DataFrame) -> DataFrame:
    """Distinct (scope, member_principal_id, role_principal_id) over direct
    and nested memberships; a cycle adds nothing.

    Paths between roles double in length with every pass until no new pair
    appears, so a nesting depth of d takes about log2(d) passes.
    """
    checkpoint_root(members.sparkSession)
    edges = members.select(*SCOPE, "member_principal_id", "role_principal_id").distinct()
    roles = edges.select(*SCOPE, F.col("role_principal_id").alias("member_principal_id")).distinct()
    reach = edges.join(unbroadcast(roles), [*SCOPE, "member_principal_id"], "left_semi").checkpoint()

    def onward(pairs: DataFrame) -> DataFrame:
        further = reach.select(*SCOPE, F.col("member_principal_id").alias("_via"),
                               F.col("role_principal_id").alias("_role"))
        return (pairs.withColumnRenamed("role_principal_id", "_via").join(unbroadcast(further), [*SCOPE, "_via"])
                .select(*SCOPE, "member_principal_id", F.col("_role").alias("role_principal_id"))
                .unionByName(pairs).distinct())

    known, found = -1, reach.count()
    while found > known:
        reach = onward(reach).checkpoint()
        known, found = found, reach.count()
    return onward(edges)


def effective_write_access(principals: DataFrame, members: DataFrame, permissions: DataFrame,
                           objects: DataFrame) -> DataFrame:
    """Who can insert, update or delete in which table or view.

    A user acts as itself, as public and as every role it is in, directly or
    through other roles.  Rights given on the object, its schema or the
    database count, as do db_owner, db_datawriter and db_denydatawriter; one
    DENY outweighs every grant.  Column permissions are left out.
    """
    users = audited_users(principals).select(*SCOPE, "principal_id", F.col("name").alias("database_user")).distinct()
    roles = roles_acted_as(members).select(*SCOPE, F.col("member_principal_id").alias("principal_id"),
                                           F.col("role_principal_id").alias("grantee"))
    own = users.withColumn("grantee", F.explode(F.array("principal_id", F.lit(PUBLIC_ID))))
    acts = own.unionByName(users.join(unbroadcast(roles), [*SCOPE, "principal_id"]))

    whole = F.col("class") == DATABASE_CLASS
    stated = permissions.filter(
        F.col("permission_name").isin(*ROW_PERMISSIONS, "CONTROL") & F.col("state").isin(*GRANT_STATES, "D")
        & (F.col("class").isin(DATABASE_CLASS, SCHEMA_CLASS) | ((F.col("class") == OBJECT_CLASS) & (F.col("minor_id") == 0)))
    ).select(*SCOPE, F.col("grantee_principal_id").alias("grantee"), "class",
             F.when(whole, 0).otherwise(F.col("major_id")).alias("covers"), "permission_name",
             (F.col("state") == "D").alias("denied"))
    fixed = principals.filter((F.col("type") == "R") & F.col("name").isin("db_owner", "db_datawriter", "db_denydatawriter")).select(
        *SCOPE, F.col("principal_id").alias("grantee"), F.lit(DATABASE_CLASS).alias("class"), F.lit(0).alias("covers"),
        F.lit("CONTROL").alias("permission_name"), (F.col("name") == "db_denydatawriter").alias("denied"))
    # One bit per permission: a user and an object meet in one row for all of them.
    bits = {name: 1 << i for i, name in enumerate(ROW_PERMISSIONS)}
    bit = F.lit(sum(bits.values()))
    for name, value in bits.items():
        bit = F.when(F.col("permission_name") == name, value).otherwise(bit)
    rights = stated.unionByName(fixed).select(*SCOPE, "grantee", "class", "covers", F.when(F.col("denied"), 0).otherwise(bit).alias("granted"),
                                              F.when(F.col("denied"), bit).otherwise(0).alias("denied"))
    either = [F.bit_or(c).alias(c) for c in ("granted", "denied")]
    held = (acts.join(unbroadcast(rights), [*SCOPE, "grantee"])
            .groupBy(*SCOPE, "principal_id", "database_user", "class", "covers").agg(*either))

    # An object is covered through the database, its own id or its schema.
    covers = F.array(*[F.struct(F.lit(c).alias("class"), i.alias("covers")) for c, i in (
        (DATABASE_CLASS, F.lit(0)), (OBJECT_CLASS, F.col("object_id")), (SCHEMA_CLASS, F.col("schema_id")))])
    targets = (objects.filter(F.col("type").isin("U", "V"))
               .select(*SCOPE, "object_id", "schema_name", F.col("name").alias("object_name"), F.inline(covers)))
    left = F.col("granted").bitwiseAND(F.bitwise_not("denied"))
    user_object = [*SCOPE, "principal_id", "database_user", "object_id", "schema_name", "object_name"]
    return (held.join(unbroadcast(targets), [*SCOPE, "class", "covers"]).groupBy(*user_object).agg(*either)
            .select(*user_object, F.explode(F.array_compact(F.array(*[
                F.when(left.bitwiseAND(F.lit(value)) != 0, name) for name, value in bits.items()]))).alias("permission_name")))


def unused_write_access(report: DataFrame, outcomes: DataFrame, idle_days: int = 30) -> DataFrame:
    """Write-capable users with the last successful login of their server
    login; ``unused`` if there is none in the ``idle_days`` before the latest
    event.  Group logins are left out: members log in under their own names.
    """
    users = (report.filter(F.col("server_login").isNotNull()
                           & ~F.col("server_login_type").eqNullSafe(F.lit("WINDOWS_GROUP")))
             .groupBy(*SCOPE, "database_user", "server_login").agg(F.count(F.lit(1)).alias("grants")))
    seen = (outcomes.groupBy("source_server", F.col("server_principal_name").alias("server_login"))
            .agg(F.max("event_time_utc").alias("_latest"),
                 F.max(F.when(F.col("is_success"), F.col("event_time_utc"))).alias("last_login")))
    latest = seen.agg(F.max("_latest")).scalar()
    idle_since = latest - F.expr(f"INTERVAL '{int(idle_days) * 24}' HOUR")
    return (users.join(seen, ["source_server", "server_login"], "left")
            .select(*SCOPE, "database_user", "server_login", "grants", "last_login",
                    (F.col("last_login").isNull() | F.coalesce(F.col("last_login") < idle_since, F.lit(False))).alias("unused")))
