"""Access reports: audited events, sessions of activity, direct and inherited permissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import micros_between
from hearth.operators.ordered import hour_bucket, previous_in_order, running_count_in_order

# Audited actions that read or change data, or run code.
DATA_ACTIONS = ["SELECT", "INSERT", "UPDATE", "DELETE", "EXECUTE"]
# Audited actions that change data.
WRITE_ACTIONS = ["INSERT", "UPDATE", "DELETE"]


def normalised_action(col: str = "action") -> F.Column:
    """An audited action with surrounding spaces trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def audit_events(log: DataFrame, database: str = "listings_db") -> DataFrame:
    """Data-access and execute events of one database, for every principal."""
    return log.filter(
        (F.col("database_name") == database) & normalised_action().isin(DATA_ACTIONS)
    ).select("event_id", "event_time", "principal", "database_name", "action", "object_name", "succeeded")


def permission_report(permissions: DataFrame, principals: DataFrame, name: str = "admin_user") -> DataFrame:
    """One principal's direct permissions; role memberships are not expanded."""
    who = principals.filter(F.col("name") == name).select("principal_id", "name", "type")
    return permissions.join(who, F.col("grantee_id") == F.col("principal_id")).select(
        F.col("name").alias("user_name"),
        F.col("type").alias("user_type"),
        "permission",
        "state",
        "class_desc",
        "object_name",
    )


def audit_activity_daily(log: DataFrame) -> DataFrame:
    """Events and failed events per principal, normalised action and calendar day."""
    return (
        log.select("principal", normalised_action().alias("action"), F.to_date("event_time").alias("day"), "succeeded")
        .groupBy("principal", "action", "day")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(~F.col("succeeded")).alias("n_failed"))
    )


def audit_sessions(log: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each principal's events split into sessions at inactivity gaps longer than ``gap``.

    Events are ordered by time, then id.  The previous event and the running
    session number are computed per (principal, hour) and carried across
    hours, so a principal producing most of the log is still spread over
    many tasks.
    """
    ev = log.filter(F.col("principal").isNotNull()).select("principal", "event_id", "event_time")
    order = ["event_time", "event_id"]
    with_prev = previous_in_order(ev, ["principal"], order, ["event_time"], hour_bucket("event_time"))
    gap_seconds = gap.total_seconds()
    starts = with_prev.withColumn(
        "_start",
        F.col("prev_event_time").isNull()
        | (micros_between("prev_event_time", "event_time") > F.lit(int(gap_seconds * 1e6))),
    )
    numbered = running_count_in_order(starts, ["principal"], order, "_start", hour_bucket("event_time"), "session_no")
    return numbered.groupBy("principal", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("n_events"),
    )


def reached_principals(principals: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Which principals each one reaches, itself included, through nested role memberships: who, via.

    Reachability is computed by iterated joins until no new pair appears;
    cycles terminate because only new pairs continue.  Each round's frontier
    is checkpointed so the plan does not grow with the depth of nesting.
    """
    ids = principals.select("principal_id").distinct()
    edges = (
        principals.select(F.col("principal_id").alias("src"), F.explode("role_ids").alias("dst"))
        .join(ids.withColumnRenamed("principal_id", "dst"), "dst")
        .distinct()
    )
    reach = ids.select(F.col("principal_id").alias("who"), F.col("principal_id").alias("via"))
    frontier = reach
    while True:
        step = (
            frontier.join(edges, frontier["via"] == edges["src"])
            .select("who", F.col("dst").alias("via"))
            .distinct()
            .join(reach, ["who", "via"], "left_anti")
        )
        if checkpoint:
            step = step.checkpoint()
        if step.isEmpty():
            return reach
        reach = reach.unionByName(step)
        if checkpoint:
            reach = reach.checkpoint()
        frontier = step


def effective_permissions(principals: DataFrame, permissions: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Every permission a user or group holds directly or through nested roles."""
    reach = reached_principals(principals, checkpoint)
    names = principals.select("principal_id", "name", "type")
    users = names.filter(F.col("type") != "DATABASE_ROLE").select(
        F.col("principal_id").alias("who"), F.col("name").alias("user_name")
    )
    via_names = names.select(F.col("principal_id").alias("via"), F.col("name").alias("via_name"))
    return (
        reach.join(users, "who")
        .join(permissions, F.col("via") == F.col("grantee_id"))
        .join(via_names, "via")
        .select(
            "user_name",
            "permission",
            "state",
            "class_desc",
            "object_name",
            F.col("via_name").alias("via"),
        )
        .distinct()
    )


def grant_usage(permissions: DataFrame, principals: DataFrame, log: DataFrame, database: str = "listings_db") -> DataFrame:
    """How often each data permission granted was used in ``database``, and when last; unused grants stay, with 0.

    An event uses a grant when it succeeded, its action is the permission, its
    principal's name reaches the grantee, and the object is the granted one, or
    either names none, or the grant is not about one object.  Events are summed up
    per principal, action and object before they meet the grants, so that a busy
    account adds a few rows.
    """
    used = audit_events(log, database).filter("succeeded").groupBy("principal", normalised_action().alias("action"), F.col("object_name").alias("used_object"))
    used = used.agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last"))
    grants = permissions.filter(F.col("state").isin("GRANT", "GRANT_WITH_GRANT_OPTION") & F.col("permission").isin(DATA_ACTIONS))
    grants = grants.join(principals.select(F.col("principal_id").alias("grantee_id")).distinct(), "grantee_id")
    grants = grants.select("grantee_id", "permission", "state", "class_desc", "object_name").distinct()
    names = reached_principals(principals).join(principals.select(F.col("principal_id").alias("who"), F.col("name").alias("principal")), "who")
    holders = grants.join(names.select(F.col("via").alias("grantee_id"), "principal").distinct(), "grantee_id")
    any_object = (F.col("class_desc") != "OBJECT_OR_COLUMN") | F.col("object_name").isNull() | F.col("used_object").isNull()
    same = (holders["principal"] == used["principal"]) & (F.col("permission") == F.col("action")) & (any_object | (F.col("object_name") == F.col("used_object")))
    return holders.join(used, same, "left").groupBy(*grants.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_uses"), F.max("last").alias("last_used_at"))


def access_without_grant(permissions: DataFrame, principals: DataFrame, log: DataFrame, database: str = "listings_db") -> DataFrame:
    """Data access that succeeded in ``database`` though no grant covers it, or a denial forbids it.

    A permission covers an event by the rules of :func:`grant_usage`; CONTROL covers
    every action.  The owner, ``dbo``, may do everything; nobody may without a known
    name.  Events are summed up per principal, action and object first.
    """
    events = audit_events(log, database).filter("succeeded and not principal <=> 'dbo'")
    used = events.groupBy("principal", normalised_action().alias("action"), F.col("object_name").alias("used_object")).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )
    actions = F.when(F.col("permission") == "CONTROL", F.array(*map(F.lit, DATA_ACTIONS))).otherwise(F.array("permission"))
    rules = permissions.select("grantee_id", F.explode(actions).alias("permission"), "state", "class_desc", "object_name").distinct()
    names = reached_principals(principals).join(principals.select(F.col("principal_id").alias("who"), F.col("name").alias("holder")), "who")
    rules = rules.join(names.select(F.col("via").alias("grantee_id"), "holder").distinct(), "grantee_id")
    any_object = (F.col("class_desc") != "OBJECT_OR_COLUMN") | F.col("object_name").isNull() | F.col("used_object").isNull()
    covers = (F.col("holder") == F.col("principal")) & (F.col("permission") == F.col("action")) & (any_object | (F.col("object_name") == F.col("used_object")))
    judged = used.join(rules, covers, "left").groupBy(*used.columns).agg(
        F.coalesce(F.bool_or(F.col("state").isin("GRANT", "GRANT_WITH_GRANT_OPTION")), F.lit(False)).alias("granted"),
        F.coalesce(F.bool_or(F.col("state") == "DENY"), F.lit(False)).alias("denied"),
    )
    return judged.filter("denied or not granted").select("principal", "action", F.col("used_object").alias("object_name"), "denied", "n_events", "first_at", "last_at")


def write_bursts(events: DataFrame, threshold: int = 50, window: str = "10 minutes") -> DataFrame:
    """Principals with at least ``threshold`` data-changing events in a tumbling window."""
    writes = events.filter(F.col("principal").isNotNull() & normalised_action().isin(WRITE_ACTIONS))
    counted = writes.groupBy("principal", F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_writes")
    )
    return counted.filter(F.col("n_writes") >= threshold).select(
        "principal",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_writes",
    )


# Reference SQL of the access reports, over views named as the stored tables.
AUDIT_EVENTS_SQL = """
SELECT event_id, event_time, principal, database_name, action, object_name, succeeded FROM audit_log
WHERE database_name = 'listings_db' AND upper(trim(action)) IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE')
"""

PERMISSION_REPORT_SQL = """
SELECT q.name AS user_name, q.type AS user_type, p.permission, p.state, p.class_desc, p.object_name
FROM permissions p JOIN principals q ON p.grantee_id = q.principal_id
WHERE q.name = 'admin_user'
"""

AUDIT_ACTIVITY_DAILY_SQL = """
SELECT principal, upper(trim(action)) AS action, CAST(event_time AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE NOT succeeded) AS n_failed
FROM audit_log GROUP BY principal, upper(trim(action)), CAST(event_time AS DATE)
"""

ACCESS_WITHOUT_GRANT_SQL = """
WITH RECURSIVE reach AS (
  SELECT principal_id AS who, principal_id AS via FROM principals
  UNION SELECT r.who, q.principal_id FROM reach r JOIN (SELECT principal_id, unnest(role_ids) AS role FROM principals) m
    ON m.principal_id = r.via JOIN principals q ON q.principal_id = m.role
),
used AS (
  SELECT principal, upper(trim(action)) AS action, object_name, count(*) AS n_events, min(event_time) AS first_at, max(event_time) AS last_at
  FROM audit_log WHERE succeeded AND database_name = 'listings_db' AND principal IS DISTINCT FROM 'dbo'
    AND upper(trim(action)) IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE')
  GROUP BY ALL
),
rules AS (SELECT n.name, p.* FROM permissions p JOIN reach r ON r.via = p.grantee_id JOIN principals n ON n.principal_id = r.who),
judged AS (
  SELECT u.*, coalesce(bool_or(state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')), false) AS granted, coalesce(bool_or(state = 'DENY'), false) AS denied
  FROM used u LEFT JOIN rules r ON r.name = u.principal AND (r.permission = u.action OR r.permission = 'CONTROL')
    AND (r.class_desc <> 'OBJECT_OR_COLUMN' OR r.object_name IS NULL OR u.object_name IS NULL OR r.object_name = u.object_name)
  GROUP BY u.principal, u.action, u.object_name, n_events, first_at, last_at
)
SELECT principal, action, object_name, denied, n_events, first_at, last_at FROM judged WHERE denied OR NOT granted
"""
