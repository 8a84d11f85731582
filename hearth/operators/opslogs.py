"""Reports over the database operations logs: backups, scheduled jobs, their references."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.text import micros_between
from hearth.operators.ordered import day_bucket, running_count_in_order


def backup_history(sets: DataFrame, media: DataFrame, database: str = "listings_db") -> DataFrame:
    """Backup sets of one database, one row per file, with decoded type; newest first."""
    decoded = (
        F.when(F.col("type") == "D", "Full").when(F.col("type") == "I", "Differential").otherwise("Other")
    )
    return (
        sets.filter(F.col("database_name") == database)
        .join(media, "media_set_id")
        .select(
            "media_set_id",
            "started_at",
            "finished_at",
            decoded.alias("backup_type"),
            "database_name",
            "location",
            "position",
            F.col("name").alias("backupset_name"),
            "description",
        )
        .orderBy(F.col("started_at").desc())
    )


# Run status codes of the job history and their names.
RUN_STATUS = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled", 4: "In Progress"}


def job_history(jobs: DataFrame, runs: DataFrame, job_name: str = "Weekly Differential Backup") -> DataFrame:
    """Run rows of the named job with decoded status; newest date and time first."""
    status = F.lit(None).cast("string")
    for code in sorted(RUN_STATUS, reverse=True):
        status = F.when(F.col("run_status") == code, RUN_STATUS[code]).otherwise(status)
    return (
        jobs.filter(F.col("name") == job_name)
        .join(runs, "job_id")
        .select(
            F.col("name").alias("job_name"),
            "run_date",
            "run_time",
            status.alias("job_status"),
            "message",
        )
        .orderBy(F.col("run_date").desc(), F.col("run_time").desc())
    )


def expired_differentials(
    sets: DataFrame, as_of: dt.datetime = dt.datetime(2026, 12, 31), days: int = 30
) -> DataFrame:
    """Differential sets started before ``as_of`` minus ``days``; nothing is deleted."""
    cutoff = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz") - F.make_interval(days=F.lit(days))
    return sets.filter((F.col("type") == "I") & (F.col("started_at") < cutoff)).select(
        "media_set_id", "database_name", "started_at", "finished_at"
    )


def backup_chain_check(sets: DataFrame) -> DataFrame:
    """For each differential: the finished full backup of its database it restores onto, or NULL.

    The base is the latest finished full backup started strictly earlier;
    ties go to the largest set id.  This is an as-of join done in two
    levels so a busy database is not one task: within each (database, day)
    a running "last full" is carried along the day's rows in time order,
    and the last full of every earlier day comes from a table with one row
    per (database, day).
    """
    full = sets.filter((F.col("type") == "D") & F.col("finished_at").isNotNull())
    diff = sets.filter(F.col("type") == "I")
    # At one instant a differential sorts before any full backup, so only
    # strictly earlier fulls can be its base.
    events = full.select(
        "database_name", "started_at", F.lit(1).alias("_kind"), "media_set_id", F.col("media_set_id").alias("_full")
    ).unionByName(
        diff.select(
            "database_name", "started_at", F.lit(0).alias("_kind"), "media_set_id", F.lit(None).cast("bigint").alias("_full")
        )
    )
    events = events.withColumn("_day", F.to_date("started_at"))
    within = Window.partitionBy("database_name", "_day").orderBy("started_at", "_kind", "media_set_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    events = events.withColumn("_base_today", F.last("_full", ignorenulls=True).over(within))

    day_last = (
        full.withColumn("_day", F.to_date("started_at"))
        .groupBy("database_name", "_day")
        .agg(F.max(F.struct("started_at", "media_set_id")).alias("_m"))
    )
    full_days = day_last.select("database_name", "_day", F.col("_m.media_set_id").alias("_this_day_full"))
    diff_days = events.filter(F.col("_kind") == 0).select("database_name", "_day").distinct()
    days = full_days.join(diff_days, ["database_name", "_day"], "full")
    earlier_days = Window.partitionBy("database_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    filled = days.withColumn("_before", F.last("_this_day_full", ignorenulls=True).over(earlier_days))
    return (
        events.filter(F.col("_kind") == 0)
        .join(filled.select("database_name", "_day", "_before"), ["database_name", "_day"], "left")
        .select(
            "media_set_id",
            "database_name",
            "started_at",
            F.coalesce("_base_today", "_before").alias("base_media_set_id"),
        )
    )


def restore_plan(sets: DataFrame, media: DataFrame, to_time: dt.datetime = dt.datetime(2026, 12, 31)) -> DataFrame:
    """Per database, the backup files that bring it back to ``to_time``, in the order to restore them.

    First comes the latest full backup, then the latest differential made on it,
    then the log backups after these, up to the first that cannot be used.  A set is
    usable when it was finished by ``to_time`` and has a file.  Steps are counted
    day by day, so a database that logs every minute is not one task.
    """
    at = F.struct("started_at", "media_set_id")
    with_file = media.select("media_set_id", F.lit(True).alias("_file")).distinct()
    finished = F.coalesce(F.col("finished_at") <= F.lit(to_time.isoformat(" ")).cast("timestamp_ntz"), F.lit(False))
    known = sets.join(with_file, "media_set_id", "left").select(
        "media_set_id", "database_name", "type", "started_at", at.alias("_at"), (finished & F.col("_file").isNotNull()).alias("_usable")
    )
    full = known.filter("_usable and type = 'D'").groupBy("database_name").agg(F.max("_at").alias("_full"))
    bases = backup_chain_check(sets).select("media_set_id", "base_media_set_id")
    on_full = known.filter("_usable and type = 'I'").join(bases, "media_set_id").join(full, "database_name")
    differential = on_full.filter("base_media_set_id = _full.media_set_id").groupBy("database_name").agg(F.max("_at").alias("_differential"))
    start = full.join(differential, "database_name", "left").withColumn("_start", F.coalesce("_differential", "_full"))
    logs = known.filter("type = 'L'").join(start.select("database_name", "_start"), "database_name").filter("_at > _start")
    broken = logs.filter("not _usable").groupBy("database_name").agg(F.min("_at").alias("_broken"))
    logs = logs.join(broken, "database_name", "left").filter("_broken is null or _at < _broken").select("database_name", "type", "_at")
    first = start.select("database_name", F.explode(F.array(F.struct(F.lit("D").alias("type"), F.col("_full").alias("_at")), F.struct(F.lit("I").alias("type"), F.col("_differential").alias("_at")))).alias("s"))
    steps = first.select("database_name", "s.*").filter("_at is not null").unionByName(logs).select("database_name", "type", "_at.*").withColumn("_one", F.lit(True))
    numbered = running_count_in_order(steps, ["database_name"], ["started_at", "media_set_id"], "_one", day_bucket("started_at"), "step")
    return numbered.join(media.select("media_set_id", "location"), "media_set_id").select(
        "database_name", F.col("step").cast("int").alias("step"), "media_set_id", "type", "started_at", "location"
    )


def backup_duration_stats(sets: DataFrame) -> DataFrame:
    """Per database and type: sets, unfinished sets, mean and longest duration in seconds."""
    micros = micros_between("started_at", "finished_at")
    return sets.groupBy("database_name", "type").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.count_if(F.col("finished_at").isNull()).alias("n_unfinished"),
        (F.avg(micros) / F.lit(1e6)).alias("avg_seconds"),
        (F.max(micros) / F.lit(1e6)).alias("max_seconds"),
    )


def job_failure_summary(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job and month (yyyymm): runs, failed runs and the failure rate."""
    return (
        jobs.join(runs, "job_id")
        .withColumn("month", (F.col("run_date") / 100).cast("int"))
        .groupBy("job_id", F.col("name").alias("job_name"), "month")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_if(F.col("run_status") == 0).alias("n_failed"),
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_runs"))
        .select("job_id", "job_name", "month", "n_runs", "n_failed", "failure_rate")
    )


def orphan_references(
    jobs: DataFrame,
    runs: DataFrame,
    principals: DataFrame,
    permissions: DataFrame,
    sets: DataFrame,
    media: DataFrame,
) -> DataFrame:
    """Counts of log rows whose reference points at nothing, one row per check, zeros included."""
    principal_ids = principals.select(F.col("principal_id").alias("_id")).distinct()

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("check_name"), "n_rows")

    members = principals.select(F.explode("role_ids").alias("_id")).filter(F.col("_id").isNotNull())
    checks = [
        count("job_runs.job_id", runs.join(jobs.select("job_id").distinct(), "job_id", "left_anti")),
        count(
            "permissions.grantee_id",
            permissions.join(principal_ids, F.col("grantee_id") == F.col("_id"), "left_anti"),
        ),
        count("principals.role_ids", members.join(principal_ids, "_id", "left_anti")),
        count("backup_sets.media", sets.join(media.select("media_set_id").distinct(), "media_set_id", "left_anti")),
        count(
            "backup_media.media_set_id",
            media.join(sets.select("media_set_id").distinct(), "media_set_id", "left_anti"),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def job_failure_streaks(runs: DataFrame, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive failed positions per job.

    A position is a (run_date, run_time, step_id) of a job; it failed only
    if every row at it has status 0.  Consecutive failed positions share
    the count of non-failed positions before them, which numbers the
    streaks without a per-job sequential scan.
    """
    positions = runs.groupBy("job_id", "run_date", "run_time", "step_id").agg(
        F.min((F.col("run_status") == 0).cast("int")).alias("_all_failed")
    )
    positions = positions.withColumn("_ok", F.col("_all_failed") == 0)
    order = ["run_date", "run_time", "step_id"]
    numbered = running_count_in_order(
        positions, ["job_id"], order, "_ok", (F.col("run_date") / 100).cast("int"), "_island"
    )
    failed = numbered.filter(~F.col("_ok"))
    streaks = failed.groupBy("job_id", "_island").agg(
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
        F.count(F.lit(1)).alias("n_failed"),
    )
    return streaks.filter(F.col("n_failed") >= min_len).select(
        "job_id",
        F.col("_first.run_date").alias("first_run_date"),
        F.col("_first.run_time").alias("first_run_time"),
        F.col("_last.run_date").alias("last_run_date"),
        F.col("_last.run_time").alias("last_run_time"),
        "n_failed",
    )


# Reference SQL of the operations-log reports, over views named as the stored tables.
BACKUP_HISTORY_SQL = """
SELECT s.media_set_id, s.started_at, s.finished_at,
       CASE WHEN s.type = 'D' THEN 'Full' WHEN s.type = 'I' THEN 'Differential' ELSE 'Other' END AS backup_type,
       s.database_name, m.location, s.position, s.name AS backupset_name, s.description
FROM backup_sets s JOIN backup_media m ON s.media_set_id = m.media_set_id
WHERE s.database_name = 'listings_db'
ORDER BY s.started_at DESC
"""

JOB_HISTORY_SQL = """
SELECT j.name AS job_name, r.run_date, r.run_time,
       CASE r.run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
            WHEN 3 THEN 'Canceled' WHEN 4 THEN 'In Progress' END AS job_status,
       r.message
FROM agent_jobs j JOIN job_runs r ON j.job_id = r.job_id
WHERE j.name = 'Weekly Differential Backup'
ORDER BY r.run_date DESC, r.run_time DESC
"""

EXPIRED_DIFFERENTIALS_SQL = """
SELECT media_set_id, database_name, started_at, finished_at FROM backup_sets
WHERE type = 'I' AND started_at < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 30 DAY
"""

BACKUP_DURATION_STATS_SQL = """
SELECT database_name, type, count(*) AS n_sets, count(*) FILTER (WHERE finished_at IS NULL) AS n_unfinished,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM backup_sets GROUP BY database_name, type
"""

JOB_FAILURE_SUMMARY_SQL = """
SELECT j.job_id, j.name AS job_name, CAST(r.run_date // 100 AS INTEGER) AS month, count(*) AS n_runs,
       count(*) FILTER (WHERE r.run_status = 0) AS n_failed,
       count(*) FILTER (WHERE r.run_status = 0) / count(*) AS failure_rate
FROM agent_jobs j JOIN job_runs r ON j.job_id = r.job_id
GROUP BY j.job_id, j.name, r.run_date // 100
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'job_runs.job_id' AS check_name, count(*) AS n_rows FROM job_runs r
  WHERE NOT EXISTS (SELECT 1 FROM agent_jobs j WHERE j.job_id = r.job_id)
UNION ALL SELECT 'permissions.grantee_id', count(*) FROM permissions p
  WHERE NOT EXISTS (SELECT 1 FROM principals q WHERE q.principal_id = p.grantee_id)
UNION ALL SELECT 'principals.role_ids', count(*) FROM (SELECT unnest(role_ids) AS id FROM principals) m
  WHERE m.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM principals q WHERE q.principal_id = m.id)
UNION ALL SELECT 'backup_sets.media', count(*) FROM backup_sets s
  WHERE NOT EXISTS (SELECT 1 FROM backup_media m WHERE m.media_set_id = s.media_set_id)
UNION ALL SELECT 'backup_media.media_set_id', count(*) FROM backup_media m
  WHERE NOT EXISTS (SELECT 1 FROM backup_sets s WHERE s.media_set_id = m.media_set_id)
"""

RESTORE_PLAN_SQL = """
WITH s AS (
  SELECT *, coalesce(finished_at <= TIMESTAMP '2026-12-31 00:00:00', false) AND media_set_id IN (SELECT media_set_id FROM backup_media) AS usable
  FROM backup_sets
),
d AS (SELECT DISTINCT ON (database_name) * FROM s WHERE usable AND type = 'D' ORDER BY database_name, started_at DESC, media_set_id DESC),
based AS (
  SELECT i.*, (SELECT f.media_set_id FROM s f WHERE f.type = 'D' AND f.finished_at IS NOT NULL AND f.database_name = i.database_name
               AND f.started_at < i.started_at ORDER BY f.started_at DESC, f.media_set_id DESC LIMIT 1) AS base
  FROM s i WHERE i.usable AND i.type = 'I'
),
i AS (SELECT DISTINCT ON (b.database_name) b.* FROM based b JOIN d ON b.base = d.media_set_id ORDER BY b.database_name, b.started_at DESC, b.media_set_id DESC),
head AS (SELECT * FROM d UNION ALL SELECT * EXCLUDE (base) FROM i),
last AS (SELECT database_name, max((started_at, media_set_id)) AS at FROM head GROUP BY database_name),
l AS (SELECT s.*, bool_and(usable) OVER (PARTITION BY database_name ORDER BY s.started_at, s.media_set_id) AS unbroken
      FROM s JOIN last USING (database_name) WHERE type = 'L' AND (s.started_at, s.media_set_id) > last.at),
steps AS (SELECT * FROM head UNION ALL SELECT * EXCLUDE (unbroken) FROM l WHERE unbroken),
n AS (SELECT *, row_number() OVER (PARTITION BY database_name ORDER BY started_at, media_set_id) AS step FROM steps)
SELECT database_name, CAST(step AS INTEGER) AS step, media_set_id, type, started_at, location FROM n JOIN backup_media USING (media_set_id)
"""
