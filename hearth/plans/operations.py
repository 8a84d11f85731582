"""Runnable reports over the operations logs: backups, jobs, audit and permissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import access as A
from hearth.operators import opslogs as O
from hearth.sources.tables import read_table


def backup_history(spark: SparkSession, root: str, database: str = "listings_db") -> DataFrame:
    """Backup history of one database with decoded type and file location."""
    return O.backup_history(read_table(spark, root, "backup_sets"), read_table(spark, root, "backup_media"), database)


def job_history(spark: SparkSession, root: str, job_name: str = "Weekly Differential Backup") -> DataFrame:
    """Run history of the weekly differential backup job."""
    return O.job_history(read_table(spark, root, "agent_jobs"), read_table(spark, root, "job_runs"), job_name)


def expired_differentials(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 12, 31), days: int = 30
) -> DataFrame:
    """Differential backups past the retention period; nothing is deleted."""
    return O.expired_differentials(read_table(spark, root, "backup_sets"), as_of, days)


def backup_chain_check(spark: SparkSession, root: str) -> DataFrame:
    """The full backup each differential restores onto."""
    return O.backup_chain_check(read_table(spark, root, "backup_sets"))


def restore_plan(spark: SparkSession, root: str, to_time: dt.datetime = dt.datetime(2026, 12, 31)) -> DataFrame:
    """The backup files that bring each database back to ``to_time``, in order."""
    return O.restore_plan(read_table(spark, root, "backup_sets"), read_table(spark, root, "backup_media"), to_time)


def backup_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Backup counts and durations per database and type."""
    return O.backup_duration_stats(read_table(spark, root, "backup_sets"))


def job_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly runs, failures and failure rate per job."""
    return O.job_failure_summary(read_table(spark, root, "agent_jobs"), read_table(spark, root, "job_runs"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references across the operations logs."""
    t = {n: read_table(spark, root, n) for n in ("agent_jobs", "job_runs", "principals", "permissions", "backup_sets", "backup_media")}
    return O.orphan_references(
        t["agent_jobs"], t["job_runs"], t["principals"], t["permissions"], t["backup_sets"], t["backup_media"]
    )


def audit_events(spark: SparkSession, root: str, database: str = "listings_db") -> DataFrame:
    """Data-access and execute events of one database."""
    return A.audit_events(read_table(spark, root, "audit_log"), database)


def permission_report(spark: SparkSession, root: str, name: str = "admin_user") -> DataFrame:
    """One principal's direct permissions."""
    return A.permission_report(read_table(spark, root, "permissions"), read_table(spark, root, "principals"), name)


def audit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily audit events per principal and normalised action."""
    return A.audit_activity_daily(read_table(spark, root, "audit_log"))


def audit_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per principal split by inactivity gaps."""
    return A.audit_sessions(read_table(spark, root, "audit_log"), dt.timedelta(minutes=gap_minutes))


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Direct and inherited permissions of every user and group."""
    return A.effective_permissions(read_table(spark, root, "principals"), read_table(spark, root, "permissions"))


def grant_usage(spark: SparkSession, root: str, database: str = "listings_db") -> DataFrame:
    """How often each granted data permission was really used."""
    return A.grant_usage(*(read_table(spark, root, t) for t in ("permissions", "principals", "audit_log")), database)


def access_without_grant(spark: SparkSession, root: str, database: str = "listings_db") -> DataFrame:
    """Data access that succeeded without a permission, or against a denial."""
    return A.access_without_grant(*(read_table(spark, root, t) for t in ("permissions", "principals", "audit_log")), database)
