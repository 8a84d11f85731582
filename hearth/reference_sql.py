"""Reference SQL of the queries, gathered from the modules that define them."""

from hearth.operators.access import ACCESS_WITHOUT_GRANT_SQL, AUDIT_ACTIVITY_DAILY_SQL, AUDIT_EVENTS_SQL, PERMISSION_REPORT_SQL
from hearth.operators.clean import (
    CLEAN_STAGING_SQL,
    CLEANING_REJECTS_SQL,
    DEDUP_LISTINGS_SQL,
    PARSE_LISTING_FIELDS_SQL,
    PARSE_ROOM_DETAILS_SQL,
)
from hearth.operators.crawl import GATE_FETCHES_SQL, PAGE_URL_GRID_SQL
from hearth.operators.geo import GEO_SQL
from hearth.operators.history import HISTORY_SQL
from hearth.operators.model import MODEL_SQL
from hearth.operators.opslogs import (
    BACKUP_DURATION_STATS_SQL,
    BACKUP_HISTORY_SQL,
    EXPIRED_DIFFERENTIALS_SQL,
    JOB_FAILURE_SUMMARY_SQL,
    JOB_HISTORY_SQL,
    ORPHAN_REFERENCES_SQL,
    RESTORE_PLAN_SQL,
)
from hearth.operators.reports import REPORTS_SQL
from hearth.operators.supply import MARKET_SUPPLY_SQL, RELISTED_HOUSES_SQL

ORACLE_SQL = {
    "parse_listing_fields": PARSE_LISTING_FIELDS_SQL,
    "parse_room_details": PARSE_ROOM_DETAILS_SQL,
    "dedup_listings": DEDUP_LISTINGS_SQL,
    "clean_staging": CLEAN_STAGING_SQL,
    "cleaning_rejects": CLEANING_REJECTS_SQL,
    **{k: v for k, v in MODEL_SQL.items() if not k.startswith("_")},
    **REPORTS_SQL,
    **HISTORY_SQL,
    **GEO_SQL,
    "page_url_grid": PAGE_URL_GRID_SQL,
    "gate_fetches": GATE_FETCHES_SQL,
    "backup_history": BACKUP_HISTORY_SQL,
    "job_history": JOB_HISTORY_SQL,
    "expired_differentials": EXPIRED_DIFFERENTIALS_SQL,
    "backup_duration_stats": BACKUP_DURATION_STATS_SQL,
    "job_failure_summary": JOB_FAILURE_SUMMARY_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "audit_events": AUDIT_EVENTS_SQL,
    "permission_report": PERMISSION_REPORT_SQL,
    "audit_activity_daily": AUDIT_ACTIVITY_DAILY_SQL,
    "access_without_grant": ACCESS_WITHOUT_GRANT_SQL,
    "restore_plan": RESTORE_PLAN_SQL,
    "relisted_houses": RELISTED_HOUSES_SQL,
    "market_supply": MARKET_SUPPLY_SQL,
}
