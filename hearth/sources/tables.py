"""Typed readers for the stored input tables.

Every table is read with an explicit schema, so a job never pays for schema
inference and a file written with a drifted type fails loudly at the scan
instead of deep inside a plan.  Column pruning and filter pushdown still
reach the Parquet scan because the read stays a plain ``spark.read``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of each stored table, in file column order.
TABLE_SCHEMAS: dict[str, str] = {
    "search_urls": "search_id int, market string, url_template string, max_pages int",
    "page_fetches": (
        "fetch_id bigint, crawl_id bigint, search_id int, page int, url string, "
        "fetched_at timestamp_ntz, status int, html string"
    ),
    "raw_listings": (
        "seq bigint, batch_id bigint, crawled_at timestamp_ntz, price string, "
        "address string, details string, links string"
    ),
    "detail_pages": "links string, fetched_at timestamp_ntz, status int, html string",
    "geocode_cache": (
        "full_address string, latitude double, longitude double, "
        "looked_up_at timestamp_ntz, match_quality string"
    ),
    "backup_sets": (
        "media_set_id bigint, database_name string, type string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, position int, name string, description string"
    ),
    "backup_media": "media_set_id bigint, location string",
    "agent_jobs": "job_id bigint, name string",
    "job_runs": (
        "job_id bigint, step_id int, run_date int, run_time int, run_duration int, "
        "run_status int, message string"
    ),
    "audit_log": (
        "event_id bigint, event_time timestamp_ntz, principal string, database_name string, "
        "action string, object_name string, statement string, succeeded boolean, session_id int"
    ),
    "principals": "principal_id bigint, name string, type string, role_ids array<bigint>",
    "permissions": (
        "grantee_id bigint, permission string, state string, class_desc string, object_name string"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, in the splits it is stored in."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a stored table as a streaming source with its declared schema.

    A table may be one Parquet file or a folder of them; a folder is
    streamed as new files arrive, and a single file is served through a
    glob on its own name under its folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if not _is_dir(spark, path):
        reader = reader.option("basePath", root.rstrip("/"))
        path = path + "*"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
