"""Table snapshots: full copies, cumulative differentials and a manifest of both.

A full copy goes to a folder no earlier snapshot used, so copies are never
overwritten; a differential lists the rows added and removed since the
last full copy (never since another differential), with multiplicity.
The manifest is an append-only table of one row per snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import path_exists

MANIFEST_SCHEMA = (
    "snapshot_id bigint, table_name string, taken_at timestamp_ntz, type string, location string, n_rows bigint"
)


class SnapshotStore:
    """Snapshots of tables under ``root``, with a manifest at ``root/manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def manifest(self) -> DataFrame:
        if not path_exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def _record(self, table_name: str, taken_at: dt.datetime, kind: str, copies: list[tuple[str, int]]) -> DataFrame:
        """Enter snapshots, each with its location and number of rows; returns their manifest rows."""
        last = self.manifest().agg(F.coalesce(F.max("snapshot_id"), F.lit(0))).first()[0]
        rows = self.spark.createDataFrame(
            [(int(last) + i, table_name, taken_at, kind, location, int(n)) for i, (location, n) in enumerate(copies, 1)], MANIFEST_SCHEMA
        )
        rows.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return rows

    def _fresh(self, table_name: str, kind: str) -> str:
        return f"{self.root}/{table_name}/{kind}-{uuid.uuid4().hex}"

    def full(self, df: DataFrame, table_name: str, taken_at: dt.datetime) -> DataFrame:
        """Copy every row of ``df`` to a new location and record it; returns the manifest row."""
        location = self._fresh(table_name, "full")
        df.write.mode("errorifexists").parquet(location)
        n_rows = self.spark.read.parquet(location).count()
        return self._record(table_name, taken_at, "D", [(location, n_rows)])

    def last_full(self, table_name: str) -> DataFrame:
        """The rows of the latest full copy of ``table_name``."""
        latest = (
            self.manifest()
            .filter((F.col("table_name") == table_name) & (F.col("type") == "D"))
            .orderBy(F.col("snapshot_id").desc())
            .first()
        )
        if latest is None:
            raise ValueError(f"no full snapshot of {table_name}")
        return self.spark.read.parquet(latest.location)

    def differential(self, current: DataFrame, table_name: str, taken_at: dt.datetime) -> DataFrame:
        """Write the rows added and removed since the last full copy and record it; returns the rows."""
        base = self.last_full(table_name)
        diff = snapshot_diff(base, current)
        location = self._fresh(table_name, "diff")
        diff.write.mode("errorifexists").parquet(location)
        written = self.spark.read.schema(diff.schema).parquet(location)
        self._record(table_name, taken_at, "I", [(location, written.count())])
        return written

    def differentials(self, history: DataFrame, version: str, versions: list[int], table_name: str, taken_at: dt.datetime) -> dict[int, int]:
        """Write a differential against the last full copy for each of ``versions``; returns their snapshot ids.

        ``history`` holds the table's rows with the ``version`` that brought them; a
        row is part of that version and of all later ones.  Each differential is
        cumulative and stands alone.  The table and its full copy are compared once,
        however many versions there are.
        """
        if not versions:
            return {}
        cols = [c for c in history.columns if c != version]
        base = self.last_full(table_name).select(*cols, F.lit(None).cast("long").alias("_since"))
        rows = history.select(*cols, F.col(version).cast("long").alias("_since")).unionByName(base)
        counted = rows.groupBy(*cols).agg(F.count_if(F.col("_since").isNull()).alias("_held"), F.collect_list("_since").alias("_since"))
        moved = counted.filter((F.size("_since") != F.col("_held")) | (F.array_max("_since") > min(versions)))
        steps = self.spark.createDataFrame([(v,) for v in versions], "_version long")
        beyond = F.size(F.filter("_since", lambda since: since <= F.col("_version"))) - F.col("_held")
        diff = (
            moved.join(F.broadcast(steps))
            .withColumn("_beyond", beyond)
            .filter("_beyond <> 0")
            .select(*cols, F.when(F.col("_beyond") > 0, "added").otherwise("removed").alias("change"), "_version", F.explode(F.sequence(F.lit(1), F.abs("_beyond"))))
            .drop("col")
        )
        location = self._fresh(table_name, "diff")
        diff.hint("rebalance", F.col("_version")).write.partitionBy("_version").parquet(location)
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in diff.schema)}"
        sizes = dict(self.spark.read.schema(schema).parquet(location).groupBy("_version").count().collect())
        self._record(table_name, taken_at, "I", [(f"{location}/_version={v}", sizes.get(v, 0)) for v in versions])
        last = self.last_id(table_name)
        return {v: last - len(versions) + i for i, v in enumerate(versions, 1)}

    def restore(self, table_name: str, snapshot_id: int) -> DataFrame:
        """The table as it stood at a snapshot, from the stored copies alone, written to a new location.

        A full copy restores itself; a differential is applied to the last full
        copy before it.
        """
        rows = self.manifest().filter((F.col("table_name") == table_name) & (F.col("snapshot_id") <= snapshot_id))
        wanted = rows.filter(F.col("snapshot_id") == snapshot_id).first()
        full = rows.filter(F.col("type") == "D").orderBy(F.desc("snapshot_id")).first()
        if wanted is None or full is None:
            raise ValueError(f"snapshot {snapshot_id} of {table_name} cannot be restored")
        table = self.spark.read.parquet(full.location)
        if wanted.type == "I" and wanted.n_rows:
            changes = self.spark.read.parquet(wanted.location)
            added, removed = (changes.filter(F.col("change") == kind).select(*table.columns) for kind in ("added", "removed"))
            table = table.exceptAll(removed).unionByName(added)
        location = self._fresh(table_name, "restored")
        table.write.mode("errorifexists").parquet(location)
        return self.spark.read.schema(table.schema).parquet(location)

    def last_id(self, table_name: str) -> int:
        """The id of the latest snapshot of a table."""
        return self.manifest().filter(F.col("table_name") == table_name).agg(F.max("snapshot_id")).first()[0]


def snapshot_diff(base: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``current`` beyond their count in ``base`` ('added') and the reverse ('removed')."""
    cols = current.columns
    added = current.select(*cols).exceptAll(base.select(*cols)).withColumn("change", F.lit("added"))
    removed = base.select(*cols).exceptAll(current.select(*cols)).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)
