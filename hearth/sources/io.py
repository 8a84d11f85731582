"""Reading a source table: a database table over JDBC, a Parquet folder, or a catalog table.

A JDBC read is split into ``num_partitions`` range queries on a numeric
column, so each executor pulls its own slice instead of one connection
pulling the whole table through one task.  When the bounds are not given
they come from one ``min``/``max`` query run by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(
    spark: SparkSession,
    table: str | None = None,
    *,
    path: str | None = None,
    schema: str | None = None,
    query: str | None = None,
    jdbc_url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One source as a DataFrame.

    * ``jdbc_url`` with ``table`` (or ``query``): a database read, partitioned
      on ``partition_column`` when given.
    * ``path``: a Parquet folder, read with ``schema`` when given.
    * ``query`` alone: Spark SQL over registered tables.
    * ``table`` alone: a catalog table.
    """
    if jdbc_url is not None:
        if (table is None) == (query is None):
            raise ValueError("a JDBC read needs exactly one of table or query")
        source = table if table is not None else f"({query}) src"
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("fetchsize", str(fetch_size))
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if partition_column is None:
            return reader.option("dbtable", source).load()
        if lower_bound is None or upper_bound is None:
            bounds = (
                reader.option(
                    "dbtable",
                    f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) b",
                )
                .load()
                .first()
            )
            if bounds is None or bounds["lo"] is None:
                return reader.option("dbtable", source).load()
            lower_bound, upper_bound = int(bounds["lo"]), int(bounds["hi"])
        return (
            reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound + 1))
            .option("numPartitions", str(num_partitions))
            .load()
        )
    if path is not None:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    if query is not None:
        return spark.sql(query)
    if table is not None:
        return spark.table(table)
    raise ValueError("name a table, a path, a query or a JDBC url")
