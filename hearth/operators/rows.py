"""Row-level helpers shared by the crawl and report jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int, order_by: list[str | Column], required: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by``, then those with NULL in ``required`` dropped.

    The cut comes first, so fewer than ``n`` rows may remain.  ``order_by``
    must be a total order for a defined result.  Spark plans the sort and
    limit as a per-partition top-``n`` followed by one merge of at most
    ``n`` rows per partition.
    """
    out = df.orderBy(*order_by).limit(n)
    for c in required:
        out = out.filter(F.col(c).isNotNull())
    return out


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union of listing batches by column name; duplicates are kept."""
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)
