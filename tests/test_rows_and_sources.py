"""Row helpers and source readers on small frames built here."""

from __future__ import annotations

import tempfile

import pytest

from hearth.operators.rows import first_rows, union_batches
from hearth.sources.io import read_source


def test_first_rows_cuts_before_dropping_nulls(spark):
    df = spark.createDataFrame(
        [(5, "e"), (1, None), (3, "c"), (2, "b"), (4, None), (6, "f")], "seq bigint, links string"
    )
    got = [tuple(r) for r in first_rows(df, 4, ["seq"], required=("links",)).collect()]
    assert sorted(got) == [(2, "b"), (3, "c")]
    assert first_rows(df, 10, ["seq"]).count() == 6
    assert first_rows(df, 0, ["seq"]).count() == 0


def test_union_batches_keeps_duplicates_and_matches_by_name(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "price string, links string")
    b = spark.createDataFrame([("x", "1"), (None, None)], "links string, price string")
    got = sorted(((r.price, r.links) for r in union_batches(a, b).collect()), key=str)
    assert got == sorted([(None, None), ("1", "x"), ("1", "x"), ("1", "x")], key=str)
    with pytest.raises(ValueError):
        union_batches()


def test_read_source_path_query_and_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string")
    path = tempfile.mkdtemp(prefix="src-", dir="/tmp") + "/t"
    df.write.parquet(path)
    assert sorted(tuple(r) for r in read_source(spark, path=path, schema="id bigint, v string").collect()) == [
        (1, "a"),
        (2, None),
    ]
    read_source(spark, path=path).createOrReplaceTempView("src_t")
    assert read_source(spark, "src_t").count() == 2
    assert read_source(spark, query="SELECT max(id) AS m FROM src_t").first().m == 2
    with pytest.raises(ValueError):
        read_source(spark)
    with pytest.raises(ValueError):
        read_source(spark, jdbc_url="jdbc:none://nowhere")
