"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors are posted to the lists of their nearest centroids; one that lies near a
boundary is posted to several.  Centroids are searched through an in-memory
neighbour graph.  A query reads the lists whose centroids are not much further away
than its nearest one.  How much further is settled for each table: some of its queries
are compared with every vector, which tells what ratio of distances reaches the wanted
share of the true neighbours.  The nearest few lists are read first; from all others
only vectors that beat what was found there come back.  Inner products become distances
by one more coordinate that gives every vector the same length.

Equal vectors are searched once: of each, the smallest ids are all that any
result can show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.exchange import stored

SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 8192
LINKS = 24
COPIES = 4
BOUNDARY = 1.1
BLOCK = 8192
FIRST_LISTS = 8  # that a query reads before all others
TRIED = 256  # queries that are compared with every vector


class Centroids:
    """Centroids of posting lists with the graph that searches them."""

    def __init__(self, points: np.ndarray, longest: float):
        self.points, self.longest = points.astype(np.float32), longest
        count = len(points)
        links = min(LINKS, count)
        near = np.concatenate([np.argpartition(self._distance(self.points[i : i + 512], None), links - 1, 1)[:, :links] for i in range(0, count, 512)])
        far = np.random.default_rng(3).integers(0, count, (count, links // 2 + 1))
        self.links = np.concatenate((near, far), 1)

    def _distance(self, x: np.ndarray, of: np.ndarray | None) -> np.ndarray:
        """Squared distances from each x to all centroids, or to those numbered in its row of `of`."""
        product = x @ self.points.T if of is None else np.einsum("ij,ikj->ik", x, self.points[of])
        norms = (self.points**2).sum(1)
        return np.maximum((x**2).sum(1)[:, None] + (norms if of is None else norms[of]) - 2 * product, 0)

    def lifted(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with their extra coordinate: what is missing to the longest one, and nothing for queries, which get its length."""
        norm = np.linalg.norm(x, axis=1)
        if query:
            return np.column_stack((x * (self.longest / norm)[:, None], np.zeros(len(x)))).astype(np.float32)
        return np.column_stack((x, np.sqrt(np.maximum(self.longest**2 - norm**2, 0)))).astype(np.float32)

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest centroids of each x and their distances, nearest first.

        A few are found by best-first steps through the graph; where those would see most centroids, all are compared.
        """
        width, rows = min(width, len(self.points)), np.arange(len(x))
        if width * LINKS >= len(self.points):
            distance = self._distance(x, None)
            found = np.argpartition(distance, width - 1, 1)[:, :width]
            found = np.take_along_axis(found, np.lexsort((found, np.take_along_axis(distance, found, 1))), 1)
            return found, np.sqrt(np.take_along_axis(distance, found, 1))
        entry = np.linspace(0, len(self.points) - 1, min(8, len(self.points))).astype(np.int64)
        seen = np.zeros((len(x), len(self.points)), bool)
        seen[:, entry] = True
        found = np.tile(entry, (len(x), 1))
        distance, opened = self._distance(x, found), np.zeros(found.shape, bool)
        active = rows
        while len(active):
            best = np.where(opened[active], np.inf, distance[active]).argmin(1)
            going = ~opened[active, best]
            active, best = active[going], best[going]
            opened[active, best] = True
            near = self.links[found[active, best]]
            new = ~np.take_along_axis(seen[active], near, 1)
            seen[active[:, None], near] = True
            far = np.full((len(x), near.shape[1]), np.inf)
            far[active] = np.where(new, self._distance(x[active], near), np.inf)
            ids = np.zeros(far.shape, np.int64)
            ids[active] = near
            found, distance = np.concatenate((found, ids), 1), np.concatenate((distance, far), 1)
            opened = np.concatenate((opened, np.isinf(far)), 1)
            order = np.lexsort((found, distance))
            found, distance, opened = (np.take_along_axis(a, order, 1) for a in (found, distance, opened))
            twice = np.zeros(found.shape, bool)
            twice[:, 1:] = (found[:, 1:] == found[:, :-1]) & np.isfinite(distance[:, 1:])
            distance[twice], opened[twice] = np.inf, True
            keep = max(width, len(entry))
            found, distance, opened = found[:, :keep], distance[:, :keep], opened[:, :keep]
        return found[:, :width], np.sqrt(distance[:, :width])


def _balanced(x: np.ndarray, most: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Cut points into clusters of at most `most` by splitting them again and again; equal points are cut anyhow."""
    if len(x) <= most:
        return [x.mean(0)]
    parts = min(16, -(-len(x) // most))
    centre = x[rng.choice(len(x), parts, replace=False)]
    for _ in range(8):
        own = ((centre**2).sum(1) - 2 * x @ centre.T).argmin(1)
        centre = np.stack([x[own == i].mean(0) if (own == i).any() else x[rng.integers(len(x))] for i in range(parts)])
    if np.bincount(own, minlength=parts).max() == len(x):
        return [x.mean(0)]
    return [c for i in range(parts) if (own == i).any() for c in _balanced(x[own == i], most, rng)]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.values if isinstance(column, pa.ListArray) else column.flatten(), np.float64)[column.offsets[0].as_py() : column.offsets[-1].as_py()].reshape(len(column), -1)


def _best(score: np.ndarray, most: int) -> np.ndarray:
    """Columns of the `most` highest scores of each row, highest first, ties to the earlier column."""
    if score.shape[1] <= most:
        return np.argsort(-score, axis=1, kind="stable")
    best = np.sort(np.argpartition(-score, most - 1, axis=1)[:, :most], axis=1)
    least = np.take_along_axis(score, best, 1).min(1, keepdims=True)
    tied = np.flatnonzero((score >= least).sum(1) > most)
    best = np.take_along_axis(best, np.argsort(-np.take_along_axis(score, best, 1), axis=1, kind="stable"), 1)
    best[tied] = np.argsort(-score[tied], axis=1, kind="stable")[:, :most]
    return best


def distance_ratio(points: DataFrame, queries: DataFrame, posts: DataFrame, index: Centroids, k: int, recall: float) -> float:
    """How many times as far as its nearest list a query must look to find the share `recall` of its true neighbours.

    Measured on up to `TRIED` of the queries, against all points.
    """
    some = queries.select("point").distinct().orderBy(F.xxhash64("point"), "point").limit(TRIED)
    tried = points.join(F.broadcast(some), "point").select("point", "embedding").toArrow()
    if not tried.num_rows:
        return 1.0
    ids, x = tried.column("point").to_numpy(), _matrix(tried.column("embedding").combine_chunks())
    sent = points.sparkSession.sparkContext.broadcast((ids, x))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = sent.value
        for batch in batches:
            if batch.num_rows:
                score = x @ _matrix(batch.column("embedding")).T
                best = _best(score, k + 1)
                columns = np.repeat(ids, best.shape[1]), batch.column("point").to_numpy()[best].ravel(), np.take_along_axis(score, best, 1).ravel()
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["asked", "point", "score"])

    found = points.select("point", "embedding").mapInArrow(compare, "asked long, point long, score double").where("asked <> point")
    order = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "point"))
    true = found.withColumn("n", order).where(F.col("n") <= k).select("asked", "point")
    held = posts.select("point", "list").join(F.broadcast(true), "point").groupBy("asked", "point").agg(F.collect_list("list").alias("lists")).toArrow()
    if not held.num_rows:
        return 1.0
    lists, distance = index.search(index.lifted(x, query=True), len(index.points))
    ratio = np.take_along_axis(distance, np.argsort(lists, axis=1), 1) / np.maximum(distance[:, :1], 1e-9)
    row = dict(zip(ids.tolist(), ratio))
    needed = [row[asked][lists].min() for asked, lists in zip(held.column("asked").to_pylist(), held.column("lists").to_pylist())]
    return float(np.quantile(needed, recall, method="inverted_cdf")) * (1 + 1e-6)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """For each query row the `k` rows with the largest inner product among those found, itself excluded.

    `vectors` has vec_id and embedding; rows that hold nulls, non-finite numbers
    or only zeros take no part, nor do those of another length than most; repeated
    rows count once.  Returns query_id,
    rank from 1, vec_id and score (in double precision), ties to the smaller id.

    Centroids are fitted on about `SAMPLE` distinct vectors; every vector is
    indexed.  A query reads the lists within the `distance_ratio` that finds the share
    `recall` of the true neighbours.
    """
    spark = vectors.sparkSession
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable)
    if lengths := rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first():
        rows = rows.where(F.size("embedding") == lengths.length)
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kept = rows.distinct().withColumn("n", order).where(F.col("n") <= k + 1)
    points = stored(kept.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    queries = stored(rows.where(is_query).distinct().join(points.select("embedding", "point"), "embedding").select("vec_id", "point"), "queries")

    number, longest = points.agg(F.count("*"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))).first()
    if not number:
        return rows.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score").limit(0)
    sample = points.select("embedding").where(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / number) * (1 << 30))).toArrow()
    x = _matrix(sample.column(0).combine_chunks()) if sample.num_rows else np.array([points.first()["embedding"]], float)
    x = np.column_stack((x, np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))))
    share = max(LIST_SIZE, number / MOST_LISTS) * len(x) / number
    index = spark.sparkContext.broadcast(Centroids(np.stack(_balanced(x, max(1, int(share)), np.random.default_rng(1))), longest))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1024):
                batch = whole.slice(begin, 1024)
                x = index.value.lifted(_matrix(batch.column("embedding")), query=False)
                found, distance = index.value.search(x, 16)
                chosen = np.zeros(found.shape, bool)
                chosen[:, 0] = True
                for j in range(1, found.shape[1]):
                    apart = np.linalg.norm(index.value.points[found[:, :j]] - index.value.points[found[:, j]][:, None], axis=2)
                    hidden = (chosen[:, :j] & (apart < distance[:, j, None] * 0.7)).any(1)
                    chosen[:, j] = (distance[:, j] <= BOUNDARY * distance[:, 0]) & ~hidden & (chosen.sum(1) < COPIES)
                row, at = np.nonzero(chosen)
                yield _posted(batch, row, found[row, at])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                x, width = index.value.lifted(_matrix(batch.column("embedding")), query=True), 2 * FIRST_LISTS
                found, distance = index.value.search(x, width)
                while width < len(index.value.points) and (distance[:, -1] <= ratio * distance[:, 0]).any():
                    width *= 2
                    found, distance = index.value.search(x, width)
                row, at = np.nonzero(distance <= np.maximum(ratio * distance[:, :1], distance[:, :1]))
                posted = _posted(batch, row, found[row, at])
                yield pa.RecordBatch.from_arrays([*posted.columns, pa.array(at < FIRST_LISTS)], [*posted.schema.names, "first"])

    def compare(asked: pa.Table, posted: pa.Table) -> pa.Table:
        if not asked.num_rows or not posted.num_rows:
            return pa.table({"asked": pa.array([], pa.int64()), "point": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (ask, ids), (x, others) = ((_matrix(t.column("embedding").combine_chunks()), t.column("point").to_numpy()) for t in (asked, posted))
        least, order = asked.column("least").to_numpy(), np.argsort(others)
        x, others, out = x[order], others[order], []
        for begin in range(0, len(ask), 256):
            score = ask[begin : begin + 256] @ x.T
            best = _best(score, k + 1)
            score = np.take_along_axis(score, best, 1)
            row, at = np.nonzero(score >= least[begin : begin + 256, None])
            out.append((ids[begin + row], others[best[row, at]], score[row, at]))
        return pa.table(dict(zip(("asked", "point", "score"), map(np.concatenate, zip(*out)))))

    def read(asked: DataFrame) -> DataFrame:
        """The best vectors of the lists that are asked, those that score `least` or more."""
        left = asked.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        right = posts.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("point"), "blocks")).drop("blocks")
        return left.groupBy("list", "block").cogroup(right.groupBy("list", "block")).applyInArrow(compare, "asked long, point long, score double")

    def top(by: str) -> Column:
        return F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), by))

    kind = points.schema["embedding"].dataType.simpleString()
    shape = f"list long, point long, embedding {kind}"
    posts = stored(points.select("point", "embedding").mapInArrow(post, shape), "posts")
    ratio = distance_ratio(points, queries, posts, index.value, k, recall)
    asked = stored(points.join(queries.select("point").distinct(), "point").select("point", "embedding").mapInArrow(probe, f"{shape}, first boolean"), "asked")
    blocks = F.broadcast(posts.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    close = stored(read(asked.where("first").withColumn("least", F.lit(float("-inf")))), "close")
    reached = close.groupBy("asked", "point").agg(F.max("score").alias("score")).withColumn("n", top("point")).where(F.col("n") == k + 1)
    reached = reached.select(F.col("asked").alias("point"), (F.col("score") - 1e-9 * F.abs("score")).alias("reached"))
    others = asked.where("not first").join(reached, "point", "left").withColumn("least", F.coalesce("reached", F.lit(float("-inf")))).drop("reached")
    best = close.unionByName(read(others)).groupBy("asked", "point").agg(F.max("score").alias("score"))
    best = best.withColumn("n", top("point")).where(F.col("n") <= k + 1).join(points.select("point", "ids"), "point")
    each = best.select("asked", "score", F.explode("ids").alias("vec_id")).withColumn("n", top("vec_id")).where(F.col("n") <= k + 1)
    lists = each.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    others = queries.withColumnRenamed("vec_id", "query_id").join(lists, F.col("point") == F.col("asked"))
    ranked = others.select("query_id", F.posexplode(F.slice(F.filter("found", lambda c: c["vec_id"] != F.col("query_id")), 1, k)))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def _posted(batch: pa.RecordBatch, row: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    taken = batch.take(pa.array(row))
    return pa.RecordBatch.from_arrays([pa.array(lists), taken.column("point"), taken.column("embedding")], ["list", "point", "embedding"])
