"""Near duplicates among embeddings, by cross-polytope hashing.

Fast Hadamard rotations with random signs turn every vector; its hash is the axis
that the turned vector lies closest to.  A vector is kept in the bucket of its
closest axes and also asks in those of its second closest.  How many hash tables
that takes is found by simulation with pairs right at the wanted similarity.

Vectors that meet in a bucket are compared exactly, in blocks of a bounded size.
A pair may meet more than once and is counted where it meets first, so that tasks
return a number per vector and a spanning forest of the links, but no pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.exchange import stored, unpacked

BLOCK = 2048  # vectors of one bucket that are compared in one group
BUCKET = 512  # vectors that a bucket holds on average, at most
RECALL = 0.995  # of pairs right at the wanted similarity
PAIRS = 1 << 17  # that are looked at together


def _turned(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    for sign in signs:
        x, step = x * sign, 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(x.shape)
            step *= 2
    return x


def bucket_keys(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Buckets of every vector: row, table, bucket; the first one of a table is where the vector is kept."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    rng = np.random.default_rng(size)
    keys = np.zeros((len(x), tables, 2**hashes), np.int64)
    for table in range(tables):
        for place in range(hashes):
            turned = _turned(x, rng.choice((-1.0, 1.0), (3, size)))
            best = np.argsort(-np.abs(turned), 1, kind="stable")[:, :2]
            axis = 2 * best + (np.take_along_axis(turned, best, 1) > 0)
            choice = [c[place] for c in itertools.product((0, 1), repeat=hashes)]
            keys[:, table] = keys[:, table] * 2 * size + axis[:, choice]
    return keys


@lru_cache
def tables_for(dimension: int, hashes: int, cosine: float) -> int:
    """How many tables let the share `RECALL` of pairs with this cosine meet, by simulation."""
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(2, 2000, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y *= np.sqrt(1 - cosine**2) / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    tables = 8
    while True:
        a, b = bucket_keys(x, tables, hashes), bucket_keys(cosine * x + y, tables, hashes)
        met = (a == b[:, :, :1]).any(2) | (b == a[:, :, :1]).any(2)
        share = np.logical_or.accumulate(met, 1).mean(0)
        if share[-1] >= RECALL:
            return int((share < RECALL).sum()) + 1
        tables *= 2


def _first_meeting(a: np.ndarray, b: np.ndarray, table: int, key: int) -> np.ndarray:
    """Whether pairs with buckets `a` and `b` meet first in this bucket of this table."""
    early = ((a[:, :table] == b[:, :table, :1]) | (b[:, :table] == a[:, :table, :1])).any((1, 2))
    a, b, never = a[:, table], b[:, table], np.iinfo(np.int64).max
    in_b, in_a = np.where((a == b[:, :1]).any(1), b[:, 0], never), np.where((b == a[:, :1]).any(1), a[:, 0], never)
    return ~early & (np.minimum(in_a, in_b) == key)


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the matrix links; `left` and `right` name its rows and columns."""
    rows, columns, edges = np.ones(len(left), bool), np.ones(len(right), bool), []
    for start in np.flatnonzero(linked.any(1)):
        if rows[start]:
            rows[start], edge = False, np.array([start])
            while len(edge):
                new = np.flatnonzero(linked[edge].any(0) & columns)
                columns[new] = False
                edges.append((right[new], np.full(len(new), left[start])))
                edge = np.flatnonzero(linked[:, new].any(1) & rows)
                rows[edge] = False
                edges.append((left[edge], np.full(len(edge), left[start])))
    return tuple(np.concatenate([e[i] for e in edges]) if edges else np.empty(0, np.int64) for i in (0, 1))


def link_similar(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", block: int = BLOCK) -> DataFrame:
    """Link vectors of equal label whose cosine is `cosine` or more, in double precision.

    Returns one row per input row: the id, `n_links` (other rows linked with it
    directly), `component_id` (the smallest id reachable by links) and `kept`
    (whether it has that id).  Vectors that are null, empty or zero, or hold null
    or non-finite numbers, and rows without a label, are linked with nothing; nor
    are vectors of different length.  Repeated rows are linked like other copies.
    Every link reported is true; of the true ones at exactly `cosine`, the share
    `RECALL` is found on average, of closer ones more.
    """
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(vector_column).alias("x"), F.col(label_column).alias("label"))
    rows = stored(rows, "vectors")
    usable = rows.where("label is not null and size(x) > 0 and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity')) and exists(x, v -> v <> 0)")
    count, longest = usable.agg(F.count("*"), F.max(F.size("x"))).first()
    axes = 2 << max(1, ((longest or 1) - 1).bit_length())
    hashes = 1
    while count > BUCKET * axes**hashes:
        hashes += 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            size = np.diff(whole.column("x").offsets.to_numpy()).astype(np.int64)
            for length in np.unique(size):
                alike = whole.filter(pa.array(size == length))
                for begin in range(0, alike.num_rows, 1024):
                    batch = alike.slice(begin, 1024)
                    x = _units(batch.column("x"))
                    keys = bucket_keys(x, tables_for(int(length), hashes, cosine), hashes)
                    n, tables, probes = keys.shape
                    row = np.repeat(np.arange(n), tables * probes)
                    packed = pa.array([k.tobytes() for k in keys], pa.binary())
                    columns = [np.full(len(row), length), np.tile(np.repeat(np.arange(tables), probes), n), keys.ravel(), np.tile(np.arange(probes) == 0, n * tables)]
                    given = [batch.column(name).take(pa.array(row)) for name in ("label", "row", "x")]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *given, packed.take(pa.array(row))], ["length", "table", "key", "own", "label", "row", "x", "keys"])

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        number, key = group[2].as_py(), group[3].as_py()
        x, row, own, held = _units(table.column("x").combine_chunks()), table.column("row").to_numpy(), *(table.column(c).to_numpy(zero_copy_only=False) for c in ("own", "held"))
        keys = unpacked(table.column("keys"), np.int64)
        keys = keys.reshape(len(row), -1, 2**hashes)
        right = np.flatnonzero(held)
        linked = np.zeros((len(row), len(right)), bool)
        total = np.zeros(len(row), np.int64)
        step = max(1, PAIRS // max(1, len(right)))
        for begin in range(0, len(row), step):
            near = x[begin : begin + step] @ x[right].T >= cosine
            i, j = np.nonzero(near)
            i += begin
            apart = row[i] != row[right[j]]
            i, j = i[apart], j[apart]
            first = _first_meeting(keys[i], keys[right[j]], number, key)
            i, j = i[first], j[first]
            linked[i, j] = True
            total += np.bincount(i, minlength=len(row))
            total += np.bincount(right[j[~own[i]]], minlength=len(row))  # two that are kept here meet once from each side
        a, b = _forest(linked, row, row[right])
        some = np.flatnonzero(total)
        return pa.table({"row": np.concatenate((row[some], a)), "to": np.concatenate((row[some], b)), "n": np.concatenate((total[some], np.zeros(len(a), np.int64)))})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    names = ["label", "length", "table", "key"]
    dealt = usable.select("label", "row", "x").mapInArrow(deal, f"length long, table long, key long, own boolean, label {kinds['label']}, row long, x {kinds['x']}, keys binary")
    sizes = stored(usable.select("label", "row", "x").mapInArrow(deal, dealt.schema).where("own").groupBy(*names).count().where(F.col("count") > block), "crowded")
    dealt = dealt.join(sizes, names, "left").withColumn("blocks", F.coalesce(F.ceil(F.col("count") / block), F.lit(1))).drop("count")
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("held", F.col("own") & (F.pmod(F.xxhash64("row"), "blocks") == F.col("block"))).drop("blocks")
    found = stored(dealt.groupBy(*names, "block").applyInArrow(compare, "row long, to long, n long"), "links")

    links = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = components(found.where("row <> to").select(F.col("row").alias("a"), F.col("to").alias("b")))
    members = rows.select("row", "id").join(links, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
    least = members.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    result = members.join(least, "component", "left").select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
    return result.withColumn("kept", F.col(id_column) == F.col("component_id"))


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length, at length 1."""
    x = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True, initial=0)  # no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)
