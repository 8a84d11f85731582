"""Moving 64-bit keys between tasks as packed arrays.

A corpus has too many words and shingles to shuffle one row each.  Tasks pack
their keys into one binary value per range of the key space (a bucket), Spark
groups the values by bucket, and numpy works on whole buckets.  The number of
buckets follows `spark.sql.shuffle.partitions`, so a bucket's size is set the
way any shuffle partition's is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import new_location


def bucket_bits(spark: SparkSession) -> int:
    """Buckets are 2 to this power: the shuffle partitions, rounded up."""
    return max(3, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write `df` under the shared folder and read it back, so that a lost executor costs a read, not a rerun."""
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All binary values of a column as one array."""
    return np.frombuffer(b"".join(x.as_py() for x in column if x.is_valid), kind)


def deal(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted unsigned keys fall into, and where each lies."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.concatenate(([0], edges, [len(keys)]))
    for bucket in np.flatnonzero(np.diff(edges)):
        yield int(bucket), slice(edges[bucket], edges[bucket + 1])


def first_of_runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values in a sorted array begins."""
    if len(keys) == 0:
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if len(keys) == 0:
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = first_of_runs(keys)
    return keys[at], np.add.reduceat(counts, at)


class KeyFilter:
    """Which keys of a set may occur, in one bit for each value of their leading bits.

    Its size is fixed by `bits`, whatever the number of keys, so it can be sent
    to every task.  It has no false negatives; a crowded filter only lets more
    through to the exact step that follows.
    """

    def __init__(self, bits: int, parts: list[tuple[int, bytes]], part_bits: int):
        self.bits = bits
        self.table = np.zeros(1 << (bits - 3), np.uint8)
        width = 1 << (bits - 3 - part_bits)
        for part, value in parts:
            self.table[part * width : (part + 1) * width] |= np.frombuffer(value, np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.bits)
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_bits(keys: np.ndarray, bucket: int, bucket_size: int, bits: int) -> bytes:
    """A bucket's piece of a `KeyFilter` over its keys."""
    slots = np.zeros(1 << (bits - bucket_size), np.uint8)
    slots[(keys >> np.uint64(64 - bits)) - np.uint64(bucket << (bits - bucket_size))] = 1
    return np.packbits(slots, bitorder="little").tobytes()


def filter_of(pieces: DataFrame, bits: int, bucket_size: int) -> KeyFilter:
    """Gather the pieces (bucket, piece) of a filter: 2^bits bits in all, whatever the input."""
    return KeyFilter(bits, [(r[0], bytes(r[1])) for r in pieces.select("bucket", "piece").toLocalIterator()], bucket_size)


def key_filter(keys: DataFrame, column: str, bits: int) -> KeyFilter:
    """A `KeyFilter` of a long column, built in one piece per bucket."""
    size = bucket_bits(keys.sparkSession)

    def piece(table: pa.Table) -> pa.Table:
        values = table.column(column).to_numpy().view(np.uint64)
        bucket = int(values[0] >> np.uint64(64 - size))
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "piece": pa.array([key_bits(values, bucket, size, bits)], pa.binary())})

    bucketed = keys.select(column, F.shiftrightunsigned(column, 64 - size).alias("bucket"))
    return filter_of(bucketed.groupBy("bucket").applyInArrow(piece, "bucket int, piece binary"), bits, size)
