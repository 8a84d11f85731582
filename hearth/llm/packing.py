"""Pack tokenised documents into as few fixed-length sequences as possible, with certified bounds.

Documents are cut into pieces no longer than a sequence, dealt at random over
partitions and packed by best-fit decreasing.  Dual-feasible functions give a
lower bound on the number of sequences that any packing needs; a partition whose
count meets it is certified.  Partitions with a gap hand the documents of their
unfilled sequences to each other and pack those again.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hearth.llm.exchange import stored

#: How byte-level BPE vocabularies of this family cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 250_000
PER_PARTITION = 1 << 17


class Tokeniser(dict):
    """Byte-level BPE ids as packed little-endian 32-bit numbers; a dict of the parts of text seen lately.

    The vocabulary's added tokens, listed in the .json file beside its ranks, stand for themselves in a text.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT).findall
        with open(f"{os.path.splitext(ranks_file)[0]}.json", encoding="utf-8") as file:
            self.added = {token["content"]: token["id"].to_bytes(4, "little") for token in json.load(file)["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(part), "<u4").tobytes()
        if len(self) >= KNOWN_PARTS:
            self.clear()
        if len(part) < 64:
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if not any(token in text for token in self.added):
            return b"".join(map(self.__getitem__, self.split(text)))
        return b"".join(self.added.get(part) or b"".join(map(self.__getitem__, self.split(part))) for part in self.cut(text))


@lru_cache(maxsize=1)
def tokeniser(ranks_file: str) -> Tokeniser:
    return Tokeniser(ranks_file)


def tokenised_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most `capacity` ids for every document; each document ends with `end_id`.

    A longer document has a first piece of what is left over and full pieces
    after it.  Returns doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers) and, if asked for, the ids themselves.  A null
    text counts as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokeniser(ranks_file)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column("text")):
                ids = known.ids(text.as_py() or "") + end_id.to_bytes(4, "little")
                total, begin, piece = len(ids) // 4, 0, 0
                while begin < total:
                    length = (total - begin - 1) % capacity + 1
                    part = ids[4 * begin : 4 * (begin + length)]
                    source.append(i)
                    rows.append((piece, begin, length, zlib.crc32(part)) + ((np.frombuffer(part, "<i4"),) if with_ids else ()))
                    begin, piece = begin + length, piece + 1
            if rows:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                names = ["piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(source)), *columns], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def lower_bound(counts: np.ndarray) -> int:
    """Fewest sequences that any packing needs; `counts[s]` pieces have s tokens, and the last index is the capacity.

    Two families of dual-feasible functions are tried: one that rounds pieces
    near the capacity up and small ones to nothing, and one that rounds sizes to
    multiples of capacity / k.
    """
    capacity = len(counts) - 1
    size = np.arange(capacity + 1)
    total, mass = np.cumsum(counts), np.cumsum(counts * size)
    cut = np.arange(capacity // 2 + 1)
    below = np.where(cut > 0, mass[cut - 1], 0)
    middle = mass[capacity - cut] - below
    best = int((-(-(middle + capacity * (total[-1] - total[capacity - cut])) // capacity)).max())
    for k in range(1, 101):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece: largest first, each into the fullest sequence that still has room."""
    order = np.argsort(-sizes, kind="stable")
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, per_partition: int = PER_PARTITION) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` of 1 to `capacity`.

    Each sequence is filled from 0 without gaps.  Pieces are dealt over
    partitions of about `per_partition`, each with a lower bound of its own.  A
    partition that meets its bound is certified: it hands over only its emptiest
    sequence, which rounding up can leave.  Any other hands over all its unfilled
    sequences.  What was handed over is dealt anew and packed again, until the
    total meets the lower bound of all pieces together or a round saves nothing.
    """
    pieces = stored(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    bound = lower_bound(counts)
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("loose", BooleanType())])

    def fill(group: pa.Table) -> pa.Table:
        size, part = group.column("length").to_numpy(), group.column("part")[0].as_py()
        sequence, offset = best_fit_decreasing(size, capacity)
        filled = np.bincount(sequence, size)
        loose = filled < capacity
        if len(filled) == lower_bound(np.bincount(size, minlength=capacity + 1)):
            loose &= np.arange(len(filled)) == filled.argmin()
        for name, values in (("sequence_id", (part << 32) + sequence), ("offset", offset), ("loose", loose[sequence])):
            group = group.append_column(name, pa.array(values))
        return group.drop_columns("part")

    done, loose, left, first_part = None, pieces, int(counts.sum()), 0
    held, open_before, turn = 0, None, 0
    while True:
        parts = max(1, -(-left // per_partition))
        dealt = loose.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "start"), F.lit(parts)) + first_part)
        packed_now = stored(dealt.groupBy("part").applyInArrow(fill, schema), "packed")
        used, still_open, left = (x or 0 for x in packed_now.agg(*map(F.expr, ("count_if(offset = 0)", "count_if(offset = 0 and loose)", "count_if(loose)"))).first())
        if open_before is not None and used >= open_before:
            break
        result = packed_now if done is None else done.unionByName(packed_now)
        held, open_before = held + used - still_open, still_open
        if held + still_open <= bound or not left or parts == 1:
            break
        closed = packed_now.where("not loose")
        done = closed if done is None else done.unionByName(closed)
        loose = packed_now.where("loose").drop("sequence_id", "offset", "loose")
        first_part, turn = first_part + parts, turn + 1
    return result.drop("loose")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> str:
    """The ranks file of a vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
