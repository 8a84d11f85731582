"""Language-model scoring by prediction with partial matching over bytes.

A trie of byte contexts is counted over the whole training corpus.  A byte is
coded in its longest known context; if it never followed there, an escape is
paid and the next shorter context is tried, without the bytes already excluded.
Each distinct byte gives half a count to the escape.
Because every byte that followed a context also followed its shorter forms,
what an escape excludes depends on the context alone and is worked out once.

The trie is cut into buckets by the last three bytes of the context, so that a
bucket holds every longer form of its contexts.  Contexts of up to two bytes go to
every task, as do the costs of the commonest bytes in full contexts; all others are
sent to the bucket that knows them, and come back as one sum per text.

A unigram word model with additive smoothing is scored beside it as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.exchange import bucket_bits, deal, packed, stored, summed, unpacked
from hearth.llm.words import Words, mix, slices

ORDER = 5
SHORT = 2  # bytes of the contexts that every task knows
MOST_COMMON = 1 << 20
EDGE = 0xFF  # before the first and after the last byte of a text; no UTF-8 text holds it
HOT_SHARE = 1e-5
HELD_KEYS = 4_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WORDS, CONTEXTS = 0, 1


def _mask(size: int) -> np.uint64:
    return np.uint64((1 << (8 * size)) - 1)


def byte_contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end, the byte (lowest) below the `ORDER` bytes before it; and where texts begin."""
    lengths = np.diff(words.offsets)
    begin = np.concatenate(([0], np.cumsum(lengths + ORDER + 1)))
    line = np.full(int(begin[-1]), EDGE, np.uint8)
    scored = np.ones(len(line), bool)
    for back in range(ORDER):
        scored[begin[:-1] + back] = False
    text = scored.copy()
    text[begin[1:] - 1] = False
    line[text] = _LOWER[words.data]
    keys = line.astype(np.uint64)
    for back in range(1, ORDER + 1):
        keys[back:] |= line[:-back].astype(np.uint64) << np.uint64(8 * back)
    return keys[scored], np.concatenate(([0], np.cumsum(lengths + 1)))


def placed(keys: np.ndarray) -> np.ndarray:
    """Keys of bytes in full contexts, below 16 bits that the last `SHORT` + 1 bytes of the context decide."""
    recent = (keys >> np.uint64(8)) & _mask(SHORT + 1)
    return (mix(recent + np.uint64(1)) & ~_mask(ORDER + 1)) | keys


class Level(NamedTuple):
    """The contexts of one length and the bytes that followed them, as sorted arrays."""

    edges: np.ndarray  # bytes below their contexts
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray  # distinct bytes of each context
    excluded: np.ndarray  # what those bytes count in the next shorter context


def deepened(levels: list[Level], keys: np.ndarray, counts: np.ndarray, order: int) -> list[Level]:
    """`levels` with those of longer contexts, up to `order` bytes, added from counted keys."""
    levels = [*levels]
    while len(levels) <= order:
        key, count = summed(keys & _mask(len(levels) + 1), counts)
        at = np.flatnonzero(np.diff(key >> np.uint64(8), prepend=np.uint64(2**64 - 1)))
        excluded = np.zeros(len(at), np.int64)
        if levels and len(at):
            excluded = np.add.reduceat(levels[-1].counts[np.searchsorted(levels[-1].edges, key & _mask(len(levels)))], at)
        totals = np.add.reduceat(count, at) if len(at) else count
        levels.append(Level(key, count, key[at] >> np.uint64(8), totals, np.diff(np.append(at, len(key))), excluded))
    return levels


def log10_in(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """The log10 probability of each byte in its context, escaping from longer to shorter ones."""
    result = np.zeros(len(keys))
    left = np.arange(len(keys))
    gone, kinds = np.zeros(len(keys)), np.zeros(len(keys))
    for order, level in reversed([*enumerate(levels)]):
        if not len(left) or not len(level.contexts):
            continue
        key = keys[left] & _mask(order + 1)
        context = np.minimum(np.searchsorted(level.contexts, key >> np.uint64(8)), len(level.contexts) - 1)
        known = level.contexts[context] == key >> np.uint64(8)
        edge = np.minimum(np.searchsorted(level.edges, key), len(level.edges) - 1)
        hit = level.edges[edge] == key
        total = level.totals[context] - gone[left]
        fresh = level.kinds[context] - kinds[left]
        result[left[hit]] += np.log10((level.counts[edge[hit]] - 0.5) / total[hit])
        escape = known & ~hit & (total > 0)
        result[left[escape]] += np.log10(fresh[escape] / (2 * total[escape]))
        gone[left[known]], kinds[left[known]] = level.excluded[context[known]], level.kinds[context[known]]
        left = left[~hit]
    result[left] -= np.log10(np.maximum(1, 256 - kinds[left]))
    return result


class Costs:
    """A hash table from the commonest bytes in full contexts to their log10 probabilities."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        self.bits = max(10, int(4 * len(keys)).bit_length())
        self.tags, self.costs = np.zeros(1 << self.bits, np.uint32), np.zeros(1 << self.bits, np.float32)
        slot, tag = self._slots(keys)
        left = np.arange(len(keys))
        while len(left):
            free = self.tags[slot[left]] == 0
            _, first = np.unique(slot[left[free]], return_index=True)
            put = left[free][first]
            self.tags[slot[put]], self.costs[slot[put]] = tag[put], costs[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(key + np.uint64(1))
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64), mixed.astype(np.uint32) | np.uint32(1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each key, zero for keys that are not held, and which those are."""
        slot, tag = self._slots(keys)
        at = self.tags[slot]
        result = self.costs[slot].astype(np.float64)
        open_ = np.flatnonzero(at != tag)
        missed = [open_[at[open_] == 0]]
        open_ = open_[at[open_] != 0]
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            at = self.tags[slot[open_]]
            found = at == tag[open_]
            result[open_[found]] = self.costs[slot[open_[found]]]
            missed.append(open_[at == 0])
            open_ = open_[~found & (at != 0)]
        missed = np.concatenate(missed)
        result[missed] = 0
        return result, missed


def _bits(spark: SparkSession) -> int:
    """Buckets are 2 to this power; no more than the bits that place a context."""
    return min(16, bucket_bits(spark))


def _count(train: DataFrame) -> DataFrame:
    """Counts of all words and byte contexts of the corpus: one row per kind and bucket, keys in order."""
    bits = _bits(train.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORDS: [], CONTEXTS: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            return summed(*(np.concatenate([x[i] for x in held[kind]]) for i in (0, 1)))

        def dealt(kind: int) -> pa.RecordBatch:
            key, count = merged(kind)
            rows = [(kind, b, packed(key[s]), packed(count[s])) for b, s in deal(key, bits)]
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["kind", "bucket", "keys", "counts"])

        for batch in batches:
            for _, _, words in slices(batch, "text", lower=True):
                for kind, keys in ((WORDS, words.hash), (CONTEXTS, byte_contexts(words)[0])):
                    keys = np.sort(keys)
                    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                    held[kind].append((placed(keys[at]) if kind == CONTEXTS else keys[at], np.diff(np.append(at, len(keys)))))
                    if len(held[kind]) >= 16:
                        held[kind] = [merged(kind)]
                        if len(held[kind][0][0]) > HELD_KEYS:
                            yield dealt(kind)
        for kind in held:
            if sum(len(x[0]) for x in held[kind]):
                yield dealt(kind)

    def gather(table: pa.Table) -> pa.Table:
        key, count = summed(unpacked(table.column("keys"), np.uint64), unpacked(table.column("counts"), np.int64))
        above = [int((count >= 1 << n).sum()) for n in range(48)]
        kind, bucket = (pa.array([table.column(c)[0].as_py()], pa.int32()) for c in ("kind", "bucket"))
        return pa.table({"kind": kind, "bucket": bucket, "keys": pa.array([packed(key)], pa.binary()), "counts": pa.array([packed(count)], pa.binary()),
                         "total": pa.array([int(count.sum())]), "above": pa.array([above], pa.list_(pa.int64()))})

    dealt = train.select("text").mapInArrow(sums, "kind int, bucket int, keys binary, counts binary")
    return stored(dealt.groupBy("kind", "bucket").applyInArrow(gather, "kind int, bucket int, keys binary, counts binary, total long, above array<long>"), "counts")


def _selected(counts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that were counted `least` times or more; the caller bounds their number."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, count = unpacked(batch.column("keys"), np.uint64), unpacked(batch.column("counts"), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([packed(x[count >= least])], pa.binary()) for x in (key, count)], ["keys", "counts"])

    rows = counts.select("keys", "counts").mapInArrow(pick, "keys binary, counts binary").collect()
    return summed(*(np.frombuffer(b"".join(bytes(r[i]) for r in rows), t) for i, t in ((0, np.uint64), (1, np.int64))))


def _short_levels(contexts: DataFrame) -> list[Level]:
    """All contexts of up to `SHORT` bytes: their number is bounded by the alphabet, not by the corpus."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                key, count = summed(np.frombuffer(keys.as_py(), np.uint64) & _mask(SHORT + 1), np.frombuffer(counts.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(count)], ["key", "n"])

    short = contexts.select("keys", "counts").mapInArrow(shorten, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return deepened([], short.column("key").to_numpy().astype(np.uint64), short.column("n").to_numpy(), SHORT)


def _common_costs(contexts: DataFrame, short: Broadcast, most: int) -> Costs:
    """What the commonest bytes in full contexts cost, at most `most` of them."""
    above = contexts.select(F.posexplode("above")).groupBy("pos").agg(F.sum("col").alias("n")).where(F.col("n") <= most).agg(F.min("pos")).first()[0]
    least = 1 << (above or 0)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                key, count = np.frombuffer(keys.as_py(), np.uint64) & _mask(ORDER + 1), np.frombuffer(counts.as_py(), np.int64)
                common = key[count >= least]
                if len(common):
                    cost = log10_in(deepened(short.value, key, count, ORDER), common)
                    yield pa.RecordBatch.from_arrays([pa.array([packed(x)], pa.binary()) for x in (common, cost)], ["keys", "costs"])

    rows = contexts.select("keys", "counts").mapInArrow(pick, "keys binary, costs binary").collect()
    return Costs(*(np.frombuffer(b"".join(bytes(r[i]) for r in rows), t) for i, t in ((0, np.uint64), (1, np.float64))))


def score(docs: DataFrame, most_common: int = MOST_COMMON, smoothing: float = 0.1) -> DataFrame:
    """Score every text under models of the rows whose `held_out` is false.

    Letters A-Z count as a-z.  Returns one row per input row: doc_id, held_out,
    `n_tokens` (words and one end), `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 under smoothed word frequencies) and
    `score` (log10 under the byte contexts).  A null text counts as empty.

    All training texts are counted, and every word and context takes part.  What is
    common is sent to every task: words above a fixed share of the corpus, and up to
    `most_common` bytes in their contexts.  The rest is looked up where it was counted,
    so that neither bound changes a score.
    """
    spark, bits = docs.sparkSession, _bits(docs.sparkSession)
    train = docs.where("not held_out")
    counts = _count(train)
    words, ends = counts.where(F.col("kind") == WORDS), train.count()
    total, kinds = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum(F.element_at("above", 1)), F.lit(0))).first()
    total, kinds = total + ends, kinds + (ends > 0)
    hot_keys, hot_counts = _selected(words, max(1, int(total * HOT_SHARE)))
    contexts = counts.where(F.col("kind") == CONTEXTS)
    short = spark.sparkContext.broadcast(_short_levels(contexts))
    models = spark.sparkContext.broadcast((_common_costs(contexts, short, most_common), hot_keys, np.log10(hot_counts + smoothing)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    own = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double"
    names = ["block", *(c.split()[0] for c in own.split(", ")), "kind", "bucket", "keys", "rows"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, keys, logs = models.value
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("row")[0].as_py()
            rare: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORDS: [], CONTEXTS: []}
            for row, stop, text in slices(batch, "text", lower=True):
                coded, begin = byte_contexts(text)
                cost, missed = costs.find(coded)
                rare[CONTEXTS].append((placed(coded[missed]), (row + np.searchsorted(begin, missed, "right") - 1).astype(np.int32)))
                of = text.text_of_word()
                place = np.minimum(np.searchsorted(keys, text.hash), max(0, len(keys) - 1))
                hot = keys[place] == text.hash if len(keys) else np.zeros(len(of), bool)
                rare[WORDS].append((text.hash[~hot], (row + of[~hot]).astype(np.int32)))
                known = np.bincount(of[hot], minlength=stop - row)
                base = np.bincount(of[hot], logs[place[hot]], stop - row) + np.log10(ends + smoothing)
                columns = [np.full(stop - row, block), *batch.slice(row, stop - row).columns[:3], np.diff(text.first) + 1, known + (ends > 0), base, np.add.reduceat(cost, begin[:-1])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *(pa.nulls(stop - row, t) for t in asking)], names)
            for kind, found in rare.items():
                key, of = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                order = np.argsort(key)
                key, of = key[order], of[order]
                if rows := [(kind, b, packed(key[s]), packed(of[s])) for b, s in deal(key, bits)]:
                    asked = [pa.array(c, t) for c, t in zip(zip(*rows), asking)]
                    yield pa.RecordBatch.from_arrays([pa.array([block] * len(rows)), *(pa.nulls(len(rows), t) for t in types), *asked], names)

    def meet(group: tuple[pa.Scalar, ...], asked: pa.Table, counted: pa.Table) -> pa.Table:
        """What the words or contexts of one bucket add to the documents of every block: one row per block."""
        keys, n = unpacked(counted.column("keys"), np.uint64), unpacked(counted.column("counts"), np.int64)
        of_words = group[0].as_py() == WORDS
        levels = [] if of_words or not asked.num_rows else deepened(short.value, keys & _mask(ORDER + 1), n, ORDER)
        rows = []
        for key, row in zip(asked.column("keys"), asked.column("rows")):
            key, row = np.frombuffer(key.as_py(), np.uint64), np.frombuffer(row.as_py(), np.int32)
            if of_words:
                place = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
                found = np.where(keys[place] == key, n[place], 0) if len(keys) else np.zeros(len(key), np.int64)
                value = np.log10(found + smoothing)
            else:
                found, value = np.zeros(len(key), np.int64), log10_in(levels, key & _mask(ORDER + 1))
            at, of = np.unique(row, return_inverse=True)
            rows.append((packed(at), packed(np.bincount(of, found > 0).astype(np.int32)), packed(np.bincount(of, value))))
        columns = list(zip(*rows)) or [()] * 3
        return pa.table([asked.column("block"), asked.column("kind"), *(pa.array(c, pa.binary()) for c in columns)], ["block", "kind", "rows", "known", "value"])

    def add(whole: pa.Table, found: pa.Table) -> pa.Table:
        """The documents of one block, with what all buckets add to them."""
        place = whole.column("row").to_numpy() - whole.column("block")[0].as_py()

        def added(name: str, kind: int, value: str, of: type) -> pa.ChunkedArray:
            part = found.filter(pc.equal(found.column("kind"), kind))
            more = np.bincount(unpacked(part.column("rows"), np.int32), unpacked(part.column(value), of), int(place.max()) + 1)[place]
            return pc.add(whole.column(name), pa.array(more.astype(np.int64) if of is np.int32 else more))

        columns = [whole.column(name) for name in ("doc_id", "held_out", "n_tokens")]
        return pa.table([*columns, added("n_known", WORDS, "known", np.int32), added("base", WORDS, "value", np.float64), added("score", CONTEXTS, "value", np.float64)], ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    types = [pa.int64(), numbered.limit(0).toArrow().schema.field("doc_id").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    asking = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    measured = stored(numbered.mapInArrow(measure, f"block long, {own}, kind int, bucket int, keys binary, rows binary"), "measured")
    asked = measured.where("bucket is not null").select("kind", "bucket", "block", "keys", "rows")
    counted = counts.select("kind", "bucket", "keys", "counts").groupBy("kind", "bucket")
    answers = asked.groupBy("kind", "bucket").cogroup(counted).applyInArrow(meet, "block long, kind int, rows binary, known binary, value binary")
    whole = measured.where("bucket is null").drop("kind", "bucket", "keys", "rows")
    summed_up = whole.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double")
    scale = float(np.log10(total + smoothing * (kinds + 1)))
    return summed_up.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score")
