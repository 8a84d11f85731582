"""Exact n-gram Jaccard join by vertical partitioning.

The global order of shingles (their hash order) is cut into fragments.  Two
documents whose sets differ in at most H shingles agree completely on at least
one of H + 1 fragments, so equal fragments find every candidate, and passages
that many unlike documents share rarely make a whole fragment equal.  Candidates
are then compared fragment by fragment, and the partial overlaps summed per pair.

Documents with equal sets are one class throughout.  Classes that are connected
by candidates form a cluster.  A cluster is cut by set size, since only sets of
similar sizes can be linked, and then into blocks; each pair of blocks is compared as matrices in one group, and only a spanning forest of the links
leaves the group, so that a large family of near copies never becomes a table of
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.exchange import bucket_bits, deal, first_of_runs, key_filter, packed, stored, unpacked
from hearth.llm.words import Words, mix, slices

HASH_BITS = 50  # of a shingle, below the number of its text within a slice
_LOW = np.uint64((1 << HASH_BITS) - 1)
_ODD = np.uint64(1)
BLOCK = 1024
COLUMNS = 4096
FILTER_BITS = 27
HELD_KEYS = 1_000_000  # that a task gathers before it passes them on


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as text number and hash, in order.

    A text of fewer than `size` words has its whole word sequence as its one shingle.
    """
    text, counts = words.text_of_word(), np.diff(words.first)
    found = []
    for length in range(1, size + 1):
        if length == size or (counts == length).any():
            at, key = words.runs(length)
            if length < size:
                whole = counts[text[at]] == length
                at, key = at[whole], key[whole]
            found.append((text[at].astype(np.uint64) << np.uint64(HASH_BITS)) | (key >> np.uint64(64 - HASH_BITS)))
    keys = np.sort(np.concatenate(found))
    keys = keys[first_of_runs(keys)]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & _LOW


class Levels:
    """Ranges of set sizes such that linked sets lie in the same or in adjacent ranges, with each range's fragments."""

    def __init__(self, percent: int, most: int = 1 << 40):
        bounds, fragments, spare = [1, 2], [], []
        while bounds[-1] < most:
            bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
        for end in bounds[1:]:
            union = (end - 1) * 100 // percent
            apart = union - -(-union * percent // 100)
            free = 3 + apart // 4
            spare.append(free)
            fragments.append(apart + 1 + free if apart else 0)
        self.bounds, self.fragments, self.spare = (np.array(x, np.int64) for x in (bounds, fragments, spare))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes, "right") - 1


def fragment_keys(text: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, level: np.ndarray, levels: Levels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One key for every fragment of every text at the given level: text number, key; and how many each text must share.

    Linked sets agree on `spare` + 1 fragments at least.  Empty fragments give
    no key and lower that number, except in a text that has more of them than `spare`:
    there an empty fragment may be all that two sets agree on.
    """
    usable = (level >= 0) & (levels.fragments[np.maximum(level, 0)] > 0) & (sizes > 0)
    keep = usable[text]
    text, shingle = text[keep], shingle[keep]
    if len(text) == 0:
        return text, shingle, np.zeros(len(sizes), np.int64)
    number = levels.fragments[level[text]].astype(np.uint64)
    part = ((shingle >> np.uint64(HASH_BITS - 30)) * number) >> np.uint64(30)
    place = (text.astype(np.uint64) << np.uint64(40)) | part
    at = first_of_runs(place)
    text, part = text[at], part[at]
    tag = mix(part * np.uint64(4096) + level[text].astype(np.uint64))
    keys = mix(np.add.reduceat(mix(shingle), at) + tag)
    spare = levels.spare[np.maximum(level, 0)]
    gaps = levels.fragments[np.maximum(level, 0)] - np.bincount(text, minlength=len(sizes))
    texts, every = [text], [keys]
    for one in np.flatnonzero(usable & (gaps > spare)):
        empty = np.setdiff1d(np.arange(levels.fragments[level[one]], dtype=np.uint64), part[text == one])
        texts.append(np.full(len(empty), one))
        every.append(mix(mix(empty * np.uint64(4096) + np.uint64(level[one])) + np.uint64(1)))
    return np.concatenate(texts), np.concatenate(every), spare + 1 - np.where(gaps > spare, 0, gaps)


def class_keys(text: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and key of every text's set; equal sets have equal keys, which are even numbers."""
    sizes = np.bincount(text, minlength=texts)
    total = np.zeros(texts, np.uint64)
    at = first_of_runs(text)
    if len(at):
        total[text[at]] = np.add.reduceat(mix(shingle + np.uint64(1)), at)
    return sizes, mix(total + sizes.astype(np.uint64)) & ~_ODD


def _candidates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges between classes that agree on a whole fragment, each class agreeing on enough of them.

    A class takes part at two levels, its own and the one below; the lowest bit of its
    key tells them apart.
    """
    bits, levels = bucket_bits(docs.sparkSession), Levels(percent)
    kinds = {"fragments": np.uint64, "classes": np.uint64, "needed": np.uint16}
    shape = "bucket int, " + ", ".join(f"{name} binary" for name in kinds)

    def distinct(columns: list[np.ndarray]) -> list[np.ndarray]:
        order = np.lexsort((columns[1], columns[0]))
        fragment, key, needed = (c[order] for c in columns)
        new = np.concatenate(([True], (fragment[1:] != fragment[:-1]) | (key[1:] != key[:-1])))[: len(key)]
        return [fragment[new], key[new], needed[new]]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))], ["bucket", *kinds])

    def dealt(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = distinct([np.concatenate([x[i] for x in found]) for i in range(3)])
        return batch([(b, *(packed(c[s]) for c in columns)) for b, s in deal(columns[0], bits)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for texts in batches:
            for row, stop, words in slices(texts, "text", lower=True):
                text, shingle = shingle_sets(words, size)
                sizes, keys = class_keys(text, shingle, stop - row)
                level = levels.of(sizes)
                for at in (level, level - 1):
                    of, fragment, needed = fragment_keys(text, shingle, sizes, at, levels)
                    found.append((fragment, (keys | (at & 1).astype(np.uint64))[of], np.clip(needed, 1, 65535).astype(np.uint16)[of]))
                    held += len(of)
                if held >= HELD_KEYS:
                    yield dealt(found)
                    found, held = [], 0
        if held:
            yield dealt(found)

    def shared(table: pa.Table) -> pa.Table:
        columns = distinct([unpacked(table.column(name), kind) for name, kind in kinds.items()])
        at = first_of_runs(columns[0])
        runs = np.diff(np.append(at, len(columns[0])))
        return pa.Table.from_batches([batch([(table.column("bucket")[0].as_py(), *(packed(c[np.repeat(runs > 1, runs)]) for c in columns))])])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            key, needed = (unpacked(rows.column(name), kinds[name]) for name in ("classes", "needed"))
            key, first, number = np.unique(key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(needed[first].astype(np.int64)), pa.array(number)], ["class", "needed", "n"])

    groups = stored(docs.select("text").mapInArrow(cut, shape).groupBy("bucket").applyInArrow(shared, shape), "fragments")
    enough = groups.select("classes", "needed").mapInArrow(count, "class long, needed long, n long").groupBy("class").agg(F.max("needed").alias("needed"), F.sum("n").alias("n"))
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(enough.where("n >= needed"), "class", FILTER_BITS))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                fragment, key = (np.frombuffer(rows.column(name)[i].as_py(), np.uint64) for name in ("fragments", "classes"))
                keep = wanted.value(key)
                fragment, key = fragment[keep], (key[keep] & ~_ODD).view(np.int64)
                if len(key):
                    at = first_of_runs(fragment)
                    least = np.repeat(np.minimum.reduceat(key, at), np.diff(np.append(at, len(key))))
                    other = key != least
                    pairs = np.unique(np.stack((key[other], least[other]), 1), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.select("fragments", "classes").mapInArrow(meet, "a long, b long").distinct()


def links_between(sizes: np.ndarray, owner: np.ndarray, shingle: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest set reachable by links: overlaps are counted per fragment of shingles, then summed."""
    count = len(sizes)
    order = np.argsort(shingle)
    owner, shingle = owner[order], shingle[order]
    at = first_of_runs(shingle)
    runs = np.diff(np.append(at, len(shingle)))
    column = np.repeat(np.cumsum(runs > 1) - 1, runs)
    shared = np.repeat(runs > 1, runs)
    owner, column = owner[shared], column[shared]
    overlap = np.zeros((count, count), np.float32 if sizes.max(initial=0) < 1 << 24 else np.float64)
    width = min(COLUMNS, int(column[-1]) + 1) if len(column) else 0
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, max(1, width)):
        lo, hi = np.searchsorted(column, (begin, begin + width))
        part = np.zeros((count, width), overlap.dtype)
        part[owner[lo:hi], column[lo:hi] - begin] = 1
        overlap += part @ part.T
    linked = 100 * overlap.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :] - overlap.astype(np.float64))
    label = np.full(count, -1)
    for root in range(count):
        if label[root] >= 0:
            continue
        label[root], edge = root, np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(0) & (label < 0))
            label[edge] = root
    return label


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal values in `names`, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch.column(n).to_numpy() for n in names], 1)
        if len(values) == 0:
            continue
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        begin = 0
        for end in [*cuts, len(values)]:
            if last is not None and tuple(values[begin]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last, begin = tuple(values[begin]), end
    if held:
        yield pa.Table.from_batches(held)


def _links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """A spanning forest of the true links inside every cluster (node, component, level of the set's size).

    Linked sets lie in the same or in adjacent levels, so each set meets those of
    its own level and of the next one on either side.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(clusters, "node", FILTER_BITS))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for row, stop, words in slices(batch, "text", lower=True):
                text, shingle = shingle_sets(words, size)
                sizes, keys = class_keys(text, shingle, stop - row)
                ends = np.cumsum(sizes)
                rows = []
                for i in np.flatnonzero(wanted.value(keys) & (sizes > 0)):
                    if (key := int(keys[i].view(np.int64))) not in given:
                        given.add(key)
                        rows.append((key, int(sizes[i]), packed(shingle[ends[i] - sizes[i] : ends[i]])))
                if len(given) > 1_000_000:
                    given.clear()
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["node", "size", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["component", "range", "low", "high"]):
            node, at = np.unique(group.column("node").to_numpy(), return_index=True)
            if len(node) < 2:
                continue
            sizes = group.column("size").to_numpy()[at]
            label = links_between(sizes, np.repeat(np.arange(len(node)), sizes), unpacked(group.column("shingles").take(at), np.uint64), percent)
            other = np.flatnonzero(label != np.arange(len(node)))
            if len(other):
                yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[label[other]])], ["a", "b"])

    ranges = clusters.withColumn("range", F.explode(F.array("level", F.col("level") - 1))).drop("level")
    blocks = ranges.groupBy("component", "range").agg(F.count("*").alias("n")).where("n > 1").select("component", "range", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = docs.select("text").mapInArrow(sets, "node long, size long, shingles binary").join(ranges.join(blocks, ["component", "range"]), "node")
    own = F.expr("pmod(xxhash64(node), blocks)")
    paired = members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    names = ["component", "range", "low", "high"]
    keys = [F.col("component"), F.col("range"), F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")]
    dealt = paired.select(*keys, "node", "size", "shingles").repartition(*names)
    return dealt.sortWithinPartitions(*names).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Connect documents whose word-shingle sets have a Jaccard similarity of `percent` / 100 or more.

    Letters A-Z count as a-z.  Returns one row per input row: the id,
    `n_shingles` and `component_id`, the smallest id reachable by links.  A null
    or wordless text has no shingles and stands alone; a row with a null id gets
    the smallest id of its component, or null when alone.  Other columns of the
    input are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    levels = Levels(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, words in slices(batch, "text", lower=True):
                text, shingle = shingle_sets(words, size)
                sizes, keys = class_keys(text, shingle, stop - row)
                key = pa.array(keys.view(np.int64), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, stop - row), pa.array(sizes), key, pa.array(levels.of(sizes))], ["doc_id", "n_shingles", "node", "level"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, node long, level long"), "classes")
    clusters = components(_candidates(docs, size, percent)).join(described.select("node", "level").distinct(), "node")
    linked = components(_links(docs, clusters, size, percent))
    labelled = described.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
