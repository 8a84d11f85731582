"""Find benchmark items inside a corpus by latent semantic retrieval, even when they are paraphrased.

TF-IDF vectors of the benchmark's passages, weighted by document frequencies over
the whole corpus, are reduced by a distributed randomised singular value
decomposition.  Windows of every document are folded into the same latent space;
those close to an item are candidates.  A candidate counts if the longest common
subsequence covers most of the item, or covers less of it but holds the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hearth.llm.exchange import first_of_runs, packed
from hearth.llm.words import PUNCTUATION, Words, slices

ITEMS_AT_ONCE = 5_000
RANK = 64
NEAREST = 0.5
HELD = 0.4  # share of an item's own latent weight that a window must have in its direction
COPIED, PARAPHRASED, ANSWERED = 0.75, 0.5, 0.8
STEPS = 4  # windows begin at every quarter of their length
SHORTEST = 8


class Items(NamedTuple):
    """Benchmark passages as term numbers, with the terms that stand for each one's answer."""

    ids: list
    terms: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray


def _words(texts: list[str | None]) -> list[np.ndarray]:
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [w.hash[a:b] for _, _, w in slices(batch, "text", True, PUNCTUATION) for a, b in zip(w.first[:-1], w.first[1:])]


def _items(rows: tuple) -> Items:
    words, answers = _words([r["text"] for r in rows]), _words([r["answer"] for r in rows])
    answers = [a if len(a) else w[-5:] for a, w in zip(answers, words)]
    vocabulary = np.unique(np.concatenate([*words, *answers, np.empty(0, np.uint64)]))
    return Items([r["item_id"] for r in rows], *([np.searchsorted(vocabulary, x) for x in y] for y in (words, answers)), vocabulary)


def term_numbers(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """The vocabulary's number of every word, -1 for others."""
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words.hash, at, -1)


def _document_frequency(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each term occurs, and (last) how many documents there are."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value) + 1, np.int64)
        for batch in batches:
            for row, stop, words in slices(batch, "text", True, PUNCTUATION):
                term = term_numbers(words, sent.value)
                key = np.sort((words.text_of_word() * len(sent.value) + term)[term >= 0])
                total[:-1] += np.bincount(key[first_of_runs(key)] % len(sent.value), minlength=len(sent.value))
                total[-1] += stop - row
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return total


def _latent_space(spark, items: Items, weight: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors (terms by rank) of the items' TF-IDF rows, by subspace iteration from a random start.

    Each step sums A'(A Q) over partitions of items; only terms by rank numbers move.
    """
    rows = spark.createDataFrame([(packed(t),) for t in items.terms if len(t)], "terms binary")
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(weight), rank)))[0]
    for _ in range(3):
        sent = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(sent.value)
            for batch in batches:
                for row in batch.column("terms"):
                    term, n = np.unique(np.frombuffer(row.as_py(), np.int64), return_counts=True)
                    value = n * weight[term]
                    value = value / max(np.linalg.norm(value), 1e-12)
                    total[term] += np.outer(value, value @ sent.value[term])
            yield pa.RecordBatch.from_arrays([pa.array([packed(total)], pa.binary())], ["product"])

        product = sum(np.frombuffer(bytes(r[0])).reshape(basis.shape) for r in rows.mapInArrow(multiply, "product binary").toLocalIterator())
        basis = np.linalg.qr(product)[0]
        sent.unpersist()
    return basis


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for term in passage.tolist():
        if match := places.get(term):
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


def overlap(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of the item's words that the passage has in the same order; a very short item must stand there whole."""
    if len(item) < SHORTEST:
        return float(packed(item) in packed(passage))
    return common_subsequence(item, passage) / len(item)


class Searcher(NamedTuple):
    """What a task needs to look for the items: their latent vectors, and for each window length the items it suits.

    With each length goes the most that a term can add to a window's share of any such item's weight.
    """

    items: Items
    space: np.ndarray
    latent: np.ndarray
    weight: np.ndarray
    groups: list[tuple[int, np.ndarray, np.ndarray]]


def term_weights(frequency: np.ndarray) -> np.ndarray:
    """The commoner a term, the less it weighs, but one that every document holds still counts: an item may have no others."""
    return np.log1p((frequency[-1] + 1) / (frequency[:-1] + 1))


def searcher(items: Items, space: np.ndarray) -> Searcher:
    """`space` holds the weighted singular vectors of the terms."""
    latent = np.stack([space[t].sum(0) for t in items.terms])
    weight = np.maximum(np.linalg.norm(latent, axis=1), 1e-12)
    latent /= weight[:, None]
    lengths = np.array([len(t) for t in items.terms])
    groups, size = [], SHORTEST
    while size < 2 * lengths.max(initial=0):
        if len(own := np.flatnonzero((lengths <= size) & ((lengths > size // 2) | (size == SHORTEST)) & (lengths > 0))):
            added = np.zeros(len(space), np.float32)
            for some in range(0, len(own), 256):
                part = own[some : some + 256]
                np.maximum(added, (space @ (latent[part] / weight[part, None]).T).max(1), out=added)
            groups.append((size, own, added))
        size *= 2
    return Searcher(items, space, latent, weight, groups)


def leaks(words: Words, known: Searcher) -> list[tuple]:
    """(text, item, share, answered, first word, last word) of every item found in every text."""
    term = term_numbers(words, known.items.vocabulary)
    at = np.flatnonzero(term >= 0)
    if not len(at):
        return []
    text, term_at = words.text_of_word()[at], term[at]
    best: dict[tuple[int, int], tuple] = {}
    for size, own, added in known.groups:
        step = size // STEPS
        cell = (at - words.first[text]) // step + (words.first[text] // step + 2 * STEPS * text + STEPS)
        total = np.cumsum(np.bincount(cell, added[term_at], int(cell[-1]) + STEPS + 1))
        starts = np.flatnonzero(total[STEPS:] - total[:-STEPS] >= HELD - 1e-4) + 1
        if not len(starts):
            continue
        used = np.zeros(len(total) + STEPS, bool)
        used[starts[:, None] + np.arange(STEPS)] = True
        held = np.flatnonzero(used[cell])
        begin = first_of_runs(cell[held])
        sums, cells = np.add.reduceat(known.space[term_at[held]], begin), cell[held][begin]
        lo = np.searchsorted(cell, starts)
        for some in range(0, len(lo), 8192):
            first, start = lo[some : some + 8192], starts[some : some + 8192]
            window = np.zeros((len(first), sums.shape[1]), np.float32)
            for step_on in range(STEPS):
                place = np.minimum(np.searchsorted(cells, start + step_on), len(cells) - 1)
                there = cells[place] == start + step_on
                window[there] += sums[place[there]]
            length = np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-12)
            near = window @ known.latent[own].T >= np.maximum(NEAREST * length, HELD * known.weight[own])
            for w, i in zip(*np.nonzero(near)):
                of, item = int(text[first[w]]), int(own[i])
                if best.get((of, item), (0,))[0] == 1:
                    continue
                begin, end = words.first[of], words.first[of + 1]
                a = max(int(at[first[w]]) - step, int(begin))
                b = min(a + size + 3 * step, int(end))
                wanted, present = known.items.terms[item], set(term[a:b].tolist())
                if sum(map(present.__contains__, wanted.tolist())) < PARAPHRASED * len(wanted):
                    continue
                share = overlap(wanted, term[a:b])
                if share >= PARAPHRASED and share > best.get((of, item), (0,))[0]:
                    answer = known.items.answers[item]
                    best[of, item] = share, float(np.isin(answer, term[a:b]).mean()), a - int(begin), b - int(begin)
    return [(*key, *x) for key, x in sorted(best.items()) if x[0] >= COPIED or x[0] >= PARAPHRASED and x[1] >= ANSWERED]


def _search(docs: DataFrame, items: Items, id_field: StructField, rank: int) -> DataFrame:
    spark = docs.sparkSession
    frequency = _document_frequency(docs, items.vocabulary)
    weight = term_weights(frequency)
    space = (_latent_space(spark, items, weight, min(rank, len(weight))) * weight[:, None]).astype(np.float32)
    sent = spark.sparkContext.broadcast(searcher(items, space))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in slices(batch, "text", True, PUNCTUATION):
                if found := leaks(words, sent.value):
                    text, *columns = zip(*found)
                    kinds = pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([row + t for t in text])), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                        ["doc_id", "item", "share", "answered", "first_word", "last_word"],
                    )

    found = docs.mapInArrow(find, f"doc_id {id_type}, item long, share double, answered double, first_word long, last_word long")
    numbers = spark.createDataFrame(list(enumerate(items.ids)), StructType([StructField("item", LongType()), id_field]))
    return found.join(F.broadcast(numbers), "item").select("doc_id", "item_id", "share", "answered", "first_word", "last_word")


def find_contamination(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> DataFrame:
    """Which documents hold which benchmark items, whole or paraphrased.

    `benchmark` has item_id, text and, if known, answer; without an answer the
    item's own last words stand for it.  Case and ASCII punctuation do not count.
    Returns doc_id, item_id, `share` (of the item's words, in order, found in the
    document), `answered` (share of the answer's words found there) and the word
    range searched.  Items and documents without words match nothing.

    Items are handled in blocks of `ITEMS_AT_ONCE`, so what is sent to the tasks
    stays bounded for any benchmark; every document is compared with every item.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null").toLocalIterator()
    results = [_search(docs.select("doc_id", "text"), items, benchmark.schema["item_id"], rank) for some in batched(rows, ITEMS_AT_ONCE) if len((items := _items(some)).vocabulary)]
    if not results:
        return docs.select("doc_id").limit(0).crossJoin(benchmark.select("item_id").limit(0)).selectExpr("*", "0D share", "0D answered", "0L first_word", "0L last_word")
    return reduce(DataFrame.unionByName, results)
