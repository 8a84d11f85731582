"""Ranked search for many texts at once over a compressed block index, by Block-Max MaxScore.

`build_index` turns documents into shards.  A shard holds one postings list per
term, cut into blocks of documents.  Every block names its competitive postings
(those that no other one beats in both count and document length), so that its
highest possible contribution is exact under any corpus statistics.

`search` reads the shards once for each block of queries.  Lists whose bounds
together stay below the k-th best score so far cannot bring in a document of
their own.  For the documents found in the other lists, the maxima of single
blocks decide whether a block is decompressed at all.  The best of every shard
are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.exchange import first_of_runs, stored
from hearth.llm.words import PUNCTUATION, slices

BLOCK = 128  # postings
SHARD = 1 << 20  # postings that close a shard; one document is never cut
QUERIES = 4096  # that are searched in one pass over the index
#: Arrays of a shard.  Per document: length; per term: hash, number of blocks, bytes of a number; per block: postings,
#: competitive postings, first document; then the competitive postings and the compressed ones.
_ARRAYS = {"lengths": "<u4", "terms": "<u8", "blocks": "<u4", "widths": "u1", "sizes": "u1", "peaks": "u1", "starts": "<u4", "tops": "<u4", "data": "u1"}


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after another."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _begins(size: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(size, dtype=np.int64)))


def _shard(ids: pa.Array, length: np.ndarray, term: np.ndarray, doc: np.ndarray, count: np.ndarray, most: int) -> dict[str, np.ndarray]:
    """Arrays of the shard whose postings are (term, doc, count); documents are numbered in the order of their ids."""
    order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc = place[doc]
    by_term = np.lexsort((doc, term))
    term, doc, count = term[by_term], doc[by_term], count[by_term]
    lists = first_of_runs(term)
    sizes = np.diff(np.append(lists, len(term)))
    blocks = -(-sizes // most)
    begin = np.repeat(lists, blocks) + most * _runs(np.zeros(len(blocks), np.int64), blocks)
    size = np.diff(np.append(begin, len(term)))
    block = np.repeat(np.arange(len(begin)), size)

    words = length[order][doc]
    best = np.lexsort((words, -count, block))  # the highest counts first; later ones compete only in shorter documents
    falling = words[best] + (len(begin) - block[best]) * (int(length.max(initial=0)) + 1)
    competes = np.concatenate(([True], falling[1:] < np.minimum.accumulate(falling)[:-1]))[: len(best)]
    peak = best[competes]

    pair = np.stack((doc - doc[begin][block], count), 1)
    width = np.array([1, 2, 4])[np.searchsorted([1 << 8, 1 << 16], np.maximum.reduceat(pair.max(1), lists), "right")]
    data = np.empty(int((2 * width * sizes).sum()), np.uint8)
    for w in (1, 2, 4):
        data[np.repeat(width == w, 2 * width * sizes)] = pair[np.repeat(width == w, sizes)].astype(f"<u{w}").ravel().view(np.uint8)
    peaks, tops = np.bincount(block[peak], minlength=len(begin)), np.stack((count[peak], words[peak]), 1).ravel()
    return dict(zip(_ARRAYS, (length[order], term[lists], blocks, width, size, peaks, doc[begin], tops, data)))


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The search index of `docs`, stored: one row per shard.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII, with
    A-Z as a-z.  Texts without a term, null ones included, are left out.  Every
    row is a document of its own, also where ids repeat or are null.  A shard is
    closed at `shard` postings, a block holds up to `block` (255 at most).
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, stop, words in slices(batch, "text", lower=True, apart=PUNCTUATION):
                order = np.argsort(words.hash, kind="stable")
                term, doc = words.hash[order], words.text_of_word()[order]
                at = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))[: len(term)])
                held.append((batch.column("id").slice(row, stop - row), np.diff(words.first), term[at], doc[at], np.diff(np.append(at, len(term)))))
                size += len(at)
                if size >= shard:
                    yield closed(held)
                    held, size = [], 0
        if size:
            yield closed(held)

    def closed(held: list[tuple]) -> pa.RecordBatch:
        first = _begins(np.array([len(part[1]) for part in held]))
        length, term, count = (np.concatenate([part[i] for part in held]) for i in (1, 2, 4))
        doc = np.concatenate([part[3] + at for part, at in zip(held, first)])
        filled = length > 0
        ids = pa.chunked_array([part[0] for part in held]).combine_chunks().filter(pa.array(filled))
        arrays = _shard(ids, length[filled], term, (np.cumsum(filled) - 1)[doc], count, block)
        columns = [pa.array([arrays[name].astype(code).tobytes()], pa.binary()) for name, code in _ARRAYS.items()]
        sorted_ids = ids.take(pc.sort_indices(ids, null_placement="at_end"))
        offsets = pa.array([0, len(ids)], pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([len(ids)]), pa.array([int(length.sum())]), pa.ListArray.from_arrays(offsets, sorted_ids), *columns], ["docs", "words", "ids", *_ARRAYS])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shape = f"docs long, words long, ids array<{kind}>, " + ", ".join(f"{name} binary" for name in _ARRAYS)
    return stored(rows.mapInArrow(shards, shape), "search-index")


class Shard:
    """The lists of one shard that some query asks for, with the exact upper bound of every block."""

    def __init__(self, row: dict, wanted: np.ndarray, docs: int, words: int):
        a = {name: np.frombuffer(row[name], code) for name, code in _ARRAYS.items() if name in row}
        self.data, self.width, self.start, self.size = a["data"], a["widths"], a["starts"].astype(np.int64), a["sizes"].astype(np.int64)
        kind, back = np.unique(a["lengths"], return_inverse=True)
        norms = np.array([10 + 90 * int(n) * docs // words for n in kind], np.int64)
        self.norm = norms[back]
        at = np.minimum(np.searchsorted(a["terms"], wanted), len(a["terms"]) - 1)
        self.held = a["terms"][at] == wanted
        self.first, self.count = _begins(a["blocks"])[at], a["blocks"][at].astype(np.int64)
        self.begin = _begins(2 * np.repeat(self.width, a["blocks"]) * self.size)
        self.width = self.width[at]
        peaks, top = _begins(a["peaks"]), a["tops"].astype(np.int64).reshape(-1, 2)
        self.most = np.maximum.reduceat(impact(top[:, 0], norms[np.searchsorted(kind, top[:, 1])]), peaks[:-1])
        self.bound = np.zeros(len(wanted), np.int64)
        for i in np.flatnonzero(self.held):
            self.bound[i] = self.most[self.first[i] : self.first[i] + self.count[i]].max()

    def postings(self, term: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Decompress a term's list, or some blocks of it: documents, and what the term adds to each before its weight."""
        width = int(self.width[term])
        if blocks is None:
            blocks = slice(self.first[term], self.first[term] + self.count[term])
            data = self.data[self.begin[blocks.start] : self.begin[blocks.stop]]
        else:
            data = self.data[_runs(self.begin[blocks], 2 * width * self.size[blocks])]
        pair = data.view(f"<u{width}").reshape(-1, 2).astype(np.int64)
        doc = pair[:, 0] + np.repeat(self.start[blocks], self.size[blocks])
        return doc, impact(pair[:, 1], self.norm[doc])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents that score `floor` or more, and their scores; ties go to the earlier document."""
        here = self.held[terms]
        terms, weights = terms[here], weights[here]
        order = np.argsort(self.bound[terms] * weights, kind="stable")
        terms, weights = terms[order], weights[order]
        reach = _begins(self.bound[terms] * weights)  # the most that the first lists add up to
        score, left = np.zeros(len(self.norm), np.int64), len(terms)

        def kth(of: np.ndarray) -> int:
            return int(np.partition(of, len(of) - k)[len(of) - k]) if len(of) >= k else 0

        while left and reach[left] >= floor:
            left -= 1
            doc, value = self.postings(terms[left])
            score[doc] += weights[left] * value
            floor = max(floor, kth(score[doc]))
        found = np.flatnonzero(score)
        found = found[score[found] + reach[left] >= floor]
        while left and len(found):
            left -= 1
            first, count = self.first[terms[left]], self.count[terms[left]]
            block = np.maximum(np.searchsorted(self.start[first : first + count], found, "right") - 1, 0) + first
            keep = score[found] + weights[left] * self.most[block] + reach[left] >= floor
            found, block = found[keep], block[keep]
            if len(found):
                doc, value = self.postings(terms[left], np.unique(block))
                score[doc] += weights[left] * value
                floor = max(floor, kth(score[found]))
        found = found[score[found] >= floor]
        found = found[np.argsort(-score[found], kind="stable")[:k]]
        return found, score[found]


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs `count` times adds for each unit of its weight: it saturates, sooner in short documents."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted `terms` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                held, blocks, sizes = (np.frombuffer(row[name], _ARRAYS[name]) for name in ("terms", "blocks", "sizes"))
                at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
                total += np.where(held[at] == terms, np.add.reduceat(sizes.astype(np.int64), _begins(blocks)[:-1])[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = index.select("terms", "blocks", "sizes").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms), np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return total


def search(index: DataFrame, items: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The `k` documents that score highest for every item: the item's id, rank from 1, doc_id and score.

    A document's score sums weight times `impact` over the item's terms, each
    counted once.  The weight is 1000 times the logarithm of how rare the term is,
    rounded down.  Only scores above 0 count; ties go to the smaller doc_id, null
    last.  Every row of `items` is searched, also where ids repeat or are null.
    Items pass through the driver, `QUERIES` at a time.
    """
    spark = index.sparkSession
    docs, words = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    asked, found = f"item long, {id_column} {items.schema[id_column].dataType.simpleString()}", f"item long, doc_id {index.schema['ids'].dataType.elementType.simpleString()}, score long"
    results = spark.createDataFrame([], asked).join(spark.createDataFrame([], found), "item")
    rows, number = items.select(id_column, text_column).toLocalIterator(), 0
    while docs and (some := list(islice(rows, QUERIES))):
        names = spark.createDataFrame([(number + i, row[0]) for i, row in enumerate(some)], asked)
        best = index.select("ids", *_ARRAYS).mapInArrow(_searcher(index, [row[1] for row in some], number, docs, words, k), found)
        results = results.unionByName(names.join(best, "item"))
        number += len(some)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(id_column, "rank", "doc_id", "score")


def _searcher(index: DataFrame, texts: list[str | None], number: int, docs: int, words: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that finds the best documents for some items, numbered from `number`, in one part of the index."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    asked = [np.unique(part.hash[part.first[i] : part.first[i + 1]]) for row, stop, part in slices(batch, "text", lower=True, apart=PUNCTUATION) for i in range(stop - row)]
    terms, place = np.unique(np.concatenate(asked), return_inverse=True)
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(df) + 1))) for df in _document_counts(index, terms)], np.int64)
    sent = index.sparkSession.sparkContext.broadcast((terms, weight, np.split(place, np.cumsum([len(a) for a in asked])[:-1])))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, queries = sent.value
        top = np.zeros((len(queries), k), np.int64)  # the best scores of each item so far, the k-th first
        held = []
        for batch in batches:
            for at in range(batch.num_rows):
                shard = Shard({name: batch.column(name)[at].as_py() for name in _ARRAYS}, terms, docs, words)
                for item, query in enumerate(queries):
                    found, score = shard.best(query, weight[query], k, max(1, int(top[item, 0])))
                    if len(found):
                        top[item] = np.sort(np.concatenate((top[item], score)))[-k:]
                        held.append((np.full(len(found), item), batch.column("ids")[at].values.take(pa.array(found)), score))
        if held:
            item, score = (np.concatenate([part[i] for part in held]) for i in (0, 2))
            keep = score >= top[item, 0]
            ids = pa.chunked_array([part[1] for part in held]).combine_chunks().filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([pa.array(item[keep] + number), ids, pa.array(score[keep])], ["item", "doc_id", "score"])

    return best
