"""Remove passages that recur anywhere in a corpus, word for word, with automata of the recurring passages.

A passage recurs if a window of `length` consecutive words also starts
somewhere else, in the same document or another.

1. Every window names one short anchor phrase inside it (the phrase with the
   smallest hash), so equal windows name equal anchors.  Anchors that occur once
   rule out most of the corpus.
2. The remaining windows are counted exactly by their hash, and each block of
   documents is told which of its windows recur.
3. A block compiles its recurring passages, each distinct one once and in shards
   of bounded size, into Aho-Corasick automata, streams all its documents through
   them and drops the words of every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.exchange import KeyFilter, bucket_bits, deal, filter_of, first_of_runs, key_bits, packed, unpacked
from hearth.llm.words import Words, slices

FILTER_BITS = 27
BLOCKS_PER_BUCKET = 2
SHARD_CHARACTERS = 2_000_000
_PLACE = np.uint64((1 << 28) - 1)


def anchors(words: Words, length: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of `length` words: its first word, its anchor's first word, and its anchor's hash."""
    window, _ = words.runs(length)
    at, key = words.runs(phrase)
    every = np.full(len(words.hash) + 1, np.iinfo(np.uint64).max)
    every[at] = key
    least = (every & ~_PLACE) | np.arange(len(every), dtype=np.uint64)
    span, want = 1, length - phrase + 1
    while 2 * span <= want:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    if want > span:
        least[: -(want - span)] = np.minimum(least[: -(want - span)], least[want - span :])
    place = (least[window] & _PLACE).astype(np.int64)
    return window, place, every[place]


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Which entries of a sorted array are the first or second of their value: enough to see that it recurs."""
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keep


def _recurring_anchors(docs: DataFrame, length: int, phrase: int) -> KeyFilter:
    bits = bucket_bits(docs.sparkSession)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for _, _, words in slices(batch, "text"):
                _, place, key = anchors(words, length, phrase)
                found.append(key[first_of_runs(place)])
            keys = np.sort(np.concatenate(found))
            keys = keys[at_most_twice(keys)]
            if rows := [(b, packed(keys[s])) for b, s in deal(keys, bits)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))], ["bucket", "keys"])

    def recur(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        keys = np.sort(unpacked(table.column("keys"), np.uint64))
        piece = key_bits(keys[1:][keys[1:] == keys[:-1]], bucket, bits, FILTER_BITS)
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "piece": pa.array([piece], pa.binary())})

    dealt = docs.select("text").mapInArrow(name, "bucket int, keys binary")
    return filter_of(dealt.groupBy("bucket").applyInArrow(recur, "bucket int, piece binary"), FILTER_BITS, bits)


def _recurring_windows(docs: DataFrame, length: int, phrase: int) -> DataFrame:
    """For each block, the hashes of its windows that recur anywhere."""
    bits = bucket_bits(docs.sparkSession)
    may_recur = docs.sparkSession.sparkContext.broadcast(_recurring_anchors(docs, length, phrase))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            windows, blocks = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
            for row, _, words in slices(batch, "text"):
                window, _, anchor = anchors(words, length, phrase)
                keep = may_recur.value(anchor)
                windows.append(words.runs(length)[1][keep])
                blocks.append(block[row + words.text_of_word()[window[keep]]])
            key, of = np.concatenate(windows), np.concatenate(blocks)
            order = np.lexsort((of, key))
            key, of = key[order], of[order]
            keep = np.ones(len(key), bool)
            keep[2:] = (key[2:] != key[:-2]) | (of[2:] != of[:-2])
            key, of = key[keep], of[keep]
            if rows := [(b, packed(key[s]), packed(of[s])) for b, s in deal(key, bits)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "windows", "blocks"])

    def confirm(table: pa.Table) -> pa.Table:
        key, of = unpacked(table.column("windows"), np.uint64), unpacked(table.column("blocks"), np.int32)
        order = np.lexsort((key, of)) if len(key) else np.empty(0, np.int64)
        by_key = np.sort(key)
        again = np.unique(by_key[1:][by_key[1:] == by_key[:-1]])
        key, of = key[order], of[order]
        keep = np.isin(key, again)
        keep[1:] &= (key[1:] != key[:-1]) | (of[1:] != of[:-1])
        key, of = key[keep], of[keep]
        at = first_of_runs(of)
        values = [packed(x) for x in np.split(key, at[1:])] if len(at) else []
        return pa.table({"block": pa.array(of[at], pa.int32()), "windows": pa.array(values, pa.binary())})

    dealt = docs.select("block", "text").mapInArrow(cut, "bucket int, windows binary, blocks binary")
    return dealt.groupBy("bucket").applyInArrow(confirm, "block int, windows binary")


class _Text:
    """One document's words joined by single spaces, one character a byte, with the place of each word's end."""

    def __init__(self, raw: bytes):
        self.words = raw.split()
        self.line = (b" " + b" ".join(self.words) + b" ").decode("latin-1")
        self.ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1)

    def passage(self, first: int, last: int) -> str:
        return self.line[(self.ends[first - 1] if first else 0) : self.ends[last] + 1]


def _automata(passages: dict[str, int]) -> Iterator[ahocorasick.Automaton]:
    """Automata over the passages, each of about `SHARD_CHARACTERS`; a found passage gives its number of words."""
    automaton, held = ahocorasick.Automaton(), 0
    for passage, count in passages.items():
        automaton.add_word(passage, count)
        held += len(passage)
        if held >= SHARD_CHARACTERS:
            automaton.make_automaton()
            yield automaton
            automaton, held = ahocorasick.Automaton(), 0
    if held:
        automaton.make_automaton()
        yield automaton


def remove_repeats(docs: DataFrame, length: int = 35, phrase: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every word that lies in a recurring window of `length` words.

    Windows are judged on the input, not on what is left, so every copy of a
    passage goes.  Returns one row per input row: the id, `text` (the kept words
    joined by one space; empty for a null text), `n_words` and `n_removed`.
    Other columns are ignored; repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    blocks = BLOCKS_PER_BUCKET << bucket_bits(spark)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def clean(documents: pa.Table, recurring: pa.Table) -> pa.Table:
        known = np.unique(unpacked(recurring.column("windows"), np.uint64)) if recurring.num_rows else np.empty(0, np.uint64)
        texts: list[_Text] = []
        passages: dict[str, int] = {}
        for batch in documents.to_batches():
            for row, stop, words in slices(batch, "text"):
                base = len(texts)
                texts += [_Text(words.data[a:b].tobytes()) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
                if not len(known):
                    continue
                at, key = words.runs(length)
                at = at[known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key]
                if not len(at):
                    continue
                cuts = np.flatnonzero(np.diff(at) > 1)
                for first, last in zip(at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)]):
                    text = int(np.searchsorted(words.first, first, "right")) - 1
                    begin = int(words.first[text])
                    passages[texts[base + text].passage(int(first) - begin, int(last) - begin + length - 1)] = int(last - first) + length
        covered = [np.zeros(len(t.words) + 1, np.int64) for t in texts]
        for automaton in _automata(passages):
            for text, cover in zip(texts, covered):
                if found := list(automaton.iter(text.line)):
                    end, count = np.array(found, np.int64).T
                    last = np.searchsorted(text.ends, end)
                    np.add.at(cover, last - count + 1, 1)
                    np.add.at(cover, last + 1, -1)
        kept, removed = [], []
        for text, cover in zip(texts, covered):
            gone = np.cumsum(cover[:-1]) > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(text.words, gone.tolist()) if not g] if removed[-1] else text.words))
        return pa.table({
            "doc_id": documents.column("doc_id"),
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array([len(t.words) for t in texts], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        })

    windows = _recurring_windows(docs, length, phrase)
    return docs.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(clean, f"doc_id {id_type}, text string, n_words long, n_removed long")
