"""Group spelling variants: distinct words of a corpus that differ by one inserted, deleted or replaced character.

The words of a vocabulary lie in a ring, a delimiter before each.  A bidirectional
FM-index of the ring extends a match by one character to either side.  Where two
words differ once, one of the halves of the first is whole in the second.  So a
word is searched twice: one half is matched exactly, and the match is extended
across the other half with one error allowed.

Words that share their first half share their first letters, and words that share
their second half share their last ones.  These letters deal the vocabulary out to
groups with an index each; a crowded group is cut into blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.exchange import stored

LETTERS = "A-Za-zÀ-ÿ"
BLOCK = 20_000  # words in one index
QUERIES = 8192  # words that are searched at once
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on


def count_words(docs: DataFrame, text_column: str = "text", letters: str = LETTERS, shortest: int = 6, least: int = 5) -> DataFrame:
    """How often each word of `shortest` letters or more occurs in all texts together, from `least` times on: word, n.

    A word is a maximal run of `letters`; A-Z count as a-z.  Null texts have none.
    """
    run = re.compile(f"[{letters}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    total.update(run.findall(text.as_py().encode().lower().decode()))
                if len(total) >= HELD_WORDS:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Ranks:
    """Symbols in the order of the rotations that follow them, as a wavelet matrix: one level per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.first = np.searchsorted(np.sort(symbols), np.arange(kinds))
        self.levels = []
        for bit in reversed(range(max(1, (kinds - 1).bit_length()))):
            one = (symbols >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~one))).astype(np.int32)))
            symbols = np.concatenate((symbols[~one], symbols[one]))
        self.base = self._follow(np.arange(kinds), np.zeros(kinds, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            at = np.where((symbol >> bit) & 1, zeros[-1] + at - zeros[at], zeros[at])
        return at

    def extend(self, begin: np.ndarray, size: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put a symbol before each match: where its rotations begin, how many there are, and how many have a smaller symbol there."""
        low, high, smaller = begin, begin + size, np.zeros(len(begin), np.int64)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            below, above = zeros[low].astype(np.int64), zeros[high].astype(np.int64)
            smaller += np.where(one, above - below, 0)
            low, high = np.where(one, zeros[-1] + low - below, below), np.where(one, zeros[-1] + high - above, above)
        return self.first[symbol] + low - self.base[symbol], high - low, smaller

    def branches(self, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every symbol that stands before each match: number of the match, symbol."""
        match, symbol, low, high = np.arange(len(begin)), np.zeros(len(begin), np.int64), begin, begin + size
        for bit, zeros in self.levels:
            below, above = zeros[low].astype(np.int64), zeros[high].astype(np.int64)
            match, symbol = np.tile(match, 2), np.concatenate((symbol, symbol | (1 << bit)))
            low, high = np.concatenate((below, zeros[-1] + low - below)), np.concatenate((above, zeros[-1] + high - above))
            some = high > low
            match, symbol, low, high = match[some], symbol[some], low[some], high[some]
        return match, symbol


def _rotations(ring: np.ndarray) -> np.ndarray:
    """Where the rotations of a ring without a period begin, in their order."""
    rank, step, most = ring.astype(np.int64), 1, max(len(ring), int(ring.max()) + 1)
    while True:
        key = rank * most + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(len(ring), np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1])))
        if rank[order[-1]] == len(ring) - 1:
            return order
        step *= 2


class WordIndex:
    """A bidirectional FM-index of distinct words, which `letters` are written with, and others that will be searched."""

    def __init__(self, words: list[str], letters: set[str]):
        codes = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), "<u4")
        self.alphabet = np.array([0, *sorted(map(ord, letters))], np.uint32)
        ring = np.searchsorted(self.alphabet, codes)
        order, mirrored = _rotations(ring), _rotations(ring[::-1])
        self.word = (np.cumsum(ring == 0) - 1)[order]
        self.before = Ranks(ring[order - 1], len(self.alphabet))
        self.after = Ranks(ring[::-1][mirrored - 1], len(self.alphabet))

    def near(self, words: list[str], second: bool) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words that differ from each given one by one error in its other half: number of the given word, of the found one.

        The first half is matched exactly, or the `second`.
        """
        exact, other = (self.after, self.before) if second else (self.before, self.after)
        length = np.array([len(w) for w in words])
        text = np.searchsorted(self.alphabet, np.frombuffer("".join(w[::-1] if second else w for w in words).encode("utf-32-le"), "<u4"))
        text, first = np.append(text, 0), np.cumsum(length) - length
        half = length - length // 2 if second else length // 2

        def at(query: np.ndarray, place: np.ndarray) -> np.ndarray:
            """The characters at these places of the words; a delimiter follows the last one."""
            return np.where(place < length[query], text[np.minimum(first[query] + place, len(text) - 1)], 0)

        query = np.arange(len(words))
        # A match: the word searched, the next place in it, and where its rotations begin in the two orders, and their number.
        near, far, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), len(self.word))
        for back in range(1, int(half.max(initial=0)) + 2):
            going = np.flatnonzero(back <= half[query] + 1)
            symbol = np.where(back <= half[query[going]], at(query[going], half[query[going]] - back), 0)
            near[going], size[going], smaller = exact.extend(near[going], size[going], symbol)
            far[going] += smaller
        right = (query, half, near, far, size)
        right = tuple(a[size > 0] for a in right)
        wrong = tuple(a[:0] for a in right)
        found = []
        while len(right[0]) or len(wrong[0]):
            query, place, near, far, size = wrong
            symbol = at(query, place)
            far, size, smaller = other.extend(far, size, symbol)
            wrong, done = (query, place + 1, near + smaller, far, size), (place == length[query]) & (size > 0)
            found.append((query[done], (wrong[3] if second else wrong[2])[done]))
            wrong = tuple(a[(size > 0) & ~done & (place < length[query])] for a in wrong)

            query, place, near, far, size = right
            match, symbol = other.branches(far, size)
            letter = symbol > 0
            match, symbol = match[letter], symbol[letter]
            far_next, size_next, smaller = other.extend(far[match], size[match], symbol)
            step = (query[match], place[match], near[match] + smaller, far_next, size_next)
            same = symbol == at(query[match], place[match])
            inserted = tuple(a[~same] for a in step)
            replaced = tuple(a[~same & (place[match] < length[query[match]])] for a in step)
            gone = (place < length[query]) & (at(query, place) != at(query, place + 1))  # of equal characters, the last one
            deleted = tuple(a[gone] for a in right)
            wrong = tuple(np.concatenate(a) for a in zip(wrong, inserted, (replaced[0], replaced[1] + 1, *replaced[2:]), (deleted[0], deleted[1] + 1, *deleted[2:])))
            right = tuple(a[same] for a in (step[0], step[1] + 1, *step[2:]))
        query, rotation = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return query, self.word[rotation]


def near_words(words: DataFrame, shortest: int = 6, block: int = BLOCK) -> DataFrame:
    """All pairs of words that differ by exactly one character, in both directions: word, n, near, near_n.

    `words` has distinct words of `shortest` characters or more, and n.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        second = key[0].as_py()
        words, counts = table.column("word").to_pylist(), table.column("n").to_numpy()
        held = np.flatnonzero(table.column("held").to_numpy(zero_copy_only=False))
        index = WordIndex([words[i] for i in held], set().union(*words))
        pairs = []
        for begin in range(0, len(words), QUERIES):
            one, other = index.near(words[begin : begin + QUERIES], second)
            one, other = one + begin, held[other]
            if second:  # pairs that share the first half too are found by it
                apart = np.array([not words[b].startswith(words[a][: len(words[a]) // 2]) for a, b in zip(one, other)], bool)
                one, other = one[apart], other[apart]
            pairs.append((one, other))
        one, other = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
        word = table.column("word")
        return pa.table({"word": word.take(one), "n": counts[one], "near": word.take(other), "near_n": counts[other]})

    letters = shortest // 2
    buckets = max(1, words.count() // (block // 2))
    end = F.explode(F.array(F.lit(False), F.lit(True))).alias("second")
    dealt = words.select("word", "n", end).withColumn("ends", F.when(F.col("second"), F.expr(f"right(word, {letters})")).otherwise(F.expr(f"left(word, {letters})")))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("ends"), F.lit(buckets))).drop("ends")
    blocks = dealt.groupBy("second", "bucket").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = dealt.join(blocks, ["second", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("held", F.pmod(F.xxhash64("word"), "blocks") == F.col("block")).drop("blocks")
    names = ["second", "bucket", "block"]
    return dealt.repartition(2 * buckets, *names).groupBy(*names).applyInArrow(compare, "word string, n long, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = 5, shortest: int = 6) -> DataFrame:
    """For every word the more frequent spelling that it is likely meant to be.

    `words` has distinct words of `shortest` characters or more and their number n
    (see `count_words`); rows with a null word are left out.  A word's `form` is its
    near word of largest n, if that is `ratio` times its own or more, ties to the
    smaller word; `root` is the last form that forms lead to, or the word itself.
    Also returns n, n_near (near words) and form_n.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    often = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("order"), "near"))
    found = near_words(words, shortest).groupBy("word").agg(F.count("*").alias("n_near"), F.min(often).alias("form"))
    forms = words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form.near").alias("form"), (-F.col("form.order")).alias("form_n"))
    forms = stored(forms.withColumn("root", F.coalesce("form", "word")), "forms")
    moved = 1
    while moved:  # each round doubles how far a root has been followed
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(further, "root").withColumn("moved", F.col("next") != F.col("root")).drop("root").withColumnRenamed("next", "root"), "forms")
        moved = forms.where("moved").limit(1).count()
        forms = forms.drop("moved")
    return forms.select("word", "form", "root", "n", "n_near", "form_n")
