"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hearth.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :])


def grouped(count):
    forms, rows = {}, {}
    for word, n in count.items():
        others = [(-m, w) for w, m in count.items() if near(word, w)]
        best = min(others, default=None)
        forms[word] = best[1] if best and -best[0] >= 5 * n else None
        rows[word] = [n, len(others)]
    for word in count:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (word, forms[word], root, *rows[word], count[forms[word]] if forms[word] else None)
    return set(rows.values())


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(2)
    words = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "aaabaaa", "ababab", "bababa", "abababa", "x" * 3000, "x" * 2999, "x" * 2999 + "y", "éàüößé", "éàüößé"}
    for _ in range(250):
        word = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + rng.choice("abcé") + word[at:], word[:at] + rng.choice("abcé") + word[at + 1 :]}
    return {w: rng.choice([5, 6, 30, 31, 200, 1500]) for w in sorted(words)}


@pytest.mark.parametrize("block", [spelling.BLOCK, 40])
def test_near_words_equal_all_pairs(spark, vocabulary, block):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long").repartition(3)
    found = Counter((r.word, r.near) for r in spelling.near_words(words, block=block).collect())
    assert found == Counter((a, b) for a in vocabulary for b in vocabulary if near(a, b) and len(b) >= 6)


def test_variants_lead_to_their_root(spark, vocabulary):
    chain = {"kettle" + "s" * i: 5 * 5**i for i in range(7)}
    words = spark.createDataFrame([*(vocabulary | chain).items(), (None, 9)], "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == grouped(vocabulary | chain)


def test_count_words(spark):
    texts = ["Harbour harbour, HARBOUR-harbour's", "x harbour1harbour short", "ÉTOILES Étoiles étoiles " * 5, None, "", "harbor_" * 4, "éta" + "ñ" * 100_000]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3))
    every = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 6)
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in every.items() if n >= 5}


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spelling.count_words(none)).count() == 0
