"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hearth.llm import search
from hearth.llm.words import Words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, count in counts:
            norm = 10 + 90 * sum(count.values()) * total // words
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
            score = sum(w * (10**9 * count[t] // (1000 * count[t] + 8 * norm)) for t, w in weight.items() if count[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    often = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(words, often, k=rng.choice([3, 20, 60, 400]))) for _ in range(900)]
    odd = [None, "", " ,;- ", "Éa éa w3", "W3-w3_w5", "w7 " * 70_000 + "w390", texts[0], texts[0], "w1 w2 w399"]
    rows = list(enumerate(texts + odd))
    return rows + [(5, "w398 w1"), (None, "w398 w2")]


ITEMS = [(1, "w1 w2 w3"), (2, "w300 w1, W2; w300"), (3, None), (4, "not there"), (4, "w399 w398"), (None, "É éa"), (7, " ".join(f"w{i}" for i in range(0, 400, 7))), (8, "w7 w390")]


@pytest.mark.parametrize("shard, block", [(search.SHARD, search.BLOCK), (3000, 4)])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, shard, block):
    monkeypatch.setattr(search, "QUERIES", 5)
    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double").repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id int, text string, doc_id int")
    found = search.search(search.build_index(table, shard=shard, block=block), items, k=7).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(ranked(docs, ITEMS, 7), key=key)


def test_blocks_are_rejected_unread(spark, docs, monkeypatch):
    """A rare term leaves most blocks of a common one compressed."""
    table = spark.createDataFrame([(i, t) for i, t in docs], "doc_id long, text string").coalesce(1)
    row = search.build_index(table, block=4).first().asDict()
    wanted = np.sort(Words(np.frombuffer(b"w1 w399", "u1"), np.array([0, 7])).hash)
    shard = search.Shard(row, wanted, row["docs"], row["words"])
    read = []
    plain = shard.postings
    monkeypatch.setattr(shard, "postings", lambda term, blocks=None: read.append(shard.count[term] if blocks is None else len(blocks)) or plain(term, blocks))
    common = int(shard.count.argmax())
    shard.best(np.array([0, 1]), np.where(np.arange(2) == common, 100, 5000), 1, 1)
    assert sum(read) < shard.count.sum() / 4


def test_search_in_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b")]))
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.search(search.build_index(none), items).count() == 0
    assert search.search(search.build_index(one), items.limit(0)).count() == 0
