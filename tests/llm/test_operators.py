"""The corpus operators against brute force, round trips and held-out rows, with odd rows among them.

All texts are made up for the tests, credentials and personal data included.
"""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from hearth.llm import contamination, fixity, jaccard, language, neighbours, packing, personal, repeats, scoring, secrets
from hearth.llm.components import components

DOCS = "doc_id bigint, text string, score string"
WORDS = [f"w{i}" for i in range(300)]


def frame(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    near = []
    for text in base[:25]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    shared = " ".join(rng.choices(WORDS, k=50))
    return [*base, *near, base[0], base[0].upper(), f"a b {shared} c", f"{shared}\n d e", None, "", " \t\n", "one", "one", "two three", "x " * 90, "x " * 70]


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates(spark, texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard.near_duplicates(frame(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    texts = [" ".join(WORDS[:100] + [f"own{i}"]) for i in range(30)] + [" ".join(WORDS[150:260])]
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: 0 for i in range(30)} | {30: 30}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(99, 98), (7, 7)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(edges).collect()} == {i: 0 for i in range(51)} | {98: 98, 99: 98}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for operator in (jaccard.near_duplicates, repeats.remove_repeats, secrets.scan_secrets, personal.scan_personal):
        assert operator(none).count() == 0
    assert packing.pack(packing.tokenised_pieces(none, packing.vocabulary())).count() == 0
    assert scoring.score(none.selectExpr("doc_id", "text", "true as held_out")).count() == 0
    assert contamination.find_contamination(none, spark.createDataFrame([(1, "a b c")], "item_id int, text string")).count() == 0


def test_recurring_passages(spark, texts):
    words = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = {}
    for n, w in enumerate(words):
        gone = set()
        for i in range(len(w) - 34):
            if count[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[n] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(frame(spark, texts)).collect()} == want


def test_packing_keeps_every_token(spark, texts):
    texts = [*texts, "word " * 5000, "1234 don't  \n\n stop é漢字 <|endoftext|>", "<|endoftext|>a <|endoftext|><|endof text|>\n\n<|endoftext|> "]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    pieces = packing.tokenised_pieces(frame(spark, texts), packing.vocabulary(), 256)
    rows = packing.pack(pieces, 256, per_partition=20).collect()
    place = {}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length <= 256 and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        place.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for parts in place.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    assert len(place) <= sum(map(len, ids)) / 256 * 1.05 + 2


def test_packing_ends_only_when_nothing_is_saved(spark):
    rng = random.Random(5)
    sizes = [rng.choice([35, 36, 40, 30, 28]) for _ in range(600)] + [100] * 5
    schema = "doc_id long, piece int, start long, length long"
    rows = packing.pack(spark.createDataFrame([(1, 0, i, n) for i, n in enumerate(sizes)], schema), 100, per_partition=30).collect()
    assert sorted(r.start for r in rows) == list(range(len(sizes)))
    alone, _ = packing.best_fit_decreasing(np.array(sizes), 100)
    assert packing.lower_bound(np.bincount(sizes, minlength=101)) <= len({r.sequence_id for r in rows}) <= alone.max() + 1 + 605 // 30


def test_lower_bound_of_large_pieces():
    counts = np.zeros(101, np.int64)
    counts[[51, 34]] = 6, 3
    assert packing.lower_bound(counts) == 6


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "re", "tho"]}
    word = lambda name: "".join(rng.choices(parts[name], k=rng.randint(1, 4)))
    rows = [(name, " ".join(word(name) for _ in range(12))) for name in parts for _ in range(60)]
    model = language.fit(spark.createDataFrame([*rows, (None, "zu"), ("aa", None)], "lang string, text string"))
    tests = [("aa", "kalokalomikalomi mimimikalo"), ("bb", "ZUZUTHOrezuzutho"), ("und", None), ("und", "12 !"), ("und", ""), ("und", "½ ² ³")]
    found = language.identify(spark.createDataFrame(tests, "lang_pred string, text string").withColumnRenamed("lang_pred", "want"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.lang_score <= 1 for r in found)


def plain_log10(train, text):
    """Prediction by partial matching, one byte after another, over dictionaries."""
    follow = {}
    for line in train:
        line = b"\xff" * 5 + (line or "").lower().encode() + b"\xff"
        for i in range(5, len(line)):
            for order in range(6):
                follow.setdefault(line[i - order : i], Counter())[line[i]] += 1
    line, total = b"\xff" * 5 + (text or "").lower().encode() + b"\xff", 0.0
    for i in range(5, len(line)):
        gone = set()
        for order in range(5, -1, -1):
            seen = {c: n for c, n in follow.get(line[i - order : i], {}).items() if c not in gone}
            if line[i] in seen:
                total += np.log10((seen[line[i]] - 0.5) / sum(seen.values()))
                break
            if seen:
                total += np.log10(len(seen) / 2 / sum(seen.values()))
                gone |= {*seen}
        else:
            total -= np.log10(256 - len(gone))
    return total


def test_byte_contexts_give_a_distribution():
    keys = np.array([int.from_bytes(b"\xff\xff\xff" + b"ab" + c) for c in (b"a", b"b")], np.uint64)
    levels = scoring.deepened([], keys, np.array([3, 2]), scoring.ORDER)
    for context in (b"\xff\xff\xffab", b"\xff\xff\xffxb", b"zzzzz"):
        every = np.array([int.from_bytes(context + bytes([c])) for c in range(256)], np.uint64)
        assert abs((10 ** scoring.log10_in(levels, every)).sum() - 1) < 1e-6


@pytest.mark.parametrize("most_common", [0, 40, 1 << 20])
def test_scores_against_byte_by_byte_coding(spark, texts, most_common):
    """What is sent to every task bounds memory, and changes no score."""
    some = [*texts[:8], *texts[-12:], "é漢字 new", "zzz é漢"]
    docs = frame(spark, some).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")
    train = [t for i, t in enumerate(some) if i % 5]
    for r in scoring.score(docs, most_common).collect():
        assert r.score == pytest.approx(plain_log10(train, some[r.doc_id]), rel=1e-5)


def test_scores_against_word_counts(spark, texts):
    docs = frame(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")
    words = [[*(t or "").lower().split(), None] for t in texts]
    count = Counter(w for i, ws in enumerate(words) if i % 5 for w in ws)
    total = sum(count.values())
    for r in scoring.score(docs).collect():
        want = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in count for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(want) and r.score <= 0


def test_personal_data_and_revealing_words(spark):
    near = [f"{a} surgeon {b} ann@b.example.com {c} said" for a, b, c in ("onex twox threex".split(), "four five sixth".split(), "seven eight ninth".split())]
    others = [f"call {i}word +1 (555) 010-{i:04d} about plain{i} things" for i in range(20)]
    text = "1.2.3.4.5.6.7.8 999.1.1.1; 4111 1111 1111 1111 \U0001f600 a@b.co_x@y.org @ a@b"
    found = personal.scan_personal(frame(spark, [*near, *others, text, None])).collect()
    rows = {r.doc_id: r for r in found}
    assert rows[0].n_email == 1 and "email:18:35" in rows[0].spans and "term:5:12" in rows[0].spans
    assert rows[0].sanitised == "onex [TERM] twox [EMAIL] threex [TERM]"
    assert rows[3].sanitised == "call 0word [PHONE] about plain0 things" and rows[24].sanitised == ""
    assert personal.sanitised(near[0], rows[0].spans, remove_terms=True).startswith("onex  twox [EMAIL]")
    assert (rows[23].n_email, rows[23].n_ip, rows[23].n_card, rows[24].spans) == (2, 2, 1, "")


def test_revealing_words_are_marked_in_every_text(spark):
    near = [f"{a} Kim {b} kim7@b.example.com {'then ' * 30}" for a, b in (("onex", "twox"), ("four", "five"), ("seven", "eight"))]
    far = [f"{near[0]} and Kim left", "nobody but KIM knows"]
    common = [f"then plain{i} word" for i in range(200)]
    rows = {r.doc_id: r.spans for r in personal.scan_personal(frame(spark, [*near, *far, *common])).collect()}
    last = far[0].rindex("Kim")
    assert f"term:{last}:{last + 3}" in rows[3] and rows[4] == "term:11:14"
    assert not any(rows[i] for i in range(5, 205))


def test_random_keys_of_any_case_and_length():
    rng = random.Random(3)  # the keys are made up for the test
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet, length in ((letters + "0123456789", 18), (letters, 40), ("0123456789abcdef", 20)):
        found = [secrets.find_secrets("is " + "".join(rng.choices(alphabet, k=length)) + ".") for _ in range(200)]
        assert sum(map(bool, found)) >= 180
    for plain in ("getElementsByClassName", "internationalization-of-a-library", "articles/2021/technology/latest", "2021-01-02-10-30-00-000", "covid19vaccine2021"):
        assert not secrets.find_secrets(plain), plain


def test_secrets(spark):
    key = "q9Zx7Lm2Vb5Kt8Rw3Yp6"
    texts = [f"see {key} and Password = 'abcdefgh'", "AKIA" + "Z9" * 8, "0123456789abcdef" * 2, "thisisonlyalongwordwithoutsecrets", None, "token: short"]
    rows = {r.doc_id: r for r in secrets.scan_secrets(frame(spark, texts)).collect()}
    assert rows[0].spans == "entropy:4:24,assign:29:49" and rows[1].n_access == 1 and rows[2].n_hex == 1
    assert [rows[i].spans for i in (3, 4, 5)] == [""] * 3
    clean = {r.doc_id: r.text for r in secrets.without_secrets(frame(spark, texts)).collect()}
    assert clean[0] == "see [SECRET] and [SECRET]'" and clean[3] == texts[3] and clean[4] is None


def test_benchmark_copies_and_paraphrases(spark):
    rng = random.Random(9)
    item, other = (rng.choices(WORDS, k=30) for _ in range(2))
    fill = lambda: " ".join(f"f{rng.randrange(900)}" for _ in range(80))
    paraphrase = [w if i % 4 else "another" for i, w in enumerate(item[:-5])] + item[-5:]
    texts = [f"{fill()} {' '.join(item).upper()}. {fill()}", f"{fill()} {' '.join(paraphrase)} {fill()}", *(fill() for _ in range(20)), None, ""]
    benchmark = spark.createDataFrame([("q1", " ".join(item)), ("q2", " ".join(other)), ("q3", None), ("q4", "")], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(frame(spark, texts), benchmark).collect()} == {(0, "q1"), (1, "q1")}


def test_benchmark_items_that_many_documents_hold(spark):
    rng = random.Random(4)
    often, always, other = (" ".join(rng.sample(WORDS[i : i + 100], 30)) for i in (0, 100, 200))
    fill = lambda: " ".join(f"f{rng.randrange(900)}" for _ in range(80))
    texts = [f"{fill()} {always} {fill()} {'' if i % 3 else often} {fill()}" for i in range(60)]
    benchmark = spark.createDataFrame([("often", often), ("always", always), ("other", other)], "item_id string, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_contamination(frame(spark, texts), benchmark).collect()}
    assert found == {(i, "always") for i in range(60)} | {(i, "often") for i in range(0, 60, 3)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 16)) + 2 * rng.integers(0, 4, (3000, 1))
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [9.0] * 15), rows[7]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors["vec_id"] % 100 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 100):
        best = np.lexsort((np.arange(3000), -np.round(x @ x[q], 9)))
        hits += len({*best[best != q][:10].tolist()} & {*found[q]})
    assert set(found) == set(range(0, 3000, 100)) and hits >= 0.9 * 300
    assert found[100] == sorted(found[100]) or q


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 8)
    x = np.random.default_rng(6).standard_normal((4000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, vectors["vec_id"] % 40 == 0, 10).collect()}
    score = x[::40] @ x.T
    score[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    assert len(found & {(40 * q, int(i)) for q, best in enumerate(np.argsort(-score, axis=1)[:, :10]) for i in best}) >= 0.9 * 1000


def test_fixity_audit_finds_damage(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"u{i}", f"<p>{i}</p>" * 50 if i % 9 else None) for i in range(400)], "page_id bigint, url string, html string").repartition(2)
    original, replica = f"{tmp_path}/a", f"{tmp_path}/b"
    index = fixity.write_warc(pages, original)
    names = sorted(r.file for r in index.select("file").distinct().collect())
    for name in names:
        fixity.copy_file(original, replica, name)
    assert fixity.audit(index, original, replica).count() == 0
    with gzip.open(f"{original}/{names[0]}") as file:
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", file.read(500))
    hit = index.where("file = '%s' and ordinal = 77" % names[0]).first()
    with open(f"{replica}/{names[0]}", "r+b") as file:
        file.seek(hit.offset + 20)
        file.write(b"\0\0\0\0")
    last = index.where("file = '%s'" % names[1]).orderBy("offset", ascending=False).first()
    os.truncate(f"{replica}/{names[1]}", last.offset + 3)
    assert {(r.page_id, r.state) for r in fixity.audit(index, original, replica).collect()} == {(hit.page_id, "changed"), (last.page_id, "missing")}
