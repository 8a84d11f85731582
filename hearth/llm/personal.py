"""Find personal data, and the words around it that give a protected entity away.

Addresses and numbers are found by form.  A word can reveal an entity as well:
from how often it stands near the entity and in how many texts of the corpus at
all, their pointwise mutual information tells how much of the entity's information
content the word discloses.  Words that disclose more than a threshold are marked
wherever they stand, and generalised or removed in the sanitised text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.exchange import KeyFilter, key_filter, stored
from hearth.llm.spans import Span, digest, joined, map_texts, replaced

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]+")
NEAR = 60  # characters on either side that are an entity's context
FILTER_BITS = 24


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses, leftmost first: only text before an @ is looked at, so the search is linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        end = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = free = domain.end()
            found.append(("email", start, end))
        else:
            free = max(free, at + 1)
        at = text.find("@", end)
    return found


def find_personal(text: str) -> list[Span]:
    """Spans of e-mail addresses, IP addresses, card numbers and telephone numbers."""
    spans = emails(text)
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _contexts(text: str, spans: list[Span]) -> list[dict]:
    """For each entity, the words near it that are no entity themselves, and a fingerprint of that context."""
    found = []
    for kind, start, end in spans:
        begin, stop = max(0, start - NEAR), min(len(text), end + NEAR)
        while begin < start and text[begin - 1 : begin].isalpha():
            begin += 1
        while stop > end and text[stop : stop + 1].isalpha():
            stop -= 1
        terms = [m[0].lower() for m in _TERM.finditer(text, begin, stop) if not any(m.start() < e and s < m.end() for _, s, e in spans)]
        value = text[start:end].lower() if kind == "email" else re.sub("[^0-9.]" if kind == "ip" else "[^0-9]", "", text[start:end])
        print_ = int.from_bytes(hashlib.blake2b(" ".join(terms).encode(), digest_size=8).digest(), "little", signed=True)
        found.append({"entity": f"{kind}:{value}", "context": print_, "terms": sorted({*terms})})
    return found


def _filter(terms: DataFrame) -> KeyFilter:
    return key_filter(terms.select(F.shiftleft(F.crc32("term"), 32).alias("key")), "key", FILTER_BITS)


def _passing(words: Iterable[str], known: KeyFilter) -> set[str]:
    """Those of the words that a filter lets through."""
    words = list({*words})
    keys = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words)) << np.uint64(32)
    return {words[i] for i in np.flatnonzero(known(keys))}


def _terms_by_text(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Which of the terms stand in each distinct text, by the text's fingerprint; a few other words may be among them."""
    sent = docs.sparkSession.sparkContext.broadcast(_filter(terms))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*_passing(map(str.lower, _TERM.findall(text.as_py())), sent.value)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("print"), pa.array(found, pa.list_(pa.string()))], ["print", "terms"])

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("print"), "text")
    return texts.mapInArrow(find, "print long, terms array<string>").groupBy("print").agg(F.first("terms").alias("terms"))


def scan_personal(docs: DataFrame, disclosed: float = 0.8, contexts: int = 3, remove_terms: bool = False) -> DataFrame:
    """Spans of personal data in every text (null: empty): one row per input row, with its doc_id.

    `n_email`, `n_ip`, `n_card` and `n_phone` count entities, `base_sha256` is a
    digest of their spans, and `spans` adds the revealing words as `term`.
    `sanitised` is the text with every span generalised to its kind; with
    `remove_terms`, revealing words are removed instead.

    A word reveals an entity if it discloses the share `disclosed` of the
    entity's information content and stands near it in `contexts` different
    contexts or more; copies of one passage are one context, and copies of one
    text count once.  It is marked in every text, near the entity or not.
    """
    span = "array<struct<start:long,end:long,kind:string>>"
    near = map_texts(docs, lambda text: (_contexts(text, find_personal(text)),), "near array<struct<entity:string,context:long,terms:array<string>>>")
    each = stored(near.where("size(near) > 0").select(F.explode("near").alias("n")).select("n.*"), "contexts")
    distinct = each.groupBy("entity", "context").agg(F.first("terms").alias("terms"))
    pairs = distinct.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("both"))
    of_term, of_entity = pairs.groupBy("term").agg(F.sum("both").alias("near_term")), distinct.groupBy("entity").agg(F.count("*").alias("with_entity"))
    likely = stored(pairs.where(F.col("both") >= contexts).join(of_term, "term").join(of_entity, "entity"), "likely")
    texts = stored(_terms_by_text(docs, likely), "terms")
    of_texts = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    every = F.lit(float(max(texts.count(), distinct.count())))
    with_term = F.greatest("near_term", F.coalesce("texts", F.lit(0)))
    information = F.log(every) - F.log("with_entity")
    revealing = stored(
        likely.join(of_texts, "term", "left")
        .where((F.log(F.col("both") * every) - F.log(with_term * F.col("with_entity")) >= disclosed * information) & (information > 0))
        .select("term").distinct(),
        "revealing",
    )
    known = docs.sparkSession.sparkContext.broadcast(_filter(revealing))

    def scan(text: str) -> tuple:
        spans = find_personal(text)
        places = []
        if passing := _passing(map(str.lower, _TERM.findall(text)), known.value):
            words = [(m[0].lower(), *m.span()) for m in _TERM.finditer(text)]
            inside = np.zeros(len(text) + 1, bool)
            for _, start, end in spans:
                inside[start:end] = True
            places = [{"term": w, "start": a, "end": b} for w, a, b in words if w in passing and not inside[a:b].any()]
        clean = text if places else _generalised(text, spans)
        return (*(sum(s[0] == k for s in spans) for k in KINDS[:4]), digest(joined(spans, KINDS)), [{"start": a, "end": b, "kind": k} for k, a, b in spans], places, clean)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = f"n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, found {span}, places array<struct<term:string,start:long,end:long>>, text string"
    found = stored(map_texts(numbered, scan, schema, ("row", "doc_id")), "personal")
    places = found.select("row", F.explode("places").alias("t")).select("row", "t.*").join(revealing, "term")
    terms = places.groupBy("row").agg(F.collect_set(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms"))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans")
    counts = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]
    # Only texts that may hold a revealing word travel to the place where that is decided.
    settled = found.where("size(places) = 0").select(*counts, spans, F.col("text").alias("sanitised"))
    open_ = found.where("size(places) > 0").join(terms, "row", "left").withColumn("found", F.concat("found", F.coalesce("terms", F.array().cast(span))))
    clean = F.udf(lambda text, spans: sanitised(text, spans, remove_terms), "string", useArrow=True)
    return settled.unionByName(open_.select(*counts, spans, "text").select(*counts, "spans", clean("text", "spans").alias("sanitised")))


def _generalised(text: str, spans: Iterable[Span], remove_terms: bool = False) -> str:
    return replaced(text, spans, lambda kind, _: "" if remove_terms and kind == "term" else f"[{kind.upper()}]")


def sanitised(text: str, spans: str, remove_terms: bool = False) -> str:
    """`text` with the listed spans generalised to their kind, such as [EMAIL]; revealing words can be removed instead."""
    return _generalised(text, [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in spans.split(",") if s)], remove_terms)
