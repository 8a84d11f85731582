"""Find credentials in text: known forms, and strings too random to be words.

Random strings are found by the Shannon entropy of a sliding window, kept up to
date by counts as the window moves, with one window and threshold per character
class.  An allow-list suppresses what looks random but is public.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearth.llm.spans import Span, digest, joined, map_texts, replaced

KINDS = ("assign", "access", "hex", "entropy")
_WORDS = re.compile("password|passwd|secret|token|api_?key", re.A | re.I)
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}+")
_CANDIDATE = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")


class CharacterClass(NamedTuple):
    """Windows of `window` characters of this class that reach `bits` of entropy count as random."""

    name: str
    members: frozenset[str]
    window: int
    bits: float


CLASSES = (
    CharacterClass("hex", frozenset("0123456789abcdefABCDEF"), 16, 2.9),
    CharacterClass("alphanumeric", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), 16, 3.5),
    CharacterClass("base64", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 20, 3.8),
)
#: Joined words: capitals, or lower-case runs of two letters or more; single letters and short numbers stand alone, or numbers follow long words.
_JOINED_WORDS = r"(?:[A-Z]++(?![a-z])|[A-Z]*+[a-z]{2,}+|(?<![A-Za-z])[A-Za-z](?![A-Za-z])|(?<![A-Za-z0-9])[0-9]{1,8}+(?![A-Za-z])|(?<=[a-z]{4})[0-9]{1,8}+(?=[a-z]{4}|[^A-Za-z]|\Z)|[=_/+-]++)++"
#: Not secrets, however random: words of one case, joined words and paths of them, strings of digits alone, UUIDs.
ALLOWED = (_JOINED_WORDS, r"[0-9=_/+-]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def random_parts(text: str, kind: CharacterClass) -> list[tuple[int, int]]:
    """Where windows of the class reach its entropy, joined where they overlap.

    The entropy of a window of w characters is log2(w) less the mean of
    log2(count) over them, so a step changes two terms of one sum.
    """
    size = kind.window
    term = [0.0] + [n * math.log2(n) for n in range(1, size + 1)]
    limit = size * (math.log2(size) - kind.bits) + 1e-9
    found: list[tuple[int, int]] = []
    counts: dict[str, int] = {}
    total, begin = 0.0, 0
    for end, c in enumerate(text, 1):
        if c not in kind.members:
            counts, total, begin = {}, 0.0, end
            continue
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += term[n + 1] - term[n]
        if end - begin > size:
            n = counts[text[begin]]
            counts[text[begin]] = n - 1
            total += term[n - 1] - term[n]
            begin += 1
        if end - begin == size and total <= limit:
            if found and begin <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((begin, end))
    return found


def find_secrets(text: str, classes: tuple[CharacterClass, ...] = CLASSES, allowed: re.Pattern = re.compile("|".join(ALLOWED))) -> list[Span]:
    """Spans of the known forms and of random strings; a credential of a known form can be both."""
    spans: list[Span] = []
    if _WORDS.search(text):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        parts = sorted({(m.start() + a, m.start() + b) for kind in classes for a, b in random_parts(m[0], kind)})
        spans += [("entropy", a, b) for a, b in parts]
    return spans


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text (null: empty): one row per input row, with its doc_id.

    `n_assign`, `n_access` and `n_hex` count the known forms, `base_sha256` is a
    digest of their spans, and `spans` lists all spans, random strings included.
    """

    def scan(text: str) -> tuple:
        spans = find_secrets(text)
        base = [s for s in spans if s[0] != "entropy"]
        return (*(sum(s[0] == k for s in base) for k in KINDS[:3]), digest(joined(base, KINDS)), joined(spans, KINDS))

    return map_texts(docs, scan, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every secret in `text` replaced by [SECRET]; other texts, null ones and all other columns stay as they are."""
    others = tuple(c for c in docs.columns if c != "text")

    def clean(text: str) -> tuple:
        return (replaced(text, find_secrets(text), lambda *_: "[SECRET]"),)

    missing = docs.where("text is null")
    return map_texts(docs.where("text is not null"), clean, "text string", others).select(docs.columns).unionByName(missing)
