"""The fast searches for personal data and credentials against plain patterns, over made-up random strings."""

from __future__ import annotations

import random
import re

from hearth.llm import personal, secrets

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(text):
    numbers = digits(text)[::-1]
    return sum(numbers[::2] + [n * 2 - 9 * (n > 4) for n in numbers[1::2]]) % 10 == 0


def strings(parts, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(20_000)]


def test_personal_data_equals_plain_patterns():
    for text in strings([*"0123456789.+-@ (a_%é", "1.2.3", "255.", "4111 1111", "a.b@", ".co"], 1):
        want = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
        want += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer(CARD, text) if 14 <= len(digits(m[0])) <= 19 and luhn(m[0])]
        want += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 10 <= len(digits(m[0])) <= 15]
        assert sorted(personal.find_personal(text)) == sorted(want), text


def test_credentials_equal_plain_patterns():
    for text in strings([*"0af9 :=\"'/Zſ", "password", "TOKEN", "api_key", "apiKey", "ſecret", "AKIA", "AKIAB12", "0123abcdef"], 2):
        want = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.A) if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(s for s in secrets.find_secrets(text) if s[0] != "entropy") == sorted(want), text
