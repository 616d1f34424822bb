"""Format-preserving pseudonyms for personal data in texts.

Card, phone, bank account and social security numbers, network addresses, dates,
e-mail names and access keys are found by form and, where they have one,
validated by their check rule. Each is replaced by another value of the same form
from a keyed Feistel permutation, so a pseudonym stays valid, equal values get
equal pseudonyms in all documents, and only the key leads back.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache

from pyspark.sql import DataFrame

from busgrid.llm.common import map_rows, table

#: Session setting that holds the secret. Keep it, as pseudonyms can be linked and undone only with it.
KEY_SETTING = "busgrid.pseudonym.key"
ROUNDS = 8
#: Letters permuted together; one step of the permutation reaches all of them.
PIECE = 64
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHER_DIGIT = re.compile(r"(?![0-9])\d")
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


class Feistel:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def step(self, domain: str, n: int, half: int, width: int) -> int:
        data = f"{domain}|{n}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "little") & ((1 << width) - 1)

    def permute(self, value: int, size: int, domain: str, valid: Callable[[int], bool] = lambda _: True, back: bool = False) -> int:
        """Map ``value`` to another number below ``size``, one to one among the valid ones.

        Results outside are permuted again until one is valid. ``back`` inverts.
        """
        width = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << width) - 1
        while True:
            left, right = value >> width, value & mask
            if back:
                for n in reversed(range(ROUNDS)):
                    left, right = right ^ self.step(domain, n, left, width), left
            else:
                for n in range(ROUNDS):
                    left, right = right, left ^ self.step(domain, n, right, width)
            value = left << width | right
            if value < size and valid(value):
                return value


def luhn_digit(body: str) -> str:
    """The check digit that follows ``body``."""
    total = 0
    for i, c in enumerate(reversed(body)):
        d = int(c) * (2 - i % 2)
        total += d - 9 * (d > 9)
    return str(-total % 10)


def _fill(form: str, digits: str) -> str:
    """Put ``digits`` in the places of the form's digits."""
    left = iter(digits)
    return "".join(next(left) if c in DIGITS else c for c in form)


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def in_ascii(text: str) -> str:
    """The text with decimal digits of all scripts as 0 to 9."""
    return text if text.isascii() else _OTHER_DIGIT.sub(lambda m: str(unicodedata.decimal(m[0])), text)


def in_script(new: str, old: str) -> str:
    """``new`` with its digits in the scripts of those of ``old``, one by one; further ones follow the last."""
    if old.isascii():
        return new
    zeros = [ord(c) - unicodedata.decimal(c) for c in old if c.isdecimal()]
    out, k = [], 0
    for c in new:
        if c in DIGITS and zeros:
            c, k = chr(zeros[min(k, len(zeros) - 1)] + int(c)), k + 1
        out.append(c)
    return "".join(out)


def card(f: Feistel, text: str, back: bool) -> str | None:
    """13 to 19 digits with a right check digit; the first digit, which names the scheme, stays."""
    digits = _only_digits(text)
    if not 13 <= len(digits) <= 19 or digits[0] == "0" or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    n = len(digits) - 2
    body = digits[0] + str(f.permute(int(digits[1:-1]), 10**n, f"card{n}", back=back)).zfill(n)
    return _fill(text, body + luhn_digit(body))


def phone(f: Feistel, text: str, back: bool) -> str | None:
    """Numbers with a country code, which stays, or ten digits whose area and exchange start from 2, as in North America."""
    digits = _only_digits(text)
    country = "" if not text.startswith("+") else digits[: 1 if digits[0] in "17" else 2]
    local = digits[len(country) :]
    if not 7 <= len(local) <= 12:
        return None

    def valid(x: int) -> bool:
        s = str(x).zfill(len(local))
        return bool(country) or (len(s) == 10 and s[0] > "1" and s[3] > "1")

    if not valid(int(local)):
        return None
    out = f.permute(int(local), 10 ** len(local), f"phone{country}/{len(local)}", valid, back)
    return _fill(text, country + str(out).zfill(len(local)))


def social_security(f: Feistel, text: str, back: bool) -> str | None:
    def valid(x: int) -> bool:
        area, group, serial = x // 10**6, x // 10**4 % 100, x % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    value = int(_only_digits(text))
    return _fill(text, str(f.permute(value, 10**9, "ssn", valid, back)).zfill(9)) if valid(value) else None


def address(f: Feistel, text: str, back: bool) -> str | None:
    """IPv4 addresses, but for private and local ones, which name nobody."""

    def valid(x: int) -> bool:
        a, b = x >> 24, x >> 16 & 255
        return a not in (0, 10, 127) and (a, b) not in ((192, 168), (169, 254)) and not (a == 172 and 16 <= b < 32)

    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = int.from_bytes(bytes(parts), "big")
    return ".".join(map(str, f.permute(value, 1 << 32, "ipv4", valid, back).to_bytes(4, "big"))) if valid(value) else None


def account(f: Feistel, text: str, back: bool) -> str | None:
    """International bank account numbers with right check digits; country and letters stay."""
    compact = text.replace(" ", "")

    def check(body: str) -> int:
        return int("".join(str(int(c, 36)) for c in body)) % 97

    if not 15 <= len(compact) <= 34 or check(compact[4:] + compact[:4]) != 1:
        return None
    digits = _only_digits(compact[4:])
    if not digits:
        return None
    new = str(f.permute(int(digits), 10 ** len(digits), f"iban{len(digits)}", back=back)).zfill(len(digits))
    rest = _fill(compact[4:], new)
    control = str(98 - check(rest + compact[:2] + "00")).zfill(2)
    return _fill(text, control + new)


def day(f: Feistel, text: str, back: bool) -> str | None:
    """Dates from 1900 to 2099, year first or last; the order of day and month stays."""
    a, b, c = (int(x) for x in re.split(r"\D", text))
    year_first, american = len(re.split(r"\D", text)[0]) == 4, "/" in text and b > 12
    y, m, d = (a, b, c) if year_first else (c, a, b) if american else (c, b, a)
    try:
        there = (date(y, m, d) - FIRST_DAY).days
    except ValueError:
        return None
    size = (LAST_DAY - FIRST_DAY).days + 1
    if not 0 <= there < size:
        return None

    # American dates whose day reads as a month would be taken for the other order.
    def valid(x: int) -> bool:
        return not american or (FIRST_DAY + timedelta(x)).day > 12

    new = FIRST_DAY + timedelta(f.permute(there, size, "american day" if american else "day", valid, back))
    shown = (f"{new:%Y%m%d}") if year_first else f"{new:%m%d%Y}" if american else f"{new:%d%m%Y}"
    return _fill(text, shown) if len(_only_digits(text)) == 8 else None


def letters(f: Feistel, text: str, back: bool, domain: str) -> str:
    """Permute letters among letters of their case and digits among digits; all else stays."""
    if len(text) > PIECE:
        parts = range(0, len(text), PIECE)
        return "".join(letters(f, text[i : i + PIECE], back, f"{domain} {i}") for i in parts)
    kinds = [DIGITS if c in DIGITS else LOWER if c in LOWER else UPPER if c in UPPER else "" for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds, strict=True):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    form = "".join("d" if k is DIGITS else "l" if k is LOWER else "u" if k is UPPER else c for c, k in zip(text, kinds, strict=True))
    value = f.permute(value, size, f"{domain} {form}", back=back)
    out = list(text)
    for i in range(len(text) - 1, -1, -1):
        if kinds[i]:
            value, k = divmod(value, len(kinds[i]))
            out[i] = kinds[i][k]
    return "".join(out)


def mail(f: Feistel, text: str, back: bool) -> str | None:
    name, _, host = text.partition("@")
    return letters(f, name, back, f"mail {host.lower()}") + "@" + host


def secret(f: Feistel, text: str, back: bool) -> str | None:
    """Access keys keep their four-letter prefix, assigned secrets the name they are assigned to."""
    start = re.match(r"AKIA|[^=:]*[=:]\s*[\"']?", text)[0]
    return start + letters(f, text[len(start) :], back, f"secret {start[:4]}")


# What starts and ends a number: no letter, digit or joining sign next to it.
_BEFORE, _AFTER = r"(?<![\w.+\-])", r"(?![\w\-]|\.\d)"
#: Kinds in order of precedence: name, form, and the function that validates and replaces.
KINDS = (
    ("secret", r"\bAKIA[A-Z0-9]{16}\b|\b(?:password|passwd|pwd|secret|token|api_?key)\s?[=:]\s?[\"']?[\w\-]{8,}", secret),
    ("account", _BEFORE + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _AFTER, account),
    ("address", _BEFORE + r"\d{1,3}(?:\.\d{1,3}){3}" + _AFTER, address),
    ("day", _BEFORE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})" + _AFTER, day),
    ("social_security", _BEFORE + r"\d{3}-\d{2}-\d{4}" + _AFTER, social_security),
    ("card", _BEFORE + r"\d(?:[ \-]?\d){12,18}" + _AFTER, card),
    ("phone", r"(?<![\w.])\+\d(?:[ .\-]?\(?\d\)?){7,14}" + _AFTER, phone),
    ("phone", r"(?<![\w.])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]\d{2,4}){1,4}" + _AFTER, phone),
)
_MAIL = re.compile(r"(?<![\w.+%\-])[A-Za-z0-9._%+\-]{1,64}@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}")
_NUMBERS = [(name, re.compile(form), replace) for name, form, replace in KINDS]
_HINT = re.compile(r"\d")
_END = re.compile(r"(?<=[A-Za-z0-9])(?![A-Za-z0-9])" + _AFTER)


class Pseudonymiser:
    """Replaces personal data in single texts."""

    def __init__(self, key: bytes, back: bool = False):
        self.feistel = Feistel(key)
        self.back = back
        self.replace = lru_cache(50_000)(self._replace)

    def _replace(self, change: Callable, text: str) -> str | None:
        return change(self.feistel, text, self.back)

    def find(self, form: re.Pattern, change: Callable, text: str, taken: list[tuple]) -> Iterator[tuple[int, int, str]]:
        """Start, end and new text of each valid value of a form outside the ``taken`` places, which come in order.

        A form can run on into a number that follows, or start with one that stands
        before. So where a match is not valid, shorter ones from the same start are
        tried, the longest first, and then the later starts in it.
        """
        at, starts = 0, [place[0] for place in taken]

        def free(start: int, end: int) -> bool:
            before = bisect_left(starts, end)
            return not before or taken[before - 1][1] <= start

        while m := form.search(text, at):
            start, at = m.start(), m.start() + 1
            for end in (m.end(), *(e for e in range(m.end() - 1, start, -1) if _END.match(text, e))):
                if not free(start, end) or (end < m.end() and not form.fullmatch(text, start, end)):
                    continue
                new = self.replace(change, text[start:end])
                if new is not None:
                    yield start, end, new
                    at = end
                    break

    def __call__(self, text: str) -> tuple[str, list[dict]]:
        """The new text, and kind, start and length of each replaced value in it.

        Digits of other scripts count as 0 to 9, and pseudonyms are written in them again.
        """
        plain = in_ascii(text)
        found: list[tuple[int, int, str, str]] = []
        searches = [("mail", _MAIL, mail)] * ("@" in text) + _NUMBERS * bool(_HINT.search(plain))
        for kind, form, change in searches:
            found = sorted([*found, *((start, end, kind, new) for start, end, new in self.find(form, change, plain, found))])
        out, at = [], 0
        for start, end, _, new in found:
            out += [text[at:start], in_script(new, text[start:end])]
            at = end
        spans = [{"kind": kind, "start": start, "length": end - start} for start, end, kind, _ in found]
        return "".join([*out, text[at:]]), spans


def pseudonymise(documents: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """Replace personal data in every whole text: ``doc_id``, ``text``, ``n_replaced`` and ``replaced``.

    ``replaced`` lists kind, start and length of each pseudonym; lengths never
    change, but for network addresses. ``back`` undoes pseudonyms made with the same key, except
    where one happens to be valid together with a number right beside it. A null text stays
    null, each row gives one row, an empty table gives none, and texts without personal data stay as they are.
    """

    def make():
        change = Pseudonymiser(key, back)

        def replace(rows):
            done = [(None, []) if text is None else change(text) for text in rows["text"]]
            return {
                "doc_id": rows["doc_id"],
                "text": [text for text, _ in done],
                "n_replaced": [len(spans) for _, spans in done],
                "replaced": [spans for _, spans in done],
            }

        return replace

    schema = "doc_id long, text string, n_replaced int, replaced array<struct<kind: string, start: int, length: int>>"
    return map_rows(documents.select("doc_id", "text"), schema, make)


def pseudonymise_documents(spark, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data, by the key in the session's settings.

    Without one, a random key is put there, so that later jobs of the session link their values too.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return pseudonymise(table(spark, folder, "documents"), key.encode())
