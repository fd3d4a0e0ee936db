"""Personal data replaced by pseudonyms of the same format.

Numbers, dates and addresses are found, checked where they have check digits or limited
ranges, and permuted within their format under a secret key.  Equal values get equal
pseudonyms in every document, so records stay linked, and no value stays as it was.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.llm.tables import documents, in_batches

#: Session setting with the secret key; Spark hides settings of such a name in its logs.
KEY_SETTING = "tidepool.pseudonyms.secret"
_ROUNDS = 6
_DIGITS, _SMALL, _LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099


class Permutation:
    """A keyed permutation of the numbers below ``size`` that leaves none in place.

    A Feistel network permutes pairs (left, right) that cover the range; a result beyond
    it goes through again.  Between undoing and redoing that, each number moves up by one.
    """

    def __init__(self, key: str, size: int):
        self.key, self.size = key.encode(), size
        self.left = math.isqrt(size) + 1
        self.right = -(-size // self.left)

    def _round(self, n: int, half: int) -> int:
        seed = b"%d:%d:%d" % (self.size, n, half)
        return int.from_bytes(hashlib.blake2b(seed, key=self.key[:64], digest_size=64).digest(), "little")

    def _through(self, value: int, undo: bool) -> int:
        while True:
            a, b = divmod(value, self.right)
            for n in reversed(range(_ROUNDS)) if undo else range(_ROUNDS):
                sign = -1 if undo else 1
                if n % 2:
                    b = (b + sign * self._round(n, a)) % self.right
                else:
                    a = (a + sign * self._round(n, b)) % self.left
            value = a * self.right + b
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        return self._through((self._through(value, True) + 1) % self.size, False)


def secret_key(spark: SparkSession) -> str:
    """The session's secret key.

    Set it to get the same pseudonyms in every run.  Otherwise the session gets a random key,
    so values stay linked within it and nobody can undo the pseudonyms afterwards.
    """
    key = spark.conf.get(KEY_SETTING, None) or spark.sparkContext.getConf().get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


@lru_cache(maxsize=10_000)
def _letters_like(letter: str) -> str:
    """For a letter beyond a-z, those of the same case among the 256 characters of its part of Unicode."""
    first, kind = ord(letter) & ~255, unicodedata.category(letter)
    return "".join(c for c in map(chr, range(max(first, 128), first + 256)) if unicodedata.category(c) == kind)


def permute_characters(text: str, key: str, kinds: tuple[str, ...] = (_DIGITS, _SMALL, _LARGE)) -> str:
    """Permute a text's characters, each within its kind (digits, small and capital letters of a script); others stay."""
    kinds = [next((k for k in kinds if c in k), _letters_like(c) if c > "\x7f" and c.isalpha() else "") for c in text]
    value = size = 0
    for c, kind in zip(text, kinds):
        if kind:
            value, size = value * len(kind) + kind.index(c), (size or 1) * len(kind)
    if size < 2:
        return text
    value, out = Permutation(key, size)(value), []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            value, at = divmod(value, len(kind))
            c = kind[at]
        out.append(c)
    return "".join(reversed(out))


def _hexadecimal(text: str, key: str) -> str:
    return permute_characters(text, key, ("0123456789abcdef" if text == text.lower() else "0123456789ABCDEF",))


def luhn_digit(digits: str) -> str:
    """Check digit for a card number without it."""
    doubled = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def _in_place(text: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c in _DIGITS else c for c in text)


def _account(text: str, key: str) -> str:
    """Account or card number: a valid check digit stays valid."""
    digits = "".join(c for c in text if c in _DIGITS)
    if luhn_digit(digits[:-1]) == digits[-1]:
        body = permute_characters(digits[:-1], key)
        return _in_place(text, body + luhn_digit(body))
    return _in_place(text, permute_characters(digits, key))


def _iban(text: str, key: str) -> str | None:
    """Bank account number with valid check digits; null if they are not.

    In groups of four, it ends after the last group that makes it valid; what follows is left out.
    """
    if " " in text:
        groups = text.split(" ")
        for n in range(len(groups), 3, -1):
            if new := _iban("".join(groups[:n]), key):
                return " ".join(new[k:k + 4] for k in range(0, len(new), 4))
        return None

    def remainder(country: str, check: str, account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

    if remainder(text[:2], text[2:4], text[4:]) != 1:
        return None
    account = permute_characters(text[4:], key)
    return f"{text[:2]}{98 - remainder(text[:2], '00', account):02d}{account}"


def _address(text: str, key: str) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = Permutation(key, 1 << 32)(int.from_bytes(bytes(parts), "big"))
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: str) -> str | None:
    """A date from 1900 to 2099 becomes another one, written alike; null if there is no such day."""
    a, b, c = re.split(r"[-/.]", text)
    mark = text[len(a)]
    for order in ((0, 1, 2), (2, 1, 0), (2, 0, 1)):  # year first, day first, month first
        year, month, day = (int((a, b, c)[k]) for k in order)
        try:
            value = datetime.date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= value < _DAYS:
            new = datetime.date.fromordinal(_FIRST_DAY + Permutation(key, _DAYS)(value))
            numbers = dict(zip(order, (new.year, new.month, new.day)))
            return mark.join(f"{numbers[k]:0{len((a, b, c)[k])}d}" for k in range(3))
    return None


def _email(text: str, key: str) -> str:
    """The name and the domain without its last part are permuted apart, so equal domains stay equal."""
    name, _, domain = text.rpartition("@")
    site, _, top = domain.rpartition(".")
    return f"{permute_characters(name, key)}@{permute_characters(site, key)}.{top}"


#: Country calling codes of one and two digits; all others have three.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PREFIX = re.compile(rf"(?:(?:\+|00){_COUNTRY}[ ./-]?)?(?:\(0\)|\(?0(?=[1-9]))?")


def _phone(text: str, key: str) -> str:
    """All digits but those of the country code and a leading zero.

    They are permuted without what separates them, so a number has one pseudonym however it is written.
    """
    start = _PREFIX.match(text).end()
    return text[:start] + _in_place(text[start:], permute_characters("".join(c for c in text[start:] if c in _DIGITS), key))


#: Phone numbers after the country code: an area code, then groups of digits.
_LOCAL = r"\(?\d{1,5}\)?(?:(?:[ .-]\d{2}){4}|[ .-]\d{2,4}(?:[ .-]\d{2,3}){2}|(?:[ .-]\d{2,4}){2}|[ ./-]\d{4,8})(?![\w-])"
_PHONES = (
    r"(?:(?:\+|00)\d{1,3}[ .-]?)?\(?\d{2,4}\)?(?:[ .-]\d{3,4}){2}(?![\w-])",
    r"(?:\+|00)[1-9]\d{0,2}[ ./-]?(?:\(0\) ?)?" + _LOCAL,
    # Without a country code: a leading zero and eight digits or more, or nine digits as in 91 123 45 67.
    r"(?<!\d[.,/-])(?=\(?0[1-9](?:[ ()./-]{0,2}\d){6})" + _LOCAL,
    r"(?<!\d[ .,/-])(?:\d{2}[ .-]\d{3}|\d{3}[ .-]\d{2})(?:[ .-]\d{2}){2}(?![\w-]|[ .,]\d)",
    r"(?:\+\d{8,15}|0[1-9]\d{8,9})(?!\w)",
)

#: What is looked for, by kind, in this order where several fit the same place.
KINDS: dict[str, tuple[str, Callable[[str, str], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    "key": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])", _hexadecimal),
    "iban": (r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)", _iban),
    "date": (r"(?<![\w.-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\w-])", _date),
    "ip": (r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)", _address),
    "ssn": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", permute_characters),
    "account": (r"(?<![\w-])(?:\d{4}[ -]){3}\d{1,7}(?![\w-])|(?<!\w)\d{13,19}(?!\w)", _account),
    "phone": (r"(?<!\w)(?=[+(\d])(?:" + "|".join(_PHONES) + ")", _phone),
}
_PATTERNS = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}

#: Where a value of each kind can begin.  A pattern that starts with a set of characters passes over
#: all others quickly; one that starts by looking back is tried at every character of a text.
#: Dates, addresses, accounts and phone numbers have at least seven characters of a number in a row.
_NUMBER = re.compile(r"[+(\d](?<!\w[+(\d])[-+()./ \d]{6}")
_BEGINNINGS = dict.fromkeys(KINDS, _NUMBER) | {
    "email": _PATTERNS["email"],
    "key": re.compile(r"[0-9A-Fa-f][0-9A-Fa-f]{31}(?<![0-9A-Za-z].{32})"),
    "iban": re.compile(r"[A-Z][A-Z]\d\d(?<!\w.{4})"),
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: str) -> str | None:
    """The value's pseudonym, or null if the value is not valid for its kind."""
    return KINDS[kind][1](value, key)


def replace_personal(text: str, key: str) -> tuple[str, int]:
    """The text with pseudonyms, and how many there are."""
    found: list[tuple[int, int, str]] = []
    left = text  # what is found is blanked out, so that a later kind neither takes it again nor stops at it
    numbers = _NUMBER.search(text)
    for kind, pattern in _PATTERNS.items():
        beginning = _BEGINNINGS[kind]
        if kind == "email" and "@" not in text or beginning is _NUMBER and not numbers:
            continue
        at, before = 0, len(found)
        while start := beginning.search(left, at):
            m = pattern.match(left, start.start())
            if not m:
                at = start.start() + 1
                continue
            at = m.end()
            if (new := pseudonym(kind, m[0], key)) is not None:
                at = m.start() + len(new) if kind == "iban" else at
                found.append((m.start(), at, new))
        if len(found) > before:
            pieces, at = [], 0
            for start, end, _ in found[before:]:
                pieces += [left[at:start], "_" * (end - start)]
                at = end
            left = "".join([*pieces, left[at:]])
    if not found:
        return text, 0
    pieces, at = [], 0
    for start, end, new in sorted(found):
        pieces += [text[at:start], new]
        at = end
    return "".join([*pieces, text[at:]]), len(found)


def pseudonymised(docs: DataFrame, key: str | None = None, count: str | None = None) -> DataFrame:
    """All documents with their columns, personal data in ``text`` replaced; null stays null.

    Without a ``key``, the session's secret key is used.  ``count`` names a further column for the number of replacements.
    """
    key = key or secret_key(docs.sparkSession)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if t is None else replace_personal(t, key) for t in batch["text"].to_pylist()]
            place = batch.schema.get_field_index("text")
            batch = batch.set_column(place, batch.schema.field(place), pa.array([t for t, _ in done], batch.schema.field(place).type))
            yield batch.append_column(count, pa.array([n for _, n in done], pa.int64())) if count else batch

    added = [StructField(count, LongType())] if count else []
    return in_batches(docs, replace, StructType([*docs.schema.fields, *added]))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids and texts with pseudonyms for personal data."""
    return pseudonymised(documents(spark, folder).select("doc_id", "text"), count="n_replaced")
