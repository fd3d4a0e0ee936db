"""Secret scans that join the parts of a credential.

Some secrets are plain by themselves: an assignment to a name such as ``password``, an
access key with its fixed prefix, a long hexadecimal number.  Others are weak on their
own: a random-looking word, a user name or a host.  These count only when parts that
complement each other lie close together, as an identifier, its secret and the endpoint
that takes both do in a configuration file.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_batches

#: Characters between parts of one credential, at most.
SCOPE = 200
#: Bits per character from which a word looks random.
RANDOM_BITS = 3.5

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "identifier", "endpoint", "word")

_IDENTIFIER = re.compile(r"""(?i:(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.ASCII)
_ENDPOINT = re.compile(r"""(?<![A-Za-z0-9])[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|(?i:(?<![A-Za-z0-9])(?:host|server|endpoint))["']?\x20*[:=]\x20*["']?[\w.-]{3,}(?::\d{2,5})?""", re.ASCII)
_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")


class Span(NamedTuple):
    start: int
    kind: int  # index in KINDS
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand by themselves, in order."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _is_random(word: str) -> bool:
    counts = Counter(word)
    return -sum(n / len(word) * math.log2(n / len(word)) for n in counts.values()) >= RANDOM_BITS


class _Near:
    """Spans of one role, to be asked whether any lies within the scope of another span."""

    def __init__(self, spans: list[Span]):
        self.starts = sorted(s.start for s in spans)
        self.ends = sorted(s.end for s in spans)

    def __call__(self, span: Span) -> bool:
        """Whether a span starts before this one's scope ends, and ends after it begins."""
        begun = bisect_right(self.starts, span.end + SCOPE)
        over = bisect_left(self.ends, span.start - SCOPE)
        return begun > over


def linked_parts(text: str, plain: list[Span]) -> list[Span]:
    """Weak candidates whose complement lies within the scope, in order.

    A random-looking word needs an identifier, an access key or an endpoint nearby.  An identifier or
    an endpoint needs a secret nearby: a plain one, or a word that has the other part.
    """
    names = [Span(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    places = [Span(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)] if "=" in text or ":" in text else []
    keys = [s for s in plain if KINDS[s.kind] == "access"]
    if not names and not places and not keys:
        return []
    taken = _Near(plain)
    near_name, near_place = _Near([*names, *keys]), _Near(places)
    words = [s for m in _WORD.finditer(text) if _is_random(m[0]) and (near_name(s := Span(m.start(), 5, m.end())) or near_place(s))]
    near_word = _Near(words)
    return sorted([*words, *(s for s in [*names, *places] if taken(s) or near_word(s))])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of whole texts: doc_id and spans, an array of (kind, start, end) in order.

    Positions are code points, the end exclusive.  Every document gives a row; a null or
    empty text has no spans.  Other columns of ``docs`` are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                plain = plain_secrets(text)
                spans = sorted([*plain, *linked_parts(text, plain)])
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan,
                      "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plain secrets of every document, with a checksum of their places, and list all spans."""
    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
