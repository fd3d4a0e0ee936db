"""Text functions as Spark column expressions.

All of them compile to JVM expressions inside whole-stage code generation; none
evaluates Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(col: ColumnOrName, sep: str = " ") -> Column:
    """Split text on a literal separator the way line-oriented log jobs expect.

    Inner empty fields are kept (``"a  b"`` gives ``a, "", b``), trailing empty
    fields are dropped, an empty text gives one empty field and a text made only
    of separators gives none.  Null gives null.
    """
    c = _col(col)
    quoted = re.escape(sep)
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, rf"(?:{quoted})+\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def field(col: ColumnOrName, index: int, sep: str = " ") -> Column:
    """Field ``index`` (0-based) of :func:`split_fields`, null when absent."""
    return F.get(split_fields(col, sep), index)


def remove_quotes(col: ColumnOrName) -> Column:
    """Delete every double-quote character (U+0022); null stays null."""
    return F.translate(_col(col), '"', "")


def change_case(col: ColumnOrName, mode: str | Column | None = "lower") -> Column:
    """Lower- or upper-case by mode; any other mode, null included, returns the text."""
    c = _col(col)
    m = mode if isinstance(mode, Column) else F.lit(mode).cast("string")
    return (F.when(m == "lower", F.lower(c))
            .when(m == "upper", F.upper(c))
            .otherwise(c))


def composite_key(cols: Iterable[ColumnOrName], sep: str = "_") -> Column:
    """Join parts into a row key; a null part becomes the text ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat_ws(sep, *parts)


# Characters that cut product content text into pieces: ( ) { } | " : ,
PAIR_DELIMITERS = '(){}|":,'


def pair_pieces(col: ColumnOrName) -> Column:
    """Cut text at every delimiter character, dropping empty pieces.

    A piece made only of spaces is kept.  This is deliberately not a JSON
    parser: a ``:`` inside a value or a blank between delimiters shifts every
    later key/value pair.
    """
    pattern = "[^" + re.escape(PAIR_DELIMITERS) + "]+"
    return F.regexp_extract_all(_col(col), F.lit(pattern), 0)


def extract_pairs(pieces: ColumnOrName, keys: Iterable[str]) -> dict[str, Column]:
    """Values of ``keys`` from the pieces of :func:`pair_pieces`, paired in order as key, value.

    An unpaired last piece is dropped and a later pair with the same key wins.
    A missing key gives null.  Pass a column that already holds the pieces so
    the text is cut once however many keys are read.
    """
    pieces = _col(pieces)
    out = {}
    for key in keys:
        vals = F.filter(pieces, lambda x, i: (i % 2 == 1) & (F.get(pieces, i - 1) == F.lit(key)))
        out[key] = F.try_element_at(vals, F.lit(-1))
    return out


# A token is one Han character, or a maximal run of other letters and digits (a-z named first for speed).
TOKEN_PATTERN = r"[a-zA-Z0-9[\p{L}\p{Nd}&&[^\p{IsHan}]]]++|\p{IsHan}"


def tokens(col: ColumnOrName) -> Column:
    """Search tokens of a text, lower-cased; null or empty text gives an empty array."""
    found = F.regexp_extract_all(F.coalesce(_col(col), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))
