"""Sparse cell tables as DataFrames.

A cell table is a long DataFrame ``(row_key, family, qualifier, version,
value)``, optionally with ``table_name`` in front.  A cell's coordinates are
its table, row key, family and qualifier; each version is one row.  Changes
(puts, deletes) arrive as DataFrames and every operator returns a new
DataFrame, so the work is joins and aggregations that Spark distributes.

Newest-version selection uses ``max_by`` in a grouped aggregate, which Spark
combines on the map side, so a row key holding many versions never has to be
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.sources.files import replace_folder

#: Writer options for Bloom filters of row keys, sized by the keys of each row group.
KEY_FILTER = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")


def coordinates(cells: DataFrame) -> list[str]:
    """Columns naming one cell: table_name (when present), row_key, family, qualifier."""
    prefix = ["table_name"] if "table_name" in cells.columns else []
    return prefix + ["row_key", "family", "qualifier"]


def int_to_bytes(col: Column) -> Column:
    """An integer as 4 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(col.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def bytes_to_int(col: Column) -> Column:
    """4 big-endian bytes as a signed integer; any other length gives null."""
    unsigned = F.conv(F.hex(col), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(col) == 4, signed.cast("int"))


def text_value(col: Column) -> Column:
    """A text as UTF-8 bytes."""
    return F.encode(col.cast("string"), "UTF-8")


def decode_text(col: Column) -> Column:
    """UTF-8 bytes as a text; invalid bytes become replacement characters."""
    return F.make_valid_utf8(col.cast("string"))


def latest_cells(cells: DataFrame, priority: str | None = None) -> DataFrame:
    """The newest version of every cell.

    Exact repeated rows count once.  With ``priority``, a higher priority wins
    among rows of equal coordinates and version.
    """
    keys = coordinates(cells)
    order = F.struct(F.col("version"), F.col(priority)) if priority else F.col("version")
    newest = F.max_by(F.struct(F.col("version").alias("version"), F.col("value").alias("value")), order)
    return (cells.groupBy(*keys).agg(newest.alias("_n"))
            .select(*keys, F.col("_n.version").alias("version"), F.col("_n.value").alias("value")))


def to_cells(df: DataFrame, row_key: str | Column, family: str, version: int | Column,
             columns: Sequence[str], null_text: str | None = None,
             formats: dict[str, Column] | None = None) -> DataFrame:
    """One text cell per row and field, named after the field, value as UTF-8 text.

    Null fields give no cell unless ``null_text`` is given, in which case they
    are stored as that text.  ``formats`` overrides how a field becomes text.
    ``stack`` leaves each row's cells where the row is, so rows already dealt out by row key
    need no further shuffle to be grouped by it; Spark forgets that after ``unpivot``.
    """
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    ver = version if isinstance(version, Column) else F.lit(version)
    formats = formats or {}
    as_text = [(formats.get(c, F.col(c).cast("string"))).alias(c) for c in columns]
    wide = df.select(key.cast("string").alias("row_key"), ver.cast("long").alias("version"), *as_text)
    fields = [c for name in columns for c in (F.lit(family), F.lit(name), F.col(name))]
    long = wide.select("row_key", "version", F.stack(F.lit(len(columns)), *fields).alias("family", "qualifier", "_text"))
    if null_text is None:
        long = long.where(F.col("_text").isNotNull())
    else:
        long = long.withColumn("_text", F.coalesce(F.col("_text"), F.lit(null_text)))
    return long.select("row_key", "family", "qualifier", "version", text_value(F.col("_text")).alias("value"))


def cells_to_rows(cells: DataFrame, fields: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Rebuild one row per row key from its newest cells.

    ``fields`` maps an output column to ``(family, qualifier, encoding)`` where
    encoding is ``text`` (UTF-8) or ``int`` (4-byte big-endian).  A missing cell
    gives null.
    """
    newest = latest_cells(cells)
    aggs = []
    for name, (fam, qual, enc) in fields.items():
        raw = F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value")))
        aggs.append(raw.alias(name))
    wide = newest.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")]
    for name, (_, _, enc) in fields.items():
        c = F.col(name)
        out.append((bytes_to_int(c) if enc == "int" else decode_text(c)).alias(name))
    return wide.select(*out)


def get_cells(cells: DataFrame, keys: DataFrame | Sequence[str], family: str | None = None,
              qualifiers: Iterable[str] | None = None) -> DataFrame:
    """Newest cells of the row keys in ``keys``: a table with column ``row_key``, or a short list of texts.

    A key listed twice gives its cells once; unknown keys give nothing.  A list is pushed into the
    scan, which then reads only those parts of sorted cell files (:func:`write_sorted_cells`) that may hold a key.
    """
    picked = cells
    if family is not None:
        picked = picked.where(F.col("family") == family)
    if qualifiers:
        picked = picked.where(F.col("qualifier").isin(list(qualifiers)))
    if isinstance(keys, DataFrame):
        picked = picked.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    else:
        picked = picked.where(F.col("row_key").isin(list(keys)))
    return latest_cells(picked)


def scan_cells(cells: DataFrame, start: str | None = None, stop: str | None = None,
               family: str | None = None) -> DataFrame:
    """Newest cells with ``start <= row_key < stop`` in byte order, optionally in one family.

    String comparison in Spark is byte-wise on UTF-8, so ``row10 < row2``.  The
    range is pushed into the Parquet scan.
    """
    picked = cells
    if start is not None:
        picked = picked.where(F.col("row_key") >= start)
    if stop is not None:
        picked = picked.where(F.col("row_key") < stop)
    if family is not None:
        picked = picked.where(F.col("family") == family)
    return latest_cells(picked)


def filter_qualifier_prefix(cells: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Cells whose qualifier starts with any prefix, case-sensitively."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("qualifier").startswith(p)
    return cells.where(cond)


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts: the newest version per cell wins; at equal versions the put wins.

    Other cells of a row stay and new cells are added.  Applying the same puts
    twice gives the same result.
    """
    cols = coordinates(cells) + ["version", "value"]
    both = (cells.select(*cols).withColumn("_prio", F.lit(0))
            .unionByName(puts.select(*cols).withColumn("_prio", F.lit(1))))
    return latest_cells(both, priority="_prio")


def conditional_put(cells: DataFrame, puts: DataFrame, conditions: DataFrame) -> DataFrame:
    """Apply each row's puts only if its condition cell currently holds the expected value.

    ``conditions`` has ``row_key, family, qualifier, expected``.  Every condition
    is tested against ``cells`` as given, never against other puts; a row whose
    condition cell is missing fails.
    """
    newest = latest_cells(cells)
    passing = (conditions.join(newest, ["row_key", "family", "qualifier"], "inner")
               .where(F.col("value") == F.col("expected"))
               .select("row_key").distinct())
    return put_cells(newest, puts.join(passing, "row_key", "left_semi"))


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove cells by scope and return every remaining cell version once.

    ``deletes`` has ``row_key, scope, family, qualifier``; scope ``row`` removes
    every cell of the row, ``family`` every cell of the family in that row, and
    ``column`` only the newest version of that column, so an older version
    becomes visible.
    """
    rows = deletes.where(F.col("scope") == "row").select("row_key").distinct()
    fams = deletes.where(F.col("scope") == "family").select("row_key", "family").distinct()
    cols = deletes.where(F.col("scope") == "column").select("row_key", "family", "qualifier").distinct()
    keys = coordinates(cells)
    newest_of_targets = (cells.join(cols, ["row_key", "family", "qualifier"], "left_semi")
                         .groupBy(*keys).agg(F.max("version").alias("version")))
    return (cells.join(rows, "row_key", "left_anti")
            .join(fams, ["row_key", "family"], "left_anti")
            .join(newest_of_targets, keys + ["version"], "left_anti")
            .distinct())


def copy_columns(cells: DataFrame, family: str, qualifiers: Iterable[str], target_table: str) -> DataFrame:
    """Copy the named columns' cell versions into another table, keeping keys, versions and values."""
    picked = (cells.where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))
              .select(*CELL_COLUMNS).distinct())
    return picked.select(F.lit(target_table).alias("table_name"), *CELL_COLUMNS)


def row_count(cells: DataFrame, out: str = "row_count") -> DataFrame:
    """Rows (distinct row keys), not cells, per table."""
    group = ["table_name"] if "table_name" in cells.columns else []
    return cells.groupBy(*group).agg(F.count_distinct("row_key").alias(out))


def write_sorted_cells(cells: DataFrame, path: str) -> None:
    """Replace ``path`` with cell files range-partitioned and sorted by row key, family, qualifier.

    Sorted files let later key-range scans skip row groups by their statistics, and Bloom filters
    let look-ups skip those that lack a key within their range.  The old cells stay
    readable until the new ones are written whole, see :func:`replace_folder`.
    """
    ordered = cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier", "version")
    replace_folder(ordered, path, KEY_FILTER)
