"""File readers and writers.

Parquet is the default format: it keeps types, and Spark pushes filters and
column selections into the scan.  Text formats are read as strings and typed
with native casts afterwards, never with per-row Python.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Schema of a stored table, read from its Parquet footer."""
    return read_table(spark, folder, name).schema


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              timestamp_format: str | None = None) -> DataFrame:
    """Read JSON lines; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.json(path)


def json_strings_to_table(df: DataFrame, col: str, schema: StructType | str) -> DataFrame:
    """Turn a column of JSON object texts into typed columns."""
    return df.select(F.from_json(F.col(col), schema).alias("_doc")).select("_doc.*")


def read_fixed_width(lines: DataFrame, layout: dict[str, tuple[int, int]], col: str = "line",
                     min_length: int | None = None) -> DataFrame:
    """Cut fields out of fixed-width lines by 0-based ``[start, end)`` offsets.

    Lines shorter than ``min_length`` give null in every field.
    """
    c = F.col(col)
    out = [c]
    for name, (start, end) in layout.items():
        piece = F.substring(c, start + 1, end - start)
        if min_length is not None:
            piece = F.when(F.length(c) >= min_length, piece)
        out.append(piece.alias(name))
    return lines.select(*out)


def load_save(spark: SparkSession, src: str, dst: str, columns: list[str] | None = None,
              mode: str = "errorifexists") -> DataFrame:
    """Load a table in the default format, keep ``columns`` if given, save it in the same format.

    Returns the saved folder read back.
    """
    df = spark.read.load(src)
    if columns:
        df = df.select(*columns)
    df.write.mode(mode).save(dst)
    return spark.read.load(dst)


def convert_format(df: DataFrame, dst: str, fmt: str = "json", mode: str = "errorifexists",
                   **options: str) -> None:
    """Write a table in a named file format with writer options such as ``timestampFormat``."""
    df.write.mode(mode).format(fmt).options(**options).save(dst)


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType | str,
                **options: str) -> DataFrame:
    """Read files of a named format with an explicit schema and reader options."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def write_key_value_text(df: DataFrame, key: str | Column, value: str | Column, path: str,
                         mode: str = "errorifexists", sort: bool = True) -> None:
    """Write ``key<TAB>value`` text lines, sorted by key within each file."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    out = df.select(k.alias("_k"), v.alias("_v"))
    if sort:
        out = out.sortWithinPartitions("_k")
    out.select(F.concat_ws("\t", F.col("_k").cast("string"), F.col("_v").cast("string")).alias("value")) \
        .write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Text lines split on a literal separator into string columns (no quoting), for typing afterwards.

    Missing trailing fields are null; use :func:`cast_fields` to type them.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).option("sep", sep).option("quote", "").option("mode", "PERMISSIVE").csv(path)


def cast_fields(df: DataFrame, types: dict[str, str], trim: bool = True) -> DataFrame:
    """Convert text columns to the given types; text that does not convert becomes null."""
    out = []
    for c in df.columns:
        if c in types:
            v = F.trim(F.col(c)) if trim else F.col(c)
            out.append(v.try_cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def replace_folder(df: DataFrame, path: str, options: dict[str, str] | None = None) -> None:
    """Write a Parquet table (with the given writer options) beside ``path``, then switch it into place.

    A failed write leaves the old table as it was.  The old table is never deleted: it is
    moved to ``<path>.replaced-<time>``, for readers that are still at it, and can be removed later.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    stamp = time.time_ns()
    written, replaced = (f"{path}.{state}-{stamp}" for state in ("new", "replaced"))
    df.write.options(**(options or {})).parquet(written)
    jvm = spark.sparkContext._jvm
    target, new, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, written, replaced))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    there = files.exists(target)
    if there and not files.rename(target, old):
        raise OSError(f"cannot move {path}")
    if not files.rename(new, target):
        if there:
            files.rename(old, target)
        raise OSError(f"cannot move {written} to {path}")
    spark.catalog.refreshByPath(path)
