"""Reading the corpus, running numpy code on it, keeping results, and numbering rows at scale."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import scratch_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


Batches = Iterator[pa.RecordBatch]

_shipped: set[str] = set()
_kept: dict[str, object] = {}
_kept_for = ""


def kept(name: str, make: Callable[[], object]) -> object:
    """A value that a Python worker makes once for its tasks of the same ``in_batches`` call."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def run_task(call: str, function: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Apply the function, without holding memory that the worker needs no more.

    Workers outlive their tasks, and share the executor's memory with the joins and sorts that follow.
    """
    global _kept_for
    if _kept_for != call:
        _kept.clear()
        _kept_for = call
    try:
        yield from function(batches)
    finally:
        pa.default_memory_pool().release_unused()


def in_batches(df: DataFrame, function: Callable[[Batches], Batches],
               schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package sent along, so executors need not have it installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    call = uuid.uuid4().hex
    return df.mapInArrow(lambda batches: run_task(call, function, batches), schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs later stages no recomputation,
    and values that depend on the partitioning stay as they were written.
    """
    path = f"{scratch_dir(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, *order: str | Column, part: str = "part") -> DataFrame:
    """Store rows in ordered partitions and name the partition of each row in ``part``.

    Every row of a partition comes before every row of the next one.
    """
    ranged = df.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    return stored(ranged, "ordered")


def total_before(rows: DataFrame, keys: list[str], order: list[str | Column], size: Column,
                 name: str, part: str = "part") -> DataFrame:
    """Add ``name``: the sum of ``size`` over all earlier rows that have the same ``keys``.

    ``rows`` carries the partition of each row, as ``in_order`` or a stored
    ``spark_partition_id`` gives it.  Sums per partition are made first, so no task
    needs more than one partition's rows of a key, however frequent that key is.
    ``keys`` must not be null.
    """
    earlier = (Window.unboundedPreceding, -1)
    parts = Window.partitionBy(*keys).orderBy(part).rowsBetween(*earlier)
    ahead = (rows.groupBy(*keys, part).agg(F.sum(size).alias("_size"))
             .select(*keys, part, F.coalesce(F.sum("_size").over(parts), F.lit(0)).alias("_ahead")))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(*earlier)
    return (rows.join(ahead, [*keys, part])
            .withColumn(name, F.col("_ahead") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("_ahead"))
