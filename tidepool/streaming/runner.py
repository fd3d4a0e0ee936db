"""Running streaming queries and sinks that survive replays.

A micro-batch may run again after a failure (``foreachBatch`` is at least
once), so every sink here writes a batch to its own folder (or deletes its own
rows first) and replacing it gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_stream(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink_path: str | None = None, fmt: str = "parquet",
               available_now: bool = True, processing_time: str | None = None,
               name: str | None = None) -> StreamingQuery:
    """Start a query; with ``available_now`` it processes what is there and stops.

    Raises the query's exception if it failed.
    """
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    else:
        w = w.format(fmt).option("path", sink_path)
    q = w.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream failed: {q.exception()}")
    return q


def batch_folder_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``, replacing a replay."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if nothing was written there; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch folders of a sink, with their ``batch_id``.

    With a ``schema``, a sink that no batch has reached yet is empty.
    """
    if schema is None:
        return spark.read.parquet(path)
    written = read_if_written(spark, path)
    return spark.createDataFrame([], schema + ", batch_id bigint") if written is None else written


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The row of the greatest ``order`` per key (the current value in an update-mode sink)."""
    cols = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*keys, "_r.*"))
