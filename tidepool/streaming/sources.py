"""Stream sources: landed tables, watched text folders, sockets and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` of ``folder`` as a stream of its files.

    A table stored as a folder of part files is watched directly; a table stored
    as one file is picked out of its folder by name.  New files are picked up on
    later triggers; the checkpoint remembers which files were processed.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def file_lines(spark: SparkSession, path: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of every text file in a watched folder, with the file's full path.

    Files already present when the stream starts are read too; the checkpoint
    keeps finished files from being read again after a restart.
    """
    reader = spark.readStream.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a network socket (for demonstrations; it keeps no replayable offsets)."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
            .select(F.col("value").alias("line")))


def kafka_records(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                  **options: str) -> DataFrame:
    """Records of Kafka topics with text key and value and their position.

    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).options(**options).load())
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def landed_topic(spark: SparkSession, folder: str, name: str = "capture_messages",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic landed as a table, in the shape of :func:`kafka_records`."""
    return (table_stream(spark, folder, name, max_files_per_trigger=max_files_per_trigger)
            .select("kafka_partition", "kafka_offset", "kafka_ts", F.col("msg_key").alias("key"), "value"))
