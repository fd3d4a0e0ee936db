"""Document collections stored as folders of JSON-lines files.

Reading is a parallel file scan with an explicit schema, so every file (even a
one-document file) is split and read, and absent fields come back as null.
Appending adds new files and never rewrites existing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "json") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path)


def write_documents(df: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists") -> None:
    """Write one document per row; null fields are left out of JSON documents."""
    df.write.mode(mode).format(fmt).save(path)


def append_documents(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Append rows as new documents to an existing collection folder."""
    df.write.mode("append").format(fmt).save(path)
