"""Catalog tables: create, load, replace, list, describe and drop.

The database lives under the shared scratch folder, so managed tables are
visible to every executor and survive the loss of any one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.session import scratch_dir

DEFAULT_DATABASE = "tidepool"


def ensure_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    """Create the database if absent, located under the scratch folder of this application."""
    if not spark.catalog.databaseExists(name):
        app = spark.sparkContext.applicationId
        location = f"{scratch_dir(spark)}/warehouse/{app}/{name}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def qualified(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> str:
    """``database.table`` with the database created on first use."""
    if "." in table:
        return table
    return f"`{ensure_database(spark, database)}`.`{table}`"


def save_table(df: DataFrame, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace a catalog table with ``df`` and scan it back by name."""
    spark = df.sparkSession
    name = qualified(spark, table, database)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def load_table(df: DataFrame, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Drop, create and fill a table from already-read rows (the source stays in place)."""
    spark = df.sparkSession
    name = qualified(spark, table, database)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def create_table_if_absent(spark: SparkSession, table: str, schema: StructType | str,
                           database: str = DEFAULT_DATABASE) -> bool:
    """Create an empty table if it does not exist; True when it was created."""
    name = qualified(spark, table, database)
    if spark.catalog.tableExists(f"{database}.{table}"):
        return False
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")
    return True


def table_exists(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> bool:
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}")


def list_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> list[str]:
    """Names of a database's tables; temporary views belong to no database."""
    if not spark.catalog.databaseExists(database):
        return []
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def describe_table(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns of a table as rows (column name, type, nullable)."""
    cols = spark.catalog.listColumns(f"{database}.{table}")
    return spark.createDataFrame([(c.name, c.dataType, bool(c.nullable)) for c in cols],
                                 "column_name string, data_type string, nullable boolean")


def drop_table(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")


def list_databases(spark: SparkSession) -> list[str]:
    return sorted(d.name for d in spark.catalog.listDatabases())


def drop_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")


def load_text_table(spark: SparkSession, path: str, table: str, columns: list[str], types: dict[str, str] | None = None,
                    sep: str = "\x01", database: str = DEFAULT_DATABASE) -> DataFrame:
    """Drop, create and fill a table from delimited text (Hive's default ``\\x01`` separator).

    The source files stay in place.
    """
    from tidepool.sources.files import cast_fields, read_delimited

    rows = read_delimited(spark, path, columns, sep)
    return load_table(cast_fields(rows, types or {}), table, database)


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
