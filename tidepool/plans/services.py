"""The service catalogue, as its feed of ``code,name,type`` lines tells it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import split_fields
from tidepool.sources.files import read_table


def _changes(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines whose version differs from that of the line before, within equal ``keys``."""
    before = F.lag("version").over(Window.partitionBy(*keys).orderBy("arrival_ts"))
    return lines.withColumn("before", before).where(~F.col("version").eqNullSafe(F.col("before"))).drop("before")


def service_versions(lines: DataFrame) -> DataFrame:
    """Every version of each service with the time in which it was valid; null ends the current one.

    Fields are trimmed of spaces; lines without three fields or without a code are left out.
    Of a service's lines at one time, the greatest name, then type, counts.  Each day's
    repeats go first, so a service with very many lines is never sorted as a whole.
    """
    fields = split_fields("line", ",")
    code, name, kind = (F.trim(F.get(fields, i)) for i in range(3))
    valid = (lines.where(F.size(fields) == 3)
             .select(code.alias("service_code"), "arrival_ts", F.struct(name.alias("service_name"), kind.alias("service_type")).alias("version"))
             .where("service_code != ''").groupBy("service_code", "arrival_ts").agg(F.max("version").alias("version")))
    daily = _changes(valid.withColumn("day", F.to_date("arrival_ts")), "service_code", "day")
    until = F.lead("arrival_ts").over(Window.partitionBy("service_code").orderBy("arrival_ts"))
    return _changes(daily, "service_code").select("service_code", "version.*", F.col("arrival_ts").alias("valid_from"), until.alias("valid_to"))


def service_history(spark: SparkSession, folder: str) -> DataFrame:
    """The full history of the service catalogue."""
    return service_versions(read_table(spark, folder, "service_feed", ["arrival_ts", "line"]))


SERVICE_HISTORY_SQL = """
WITH f AS (SELECT arrival_ts, string_split(rtrim(line, ','), ',') AS p FROM service_feed),
v AS (SELECT trim(p[1], ' ') AS code, arrival_ts AS t, max({'n': trim(p[2], ' '), 'k': trim(p[3], ' ')}) AS version
      FROM f WHERE len(p) = 3 AND trim(p[1], ' ') <> '' GROUP BY ALL),
c AS (SELECT *, lag(version) OVER (PARTITION BY code ORDER BY t) AS before FROM v)
SELECT code AS service_code, version.n AS service_name, version.k AS service_type, t AS valid_from,
       lead(t) OVER (PARTITION BY code ORDER BY t) AS valid_to
FROM c WHERE before IS NULL OR before <> version
"""
