"""The station temperature job: fixed-width lines to the highest valid reading per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.aggregates import max_by_key
from tidepool.session import run_dir
from tidepool.sources.files import read_fixed_width, read_table, write_key_value_text

# 0-based [start, end) offsets of the fields the job reads.
WEATHER_LAYOUT = {"year": (15, 19), "temperature_text": (87, 92), "quality": (92, 93)}
MIN_LINE_LENGTH = 93
MISSING_READING = 9999
VALID_QUALITY = "^[01459]$"


def valid_reading(temperature: str = "temperature", quality: str = "quality") -> Column:
    """A reading counts when it parsed, is not the missing sentinel, and has an accepted quality code."""
    return F.coalesce(F.col(temperature).isNotNull() & (F.col(temperature) != MISSING_READING)
                      & F.col(quality).rlike(VALID_QUALITY), F.lit(False))


def filter_readings(readings: DataFrame, temperature: str = "temperature", quality: str = "quality") -> DataFrame:
    return readings.where(valid_reading(temperature, quality))


def weather_readings_from(lines: DataFrame) -> DataFrame:
    """Typed readings with a validity mark, one row per line."""
    cut = read_fixed_width(lines, WEATHER_LAYOUT, "line", MIN_LINE_LENGTH)
    temp = F.when(F.col("temperature_text").rlike(r"^[+-][0-9]{4}$"),
                  F.col("temperature_text").cast("int"))
    return (cut.withColumn("temperature", temp)
            .withColumn("valid", valid_reading())
            .select("line", "year", "temperature", "quality", "valid"))


def weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every station line into (year, temperature, quality) and mark it valid or not."""
    return weather_readings_from(read_table(spark, folder, "weather_lines", ["line"]))


WEATHER_READINGS_SQL = """
WITH c AS (
  SELECT line,
         CASE WHEN length(line) >= 93 THEN substr(line, 16, 4) END AS year,
         CASE WHEN length(line) >= 93 AND regexp_matches(substr(line, 88, 5), '^[+-][0-9]{4}$')
              THEN CAST(substr(line, 88, 5) AS INTEGER) END AS temperature,
         CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality
  FROM weather_lines
)
SELECT line, year, temperature, quality,
       coalesce(temperature IS NOT NULL AND temperature <> 9999 AND quality IN ('0','1','4','5','9'), false) AS valid
FROM c
"""


def max_temperature_from(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(highest valid reading per year, rejected lines)."""
    readings = weather_readings_from(lines)
    best = max_by_key(readings.where("valid"), ["year"], "temperature", "max_temperature")
    return best, readings.where(~F.col("valid"))


def max_temperature(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Highest valid reading per year, written as ``year<TAB>value`` lines and read back.

    The count of rejected lines is written next to the output as ``_rejected``.
    """
    out = out_dir or run_dir(spark, "max_temperature")
    best, rejected = max_temperature_from(read_table(spark, folder, "weather_lines", ["line"]))
    write_key_value_text(best, "year", "max_temperature", f"{out}/result")
    rejected.agg(F.count(F.lit(1)).alias("rejected_lines")).write.mode("overwrite").json(f"{out}/_rejected")
    back = spark.read.text(f"{out}/result")
    parts = F.split(F.col("value"), "\t")
    return back.select(parts[0].alias("year"), parts[1].cast("int").alias("max_temperature"))


MAX_TEMPERATURE_SQL = """
SELECT year, max(temperature) AS max_temperature FROM (
  SELECT substr(line, 16, 4) AS year, CAST(substr(line, 88, 5) AS INTEGER) AS temperature, substr(line, 93, 1) AS q
  FROM weather_lines
  WHERE length(line) >= 93 AND regexp_matches(substr(line, 88, 5), '^[+-][0-9]{4}$')
) WHERE temperature <> 9999 AND q IN ('0','1','4','5','9')
GROUP BY year
"""
