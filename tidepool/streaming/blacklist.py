"""Keeping the ad blacklist up to date from the stream of ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import field
from tidepool.streaming.runner import read_batches, run_stream

DAILY_LIMIT = 20
_CLICKS = "user_name string, arrival_ts timestamp, batch_id bigint, click_date date"
_BLOCKED = "user_name string, blocked_from timestamp"


def earliest_clicks(clicks: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` clicks of each user and day, with their ``place`` from 1.

    Spark applies the limit before the shuffle too, so a robot's clicks do not meet in one task.
    """
    by_time = Window.partitionBy("click_date", "user_name").orderBy("arrival_ts")
    return clicks.withColumn("place", F.row_number().over(by_time)).where(F.col("place") <= limit)


def block_frequent_clickers(stream: DataFrame, out: str, limit: int = DAILY_LIMIT, **run) -> None:
    """Write ``out/blocked``: users with ``limit`` ad clicks or more on one day, and the time of that click.

    Of each user and day only the first ``limit`` clicks are kept; they settle whether and
    when the limit was reached, however late a click comes.  A batch looks only at the days
    that it has clicks of, and replaces what an earlier try of it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = (batch.where((field("line", 1) != "") & (field("line", 2) != ""))
                  .select(field("line", 1).alias("user_name"), "arrival_ts", F.to_date("arrival_ts").alias("click_date")))
        (earliest_clicks(clicks, limit).drop("place").write.mode("overwrite").partitionBy("click_date")
         .parquet(f"{out}/clicks/batch_id={batch_id}"))
        kept = spark.read.schema(_CLICKS).parquet(f"{out}/clicks").where(F.col("batch_id") <= batch_id)
        days = kept.where(F.col("batch_id") == batch_id).select("click_date").distinct()
        reached = earliest_clicks(kept.join(days, "click_date", "left_semi"), limit).where(F.col("place") == limit)
        (reached.select("user_name", F.col("arrival_ts").alias("blocked_from"))
         .write.mode("overwrite").parquet(f"{out}/blocked/batch_id={batch_id}"))

    run_stream(stream.select("arrival_ts", "line"), f"{out}/_checkpoint", write, **run)


def updated_blacklist(spark: SparkSession, blacklist: DataFrame, out: str) -> DataFrame:
    """The present list together with the users blocked so far: user_name, was_listed, blocked_from.

    A user whom the list flags true stays.  Late clicks can only make ``blocked_from`` earlier,
    so the earliest time that any batch found is the right one.
    """
    listed = blacklist.where("flag").select("user_name").distinct().withColumn("was_listed", F.lit(True))
    blocked = read_batches(spark, f"{out}/blocked", _BLOCKED).groupBy("user_name").agg(F.min("blocked_from").alias("blocked_from"))
    return (listed.join(blocked, "user_name", "full")
            .select("user_name", F.coalesce("was_listed", F.lit(False)).alias("was_listed"), "blocked_from"))


AD_BLACKLIST_UPDATE_SQL = f"""
WITH c AS (
  SELECT string_split(line, ' ')[2] AS user_name, arrival_ts FROM ad_click_log
  WHERE coalesce(string_split(line, ' ')[2], '') <> '' AND coalesce(string_split(line, ' ')[3], '') <> ''
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_name, CAST(arrival_ts AS DATE) ORDER BY arrival_ts) AS place FROM c
), b AS (SELECT user_name, min(arrival_ts) AS blocked_from FROM r WHERE place = {DAILY_LIMIT} GROUP BY user_name),
l AS (SELECT DISTINCT user_name FROM ad_blacklist WHERE flag)
SELECT coalesce(l.user_name, b.user_name) AS user_name, l.user_name IS NOT NULL AS was_listed, blocked_from
FROM l FULL JOIN b ON l.user_name = b.user_name
"""
