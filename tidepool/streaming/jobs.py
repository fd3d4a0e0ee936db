"""Streaming jobs over the landed log tables, run as bounded replays.

Each job reads its table as a file stream, processes everything available,
stops, and returns what reached its sink.  Pointed at a live folder with a
processing-time trigger, the same pipelines run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import field
from tidepool.plans.logs import parse_searches
from tidepool.session import run_dir
from tidepool.sources import jdbc
from tidepool.sources.files import read_table
from tidepool.streaming import blacklist, capture, counts, lines, windows
from tidepool.streaming.sources import landed_topic, table_stream


def hot_products_window(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products per category in each 60 s window sliding by 10 s."""
    return windows.hot_products_window(table_stream(spark, folder, "click_log"), run_dir(spark, "hot_products"))


def hot_words_window(spark: SparkSession, folder: str) -> DataFrame:
    """Top three searched words in each 60 s window sliding by 10 s."""
    return windows.hot_words_window(table_stream(spark, folder, "search_log"), run_dir(spark, "hot_words"))


def search_word_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per word in each 60 s window sliding by 10 s."""
    return windows.search_word_window_count(table_stream(spark, folder, "search_log"),
                                            run_dir(spark, "search_word_window"))


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per page in tumbling 10 s windows of the news log."""
    return windows.page_view_counts(table_stream(spark, folder, "news_log"), run_dir(spark, "page_views"))


def word_count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Searched words per 4 s arrival interval."""
    return windows.word_count_per_batch(table_stream(spark, folder, "search_log"), run_dir(spark, "batch_words"))


def _capture_topic(spark: SparkSession, folder: str) -> DataFrame:
    return landed_topic(spark, folder, "capture_messages")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each probe topic record once, from the earliest position."""
    return capture.topic_records(_capture_topic(spark, folder), run_dir(spark, "topic_records"))


def capture_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The probe topic decoded as a stream; non-object messages quarantined."""
    return capture.decode_stream(_capture_topic(spark, folder), run_dir(spark, "capture_decode"))


def capture_latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record per imsi_areaCode kept as text cells by a checkpointed stream."""
    return capture.capture_latest_cells(_capture_topic(spark, folder), run_dir(spark, "capture_cells"))


def imsi_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpointed running message count per subscriber."""
    return capture.imsi_running_count(_capture_topic(spark, folder), run_dir(spark, "imsi_counts"))


def imsi_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-subscriber counts merged into database table imsi_count."""
    out = run_dir(spark, "imsi_count_upsert")
    return capture.imsi_count_upsert(_capture_topic(spark, folder), jdbc.database_url(spark, out), out)


def capture_dual_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The whole probe job; returns the records read back from its cell table."""
    out = run_dir(spark, "capture_dual_sink")
    records, _ = capture.capture_dual_sink(_capture_topic(spark, folder), jdbc.database_url(spark, out), out)
    return records


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpointed cumulative count per searched word."""
    words = parse_searches(table_stream(spark, folder, "search_log"), keep=())
    return counts.run_running_counts(counts.running_counts(words, ["word"], "word_count"),
                                     run_dir(spark, "word_count_running"), ["word"]).select("word", "word_count")


def ad_click_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks of users not flagged true in the blacklist, lines unchanged."""
    listed = read_table(spark, folder, "ad_blacklist", ["user_name", "flag"])
    return lines.filter_blacklisted(table_stream(spark, folder, "ad_click_log"), listed,
                                    run_dir(spark, "ad_click_filter"))


def ad_click_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billable and blocked ad clicks per day and ad."""
    listed = read_table(spark, folder, "ad_blacklist", ["user_name", "flag"])
    return lines.ad_click_billing(table_stream(spark, folder, "ad_click_log"), listed, run_dir(spark, "ad_click_billing"))


def ad_blacklist_update(spark: SparkSession, folder: str) -> DataFrame:
    """The ad blacklist with the users added who clicked 20 ads or more on one day."""
    out = run_dir(spark, "ad_blacklist_update")
    blacklist.block_frequent_clickers(table_stream(spark, folder, "ad_click_log"), out)
    return blacklist.updated_blacklist(spark, read_table(spark, folder, "ad_blacklist", ["user_name", "flag"]), out)


def service_feed_to_db(spark: SparkSession, folder: str) -> DataFrame:
    """Valid service lines appended to database table service_info."""
    out = run_dir(spark, "service_feed")
    return lines.service_feed_to_db(table_stream(spark, folder, "service_feed"), jdbc.database_url(spark, out), out)


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first rows of each micro-batch of the search stream."""
    return lines.preview_stream(table_stream(spark, folder, "search_log"), run_dir(spark, "preview"))


def word_count_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts as they stood after every 5 s arrival interval of the search log.

    An interval without any word has the counts of the one before.  Database table wordcount
    keeps the counts that each interval changed; the whole history,
    which grows with intervals times words, is made from it on reading.
    """
    url = jdbc.database_url(spark, run_dir(spark, "word_count_snapshots"))
    searches = read_table(spark, folder, "search_log", ["arrival_ts", "line"])
    words = searches.select("arrival_ts", F.nullif(field("line", 1), F.lit("")).alias("word"))
    counts.save_count_changes(counts.count_changes(words, "arrival_ts", "word", 5, "word_count"), url, "wordcount", "word VARCHAR(4000)")
    return counts.count_snapshots(jdbc.read_jdbc(spark, url, "wordcount", "batch_id"), "word", 5, "word_count")


def news_site_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, visitors, bounces and registrations of the news site for every 10 s."""
    out = run_dir(spark, "site_indicators")
    windows.start_site_indicators(table_stream(spark, folder, "news_log"), out)
    return windows.read_site_indicators(spark, out)
