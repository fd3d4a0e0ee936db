"""Windowed counts over arrival time: sliding and tumbling windows, with top-N per window.

Each micro-batch counts its rows per pane, the stretch by which windows slide, and key,
and keeps these partial counts in a folder of its own.  A window is the sum of its panes.
Its rows are written once it is complete, and again if late rows change it, so the latest result does not
depend on how rows are dealt over batches.  Only panes of the windows in question are read again.

For a run that goes on until it is stopped, start a report with ``available_now=False``
and read it at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import field
from tidepool.operators.relational import top_n_per_group
from tidepool.plans.logs import parse_clicks, parse_searches
from tidepool.plans.news import present
from tidepool.streaming.runner import batch_folder_writer, latest_per_key, read_batches, read_if_written, run_stream

_NEVER = -(1 << 40)  # seconds, before any window


def start_pane_counts(stream: DataFrame, out: str, keys: Sequence[str], pane_seconds: int,
                      ts: str = "arrival_ts", **run) -> StreamingQuery:
    """Count a stream's rows per pane and key, a folder for each batch; returns the query."""
    pane = F.floor(F.unix_micros(ts) / F.lit(pane_seconds * 1_000_000)) * pane_seconds

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(pane.cast("long").alias("pane"), *keys).agg(F.count(F.lit(1)).alias("n"))

    return run_stream(stream, f"{out}/_checkpoint", batch_folder_writer(f"{out}/panes", count), **run)


def read_interval_counts(spark: SparkSession, out: str, key_types: str, count_name: str) -> DataFrame:
    """Rows per interval and key from all batches so far, as ``start_pane_counts`` wrote them.

    ``key_types`` names the keys and their types.
    """
    panes = read_batches(spark, f"{out}/panes", f"pane bigint, {key_types}, n bigint")
    keys = [c for c in panes.columns if c not in ("pane", "n", "batch_id")]
    return panes.groupBy(F.timestamp_seconds("pane").alias("batch_start"), *keys).agg(F.sum("n").alias(count_name))


class WindowReport(NamedTuple):
    """What to report of each window of a stream: rows made from the counts per key."""
    keys: list[str]
    result: Callable[[DataFrame], DataFrame]  # of window_start, window_end, the keys and n
    columns: str                              # names and types of the result
    size: int
    slide: int


def start_report(stream: DataFrame, out: str, report: WindowReport, delay: int = 300, ts: str = "arrival_ts", **run) -> StreamingQuery:
    """Write each window's rows once it is complete; returns the query.

    A window is complete when the stream has reached ``delay`` seconds after its end.  Rows that
    come later still count: their windows are written again as corrections.  Each batch
    writes its own folders, and the time reached last, so a replay or a restart repeats nothing.
    """
    pane = (F.floor(F.unix_micros(ts) / F.lit(report.slide * 1_000_000)) * report.slide).cast("long").alias("pane")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path, step = batch.sparkSession, f"{out}/panes/batch_id={batch_id}", 2 * batch_id
        batch.groupBy(pane, *report.keys).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        own = spark.read.parquet(path)
        first, last = own.agg(F.min("pane"), F.max("pane")).first()
        before = _complete_until(spark, out, step)
        until = before if last is None else max(before, last - delay)
        late = own.where(F.col("pane") <= before - report.slide) if first is not None and first <= before - report.slide else None
        _write_windows(spark, out, report, step, before, until, late)

    return run_stream(stream, f"{out}/_checkpoint", write, **run)


def _complete_until(spark: SparkSession, out: str, step: int) -> int:
    """The second up to which windows were complete before a step; steps are twice the batch, plus one for the stream's end."""
    for earlier in (step - 1, step - 2):
        written = read_if_written(spark, f"{out}/progress/step={earlier}") if earlier >= 0 else None
        if written is not None:
            return written.first()["until"]
    return _NEVER


def _write_windows(spark: SparkSession, out: str, report: WindowReport, step: int, before: int, until: int, late: DataFrame | None) -> None:
    """Write the windows that end after ``before`` and up to ``until``, and older ones that late panes change."""
    size, slide = report.size, report.slide
    panes = spark.read.parquet(f"{out}/panes").where(F.col("batch_id") <= step // 2)
    starts = F.explode(F.sequence(F.col("pane") - (size - slide), F.col("pane"), F.lit(slide))).alias("start")

    def counts(rows: DataFrame) -> DataFrame:
        return rows.select(starts, *report.keys, "n").groupBy("start", *report.keys).agg(F.sum("n").alias("n"))

    due = counts(panes.where((F.col("pane") > before - size) & (F.col("pane") < until))).where(
        (F.col("start") > before - size) & (F.col("start") <= until - size))
    if late is not None:
        changed = late.select(starts).where(F.col("start") <= before - size).distinct()
        low, high = changed.agg(F.min("start"), F.max("start")).first()
        due = due.unionByName(counts(panes.where(F.col("pane").between(low, high + size))).join(changed, "start", "left_semi"))
    named = due.select(F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + size).alias("window_end"),
                       *report.keys, "n")
    report.result(named).write.mode("overwrite").parquet(f"{out}/windows/step={step}")
    spark.createDataFrame([(until,)], "until long").coalesce(1).write.mode("overwrite").parquet(f"{out}/progress/step={step}")


def end_report(spark: SparkSession, out: str, report: WindowReport) -> None:
    """Write the windows that are still open, as the stream has ended.  Should it go on, new rows correct them."""
    progress = read_if_written(spark, f"{out}/progress")
    if progress is None:
        return
    step = progress.agg(F.max("step")).first()[0] | 1
    before = _complete_until(spark, out, step)
    last = spark.read.parquet(f"{out}/panes").where(F.col("pane") > before - report.size).agg(F.max("pane")).first()[0]
    if last is not None:
        _write_windows(spark, out, report, step, before, last + report.size, None)


def read_report(spark: SparkSession, out: str, report: WindowReport) -> DataFrame:
    """Rows of all windows complete so far, corrections in place of what they correct."""
    written = read_if_written(spark, f"{out}/windows")
    if written is None:
        return spark.createDataFrame([], f"window_start timestamp, window_end timestamp, {report.columns}")
    newest = written.groupBy("window_start").agg(F.max("step").alias("step"))
    return written.join(newest, ["window_start", "step"], "left_semi").drop("step")


def window_report(stream: DataFrame, out: str, report: WindowReport, **run) -> DataFrame:
    """Report all windows of a stream that ends with the rows there are now."""
    start_report(stream, out, report, **run)
    end_report(stream.sparkSession, out, report)
    return read_report(stream.sparkSession, out, report)


def _ranked(within: list[str], name: str, count_name: str, n: int) -> Callable[[DataFrame], DataFrame]:
    def top(counts: DataFrame) -> DataFrame:
        best = top_n_per_group(counts.withColumnRenamed("n", count_name), ["window_start", *within], [F.col(count_name).desc(), F.col(name).asc()], n)
        return best.select("window_start", "window_end", *within, name, count_name)
    return top


def hot_products(n: int = 3, size: int = 60, slide: int = 10) -> WindowReport:
    """The ``n`` most clicked products per category in each sliding window."""
    return WindowReport(["category", "product"], _ranked(["category"], "product", "click_count", n),
                        "category string, product string, click_count bigint", size, slide)


def hot_words(n: int = 3, size: int = 60, slide: int = 10) -> WindowReport:
    """The ``n`` most searched words in each sliding window."""
    return WindowReport(["word"], _ranked([], "word", "search_count", n), "word string, search_count bigint", size, slide)


def searched_words(size: int = 60, slide: int = 10) -> WindowReport:
    """Searches per word in each sliding window."""
    return WindowReport(["word"], lambda counts: counts.withColumnRenamed("n", "search_count"), "word string, search_count bigint", size, slide)


def page_views(size: int = 10) -> WindowReport:
    """Views per page in tumbling windows."""
    return WindowReport(["page_id"], lambda counts: counts.withColumnRenamed("n", "pv"), "page_id bigint, pv bigint", size, size)


def hot_products_window(stream_lines: DataFrame, out: str, **run) -> DataFrame:
    """The three most clicked products per category in each sliding window of a click stream."""
    return window_report(parse_clicks(stream_lines), out, hot_products(), **run)


def hot_words_window(stream_lines: DataFrame, out: str, **run) -> DataFrame:
    """The three most searched words in each sliding window of a search stream."""
    return window_report(parse_searches(stream_lines), out, hot_words(), **run)


def search_word_window_count(stream_lines: DataFrame, out: str, **run) -> DataFrame:
    """Searches per word in each sliding window of a search stream."""
    return window_report(parse_searches(stream_lines), out, searched_words(), **run)


def parse_page_views(lines: DataFrame, action: str = "view") -> DataFrame:
    """News lines whose action (field 5) is exactly ``action``, with page_id (field 3) as a long."""
    page = field("line", 3)
    return (lines.where(field("line", 5) == action)
            .select("arrival_ts", F.when(page.rlike(r"^-?[0-9]+$"), page.try_cast("long")).alias("page_id"))
            .where(F.col("page_id").isNotNull()))


def page_view_counts(stream_lines: DataFrame, out: str, **run) -> DataFrame:
    """Views per page in each tumbling window of the news log."""
    return window_report(parse_page_views(stream_lines), out, page_views(), **run)


def parse_site_actions(lines: DataFrame) -> DataFrame:
    """Page views and registrations of the news log: arrival_ts, action, and the visitor of a view."""
    page = field("line", 3)
    viewed = (field("line", 5) == "view") & page.rlike(r"^-?[0-9]+$") & page.try_cast("long").isNotNull()
    action = F.when(viewed, "view").when(field("line", 5) == "register", "register")
    return (lines.select("arrival_ts", action.alias("action"), F.when(viewed, present("line", 4)).alias("visitor"))
            .where("action is not null"))


def start_site_indicators(lines: DataFrame, out: str, size: int = 10, **run) -> StreamingQuery:
    """Keep the news site's indicators per window up to date; returns the query.

    A batch adds its counts per visitor to those of earlier batches, then writes the
    indicators of the windows that it touched.  Only files with such windows are read again.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{out}/visitors/batch_id={batch_id}"
        start = (F.floor(F.unix_micros("arrival_ts") / F.lit(size * 1_000_000)) * size).cast("long").alias("start")
        batch.groupBy(start, "action", "visitor").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        touched = spark.read.parquet(path).select("start").distinct()
        first, last = touched.agg(F.min("start"), F.max("start")).first()
        counts = (read_batches(spark, f"{out}/visitors").where(F.col("start").between(first, last)).join(touched, "start", "left_semi")
                  .groupBy("start", "action", "visitor").agg(F.sum("n").alias("n")))
        view, known = F.col("action") == "view", F.col("visitor").isNotNull()
        (counts.groupBy("start").agg(F.sum(F.when(view, F.col("n")).otherwise(0)).alias("page_views"), F.count_if(known).alias("visitors"),
                                     F.count_if(known & (F.col("n") == 1)).alias("bounces"),
                                     F.sum(F.when(view, 0).otherwise(F.col("n"))).alias("registrations"))
         .write.mode("overwrite").parquet(f"{out}/indicators/batch_id={batch_id}"))

    return run_stream(parse_site_actions(lines), f"{out}/_checkpoint", update, **run)


def read_site_indicators(spark: SparkSession, out: str, size: int = 10) -> DataFrame:
    """Page views, visitors, visitors with one view, and registrations of each window so far."""
    schema = "start bigint, page_views bigint, visitors bigint, bounces bigint, registrations bigint"
    current = latest_per_key(read_batches(spark, f"{out}/indicators", schema), ["start"])
    return current.select(F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + size).alias("window_end"),
                          "page_views", "visitors", "bounces", "registrations")


def word_count_per_batch(stream_lines: DataFrame, out: str, size: int = 4, **run) -> DataFrame:
    """Searched words counted within each arrival-time batch interval; nothing carries over."""
    start_pane_counts(parse_searches(stream_lines), out, ["word"], size, **run)
    return read_interval_counts(stream_lines.sparkSession, out, "word string", "word_count")


def _window_sql(source: str, size: int, slide: int) -> str:
    """DuckDB rows of ``source`` (with arrival_ts) expanded to every window that holds them."""
    return (f"SELECT make_timestamp((epoch_us(arrival_ts) // {slide * 1_000_000} - i) * {slide * 1_000_000}) "
            f"AS window_start, * EXCLUDE (i) FROM (SELECT *, unnest(generate_series(0, {size // slide - 1})) AS i "
            f"FROM {source})")


_CLICKS_SQL = ("SELECT arrival_ts, string_split(line, ' ')[2] AS product, string_split(line, ' ')[3] AS category "
               "FROM click_log WHERE coalesce(string_split(line, ' ')[2], '') <> '' "
               "AND coalesce(string_split(line, ' ')[3], '') <> ''")
_SEARCHES_SQL = ("SELECT arrival_ts, string_split(line, ' ')[2] AS word FROM search_log "
                 "WHERE coalesce(string_split(line, ' ')[2], '') <> ''")

HOT_PRODUCTS_WINDOW_SQL = f"""
WITH w AS ({_window_sql(f"({_CLICKS_SQL})", 60, 10)}),
c AS (SELECT window_start, category, product, count(*) AS click_count FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, category, product, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, category ORDER BY click_count DESC, product) AS rn FROM c
) WHERE rn <= 3
"""

HOT_WORDS_WINDOW_SQL = f"""
WITH w AS ({_window_sql(f"({_SEARCHES_SQL})", 60, 10)}),
c AS (SELECT window_start, word, count(*) AS search_count FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, word, search_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, word) AS rn FROM c
) WHERE rn <= 3
"""

SEARCH_WORD_WINDOW_COUNT_SQL = f"""
WITH w AS ({_window_sql(f"({_SEARCHES_SQL})", 60, 10)})
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, word, count(*) AS search_count
FROM w GROUP BY ALL
"""

PAGE_VIEW_COUNTS_SQL = """
WITH v AS (
  SELECT arrival_ts, string_split(line, ' ')[4] AS page FROM news_log WHERE string_split(line, ' ')[6] = 'view'
)
SELECT make_timestamp(epoch_us(arrival_ts) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) // 10000000 * 10000000 + 10000000) AS window_end,
       CAST(page AS BIGINT) AS page_id, count(*) AS pv
FROM v WHERE regexp_matches(page, '^-?[0-9]+$') GROUP BY ALL
"""

NEWS_SITE_INDICATORS_SQL = """
WITH f AS (SELECT epoch_us(arrival_ts) // 10000000 * 10000000 AS w, string_split(line, ' ') AS p FROM news_log),
a AS (SELECT w, CASE WHEN p[6] = 'register' THEN 'register'
                     WHEN p[6] = 'view' AND regexp_matches(p[4], '^-?[0-9]+$') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL THEN 'view' END AS action,
             CASE WHEN p[5] NOT IN ('', 'null') THEN p[5] END AS visitor FROM f),
v AS (SELECT w, visitor, count(*) AS n FROM a WHERE action = 'view' AND visitor IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 10000000) AS window_end, count(*) FILTER (action = 'view') AS page_views,
       (SELECT count(*) FROM v WHERE v.w = a.w) AS visitors, (SELECT count(*) FROM v WHERE v.w = a.w AND n = 1) AS bounces,
       count(*) FILTER (action = 'register') AS registrations
FROM a WHERE action IS NOT NULL GROUP BY w
"""

WORD_COUNT_PER_BATCH_SQL = f"""
SELECT make_timestamp(epoch_us(arrival_ts) // 4000000 * 4000000) AS batch_start, word, count(*) AS word_count
FROM ({_SEARCHES_SQL}) GROUP BY ALL
"""
