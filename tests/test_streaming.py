import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidepool.plans.logs import parse_clicks, product_click_counts, rank_products
from tidepool.streaming import blacklist, windows

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)
CLICK_SCHEMA = "arrival_ts timestamp, line string"


def write_part(spark, folder, rows):
    spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def click_rows(start, n):
    # Made-up click lines for the test.
    products = ["p1", "p2", "p3", "p4"]
    return [(T0 + dt.timedelta(seconds=start + 7 * i), f"u{i} {products[i % 4] if i % 3 else 'p1'} mobile_phone")
            for i in range(n)]


def batch_top(spark, rows):
    clicks = parse_clicks(spark.createDataFrame(rows, CLICK_SCHEMA))
    expanded = clicks.select(F.explode(F.array(*[
        F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 10) * 10 - i * 10) for i in range(6)])).alias("w"),
        "category", "product")
    ranked = rank_products(product_click_counts(expanded, ("w",)), ("w",))
    return sorted((r.w, r.category, r.product, r.click_count) for r in ranked.collect())


def test_hot_products_stream_equals_batch_after_restart(spark, tmp):
    src, out = f"{tmp}/src", f"{tmp}/out"
    first, second = click_rows(0, 60), click_rows(420, 60) + [(T0 + dt.timedelta(seconds=5), "late p9 mobile_phone")]
    write_part(spark, src, first)
    windows.hot_products_window(spark.readStream.schema(CLICK_SCHEMA).parquet(src), out)
    write_part(spark, src, second)
    got = windows.hot_products_window(spark.readStream.schema(CLICK_SCHEMA).parquet(src), out)
    rows = sorted((r.window_start, r.category, r.product, r.click_count) for r in got.collect())
    assert rows == batch_top(spark, first + second)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_windows_do_not_depend_on_batches(spark, data_dir, tmp):
    """Shuffled files, one a trigger, give the rows of one batch."""
    log = spark.read.parquet(f"{data_dir}/sf0.001/search_log.parquet").select("arrival_ts", "line")
    log.repartition(5).write.parquet(f"{tmp}/five")
    log.coalesce(1).write.parquet(f"{tmp}/one")
    stream = lambda name: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp}/{name}")
    for job in (windows.hot_words_window, windows.search_word_window_count, windows.word_count_per_batch):
        whole = rows_of(job(stream("one"), f"{tmp}/{job.__name__}-one"))
        assert whole and rows_of(job(stream("five"), f"{tmp}/{job.__name__}-five")) == whole


def test_each_window_is_written_once_when_complete(spark, tmp):
    """Made-up clicks every 7 s: a window comes when the stream is past its delay, and again only for a late click."""
    report, out = windows.hot_products(), f"{tmp}/out"
    write_part(spark, f"{tmp}/src", click_rows(0, 60))
    clicks = parse_clicks(spark.readStream.schema(CLICK_SCHEMA).parquet(f"{tmp}/src"))
    query = windows.start_report(clicks, out, report, delay=100, available_now=False)
    query.processAllAvailable()
    first = rows_of(windows.read_report(spark, out, report))
    reached = 7 * 59 // 10 * 10 - 100
    assert {r[1] for r in first} == {T0 + dt.timedelta(seconds=s) for s in range(10, reached + 1, 10)}
    write_part(spark, f"{tmp}/src", click_rows(420, 60))
    query.processAllAvailable()
    query.stop()
    write_part(spark, f"{tmp}/src", [(T0 + dt.timedelta(seconds=5), "late p9 mobile_phone")])
    windows.start_report(clicks, out, report, delay=100)  # goes on from the checkpoint
    written = spark.read.parquet(f"{out}/windows")
    assert set(first) < {tuple(r)[:5] for r in written.collect()}
    times = {r.window_start: r.steps for r in written.groupBy("window_start").agg(F.collect_set("step").alias("steps")).collect()}
    late = {T0 - dt.timedelta(seconds=s) for s in range(0, 60, 10)}
    assert {start for start, steps in times.items() if len(steps) > 1} == late and all(len(times[start]) == 2 for start in late)
    for _ in range(2):  # ending it twice repeats nothing
        windows.end_report(spark, out, report)
    rows = [(r.window_start, r.category, r.product, r.click_count) for r in windows.read_report(spark, out, report).collect()]
    assert sorted(rows) == batch_top(spark, click_rows(0, 60) + click_rows(420, 60) + [(T0 + dt.timedelta(seconds=5), "late p9 mobile_phone")])


def test_replayed_batch_writes_the_same_windows(spark, tmp, monkeypatch):
    """A batch that fails after its windows were written runs again on restart."""
    report, out = windows.page_views(), f"{tmp}/out"
    # Made-up page views.
    stream = lambda: windows.parse_page_views(spark.readStream.schema(CLICK_SCHEMA).parquet(f"{tmp}/src"))
    write_part(spark, f"{tmp}/src", [(T0 + dt.timedelta(seconds=s), f"1 n c {s % 3} u view s") for s in range(0, 900, 5)])
    whole = windows._write_windows

    def fail(*args):
        whole(*args)
        raise OSError("lost")

    monkeypatch.setattr(windows, "_write_windows", fail)
    with pytest.raises(Exception, match="lost"):
        windows.start_report(stream(), out, report)
    monkeypatch.setattr(windows, "_write_windows", whole)
    got = windows.window_report(stream(), out, report)
    assert got.agg(F.sum("pv")).first()[0] == 180
    assert got.count() == got.select("window_start", "page_id").distinct().count()


def test_windows_of_a_stream_without_rows(spark, tmp):
    write_part(spark, f"{tmp}/src", [])
    got = windows.hot_products_window(spark.readStream.schema(CLICK_SCHEMA).parquet(f"{tmp}/src"), f"{tmp}/out")
    assert got.columns == ["window_start", "window_end", "category", "product", "click_count"] and got.count() == 0


def test_site_indicators_do_not_depend_on_batches(spark, tmp):
    # Made-up actions: a second view in a later file turns a bounce into a visit; null and empty users are no visitors.
    second = dt.timedelta(seconds=1)
    parts = [["1 n c 7 u1 view s", "1 n c 7 u2 view s", "1 n c 7 null view s"], ["1 n c 8 u1 view s", "1 n c x u3 view s", "1 n c  u4 register s", "1 n c 7  view s"]]
    write_part(spark, f"{tmp}/src", [(T0 + second, line) for line in parts[0]])
    stream = spark.readStream.schema(CLICK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp}/src")
    windows.start_site_indicators(stream, f"{tmp}/out")
    assert rows_of(windows.read_site_indicators(spark, f"{tmp}/out"))[0][2:] == (3, 2, 2, 0)
    write_part(spark, f"{tmp}/src", [(T0 + second, line) for line in parts[1]])
    windows.start_site_indicators(stream, f"{tmp}/out")
    assert rows_of(windows.read_site_indicators(spark, f"{tmp}/out")) == [(T0, T0 + 10 * second, 5, 2, 1, 1)]


def test_blacklist_grows_with_late_clicks_and_restarts(spark, tmp):
    # Made-up ad clicks: u1 reaches three clicks a day in the second run, and a late click in the third makes it earlier.
    src, out = f"{tmp}/src", f"{tmp}/out"
    click = lambda user, second: (T0 + dt.timedelta(seconds=second), f"1 {user} ad1")
    listed = spark.createDataFrame([("old", True), ("old", True), ("u2", False)], "user_name string, flag boolean")
    seen = []
    for part in ([click("u1", 10), click("u1", 20), click("u2", 5)], [click("u1", 30), click("u1", 40), click("u1", 90_000)],
                 [click("u1", 15), (T0, "1 u2"), (T0, "1  ad1")]):
        write_part(spark, src, part)
        blacklist.block_frequent_clickers(spark.readStream.schema(CLICK_SCHEMA).parquet(src), out, limit=3)
        seen.append({(r.user_name, r.was_listed, r.blocked_from) for r in blacklist.updated_blacklist(spark, listed, out).collect()})
    at = lambda second: ("u1", False, T0 + dt.timedelta(seconds=second))
    assert seen == [{("old", True, None)}, {("old", True, None), at(30)}, {("old", True, None), at(20)}]
