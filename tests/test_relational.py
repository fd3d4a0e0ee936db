from pyspark.sql import functions as F

from tidepool.functions import field
from tidepool.operators import relational as R
from tidepool.plans.pairs import parse_pairs


def test_top_n_fixture_with_tiebreak(spark):
    rows = [("a", "x", 9), ("b", "x", 7), ("c", "x", 5), ("d", "x", 5), ("e", "y", 1)]
    df = spark.createDataFrame(rows, "product string, category string, revenue bigint")
    top = R.top_n_per_group(df, ["category"], [F.col("revenue").desc(), F.col("product")], 3)
    assert sorted(r.product for r in top.collect()) == ["a", "b", "c", "e"]
    assert "_rn" not in top.columns


def test_exclude_flagged_and_attach_flag(spark):
    clicks = spark.createDataFrame([("1 tom 5",), ("2 jerry 6",), ("3 ann 7",), ("4",), ("5 tom 8",)], "line string")
    listing = spark.createDataFrame([("tom", True), ("tom", True), ("jerry", False), ("ann", None)],
                                    "user_name string, flag boolean")
    kept = R.exclude_flagged(clicks, field("line", 1), listing, "user_name", "flag")
    assert sorted(r.line for r in kept.collect()) == ["2 jerry 6", "3 ann 7", "4"]
    flagged = R.attach_flag(clicks, field("line", 1), listing, "user_name", "flag")
    got = sorted((r.line, r.flag) for r in flagged.collect())
    assert got == [("1 tom 5", True), ("2 jerry 6", False), ("3 ann 7", None), ("4", None), ("5 tom 8", True)]


def test_filter_in_empty_list(spark):
    df = spark.createDataFrame([("math",), ("Math",)], "s string")
    assert R.filter_in(df, "s", []).count() == 0
    assert [r.s for r in R.filter_in(df, "s", ["math"]).collect()] == ["math"]


def test_secondary_sort_fixture_and_arity(spark):
    vals = [321, 321, 123, 56, 869, 13, 12, 521, 9]
    lines = [f"1\t{v}" for v in vals] + ["8\t9", "8\t26", "8\t156", "8\t78\t", "", "8\tx", "1\t2\t3"]
    pairs, rejected = parse_pairs(spark.createDataFrame([(x,) for x in lines], "line string"))
    out = {r.key: r.sorted_values for r in R.secondary_sort(pairs, "key", "value").collect()}
    assert out == {1: "9,12,13,56,123,321,321,521,869,", 8: "9,26,78,156,"}
    assert rejected.count() == 3
    routed = {r.key: r.output for r in R.route_by_parity(pairs.select("key").distinct(), "key").collect()}
    assert routed == {1: 0, 8: 1}


def test_paginate_is_one_based(spark):
    df = spark.range(1, 56).select(F.col("id").alias("k"))
    page = R.paginate(df, [F.col("k")], 3, 20).collect()
    assert [r.k for r in page] == list(range(41, 56)) and page[0].position == 41
    assert R.paginate(df, [F.col("k")], 9, 20).count() == 0


def test_tag_partitions_counts(spark):
    df = spark.range(100).repartitionByRange(4, "id")
    tagged = R.tag_partitions(df).groupBy("partition_id").count().collect()
    assert sum(r["count"] for r in tagged) == 100 and len(tagged) == 4


def test_small_wrappers(spark, tmp):
    from tidepool.sources.catalog import load_text_table, sql_over_views
    from tidepool.sources.files import cast_fields, read_delimited

    df = spark.createDataFrame([("1 north c 5 9 view x",), ("2 south c 6 9 View x",)], "line string")
    assert R.filter_log_field(df, "line", 5, "view").count() == 1
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "w string, n long")
    assert [r.w for r in R.sort_by_measure(counts, "n", ["w"]).collect()] == ["c", "a", "b"]
    assert R.project(R.filter_rows(counts, F.col("n") > 2), (F.col("n") + 1).alias("m")).first().m == 6
    with open(f"{tmp}/s.txt", "w") as f:
        f.write("1\x01 leo\x01 18\n2\x01Marry\x01x\n")
    rows = cast_fields(read_delimited(spark, f"{tmp}/s.txt", ["id", "name", "age"], "\x01"), {"id": "int", "age": "int"})
    assert sorted(tuple(r) for r in rows.collect()) == [(1, " leo", 18), (2, "Marry", None)]
    table = load_text_table(spark, f"{tmp}/s.txt", "students_text", ["id", "name", "age"], {"age": "int"})
    assert table.count() == 2
    got = sql_over_views(spark, "SELECT count(*) AS n FROM v WHERE n >= 2", v=counts).first().n
    assert got == 3
