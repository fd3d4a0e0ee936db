import pytest
from pyspark.sql import functions as F

from tidepool.functions.registry import register_aggregates
from tidepool.operators import aggregates as A
from tidepool.operators.aggregates import year_on_year
from tidepool.plans.sales import parse_sale_lines


def test_word_count_fixture(spark):
    lines = ["hadoop yarn", "hadoop hdfs", "dfs list", "zookeeper sqoop", "hive hadoop"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r.word_count for r in A.word_count(df, "value").collect()}
    assert got["hadoop"] == 3 and sum(got.values()) == 10


def test_word_count_empty_and_space_lines(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b",)], "value string")
    got = {r.word: r.word_count for r in A.word_count(df, "value").collect()}
    assert got == {"": 2, "a": 1, "b": 1}


def test_mean_scores_fixture(spark):
    rows = [("xiaoming", 98.0), ("xiaoming", 88.0), ("wangwu", 75.0), ("wangwu", 78.0),
            ("lihua", 90.0), ("lihua", 80.0), ("zhangsan", 91.0), ("zhangsan", 80.0), ("nobody", None)]
    df = spark.createDataFrame(rows, "name string, score float")
    got = {r.name: r.mean for r in A.mean_by_key(df, ["name"], "score").collect()}
    assert got == {"xiaoming": 93.0, "wangwu": 76.5, "lihua": 85.0, "zhangsan": 85.5, "nobody": None}


def test_fold_sum_fixture(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 1, 3, 6, 2, 2]], "v int")
    assert A.fold_sum(df, "v", zero=1, buckets=5).first()["total"] == 26


def test_fold_concat_fixture(spark):
    rows = [(0, 0, "5"), (1, 1, "1"), (2, 2, "1"), (2, 3, "3"), (3, 4, "6"), (4, 5, "2"), (4, 6, "2")]
    df = spark.createDataFrame(rows, "b int, o int, v string")
    got = A.fold_concat(df, "v", "o", "b", "0", " - ").first()["folded"]
    assert got == "0 - 0 - 5 - 0 - 1 - 0 - 1 - 3 - 0 - 6 - 0 - 2 - 2"


def test_aggregate_buckets_fixture(spark):
    rows = [(0, 0, "A", 1), (0, 1, "A", 2), (1, 2, "B", 3), (1, 3, "B", 4), (1, 4, "C", 7)]
    df = spark.createDataFrame(rows, "b int, o int, name string, code int")
    r = A.aggregate_buckets(df, ["code", "name"], "o", "b").first()
    assert (r.code, r.name, r.buckets) == ("27", "AC", 2)


def test_year_on_year_fixture(spark):
    lines = ["1, a, 1000, 0.1, s, 2014-01-02", "2, b, 2000, 0.1, s, 2014-02-01", "3, c, 1000, 0.1, s, 2015-01-11",
             "4, d, 5000, 0.1, s, 2015-02-19", "5, e, 4200, 0.1, s, 2015-02-18", "6, f, 900, 0.1, s, 2015-01-01",
             "7, g, 900, 0.1, s, 2015-02-30", "8, h, n/a, 0.1, s, 2015-03-01"]
    df = parse_sale_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    valid = df.where(F.col("sales").isNotNull() & F.col("sale_date").isNotNull())
    r = A.year_on_year(valid, ["state"], "sales", "sale_date", "2015-01-01", "2015-12-31").first()
    assert (r.current_sales, r.previous_sales, r.growth_pct) == (10200.0, 3000.0, 240.0)
    only_new = valid.where(F.year("sale_date") == 2015)
    assert A.year_on_year(only_new, ["state"], "sales", "sale_date", "2015-01-01", "2015-12-31").first().growth_pct == 0.0


def test_total_letters_code_points_and_empty_group(spark):
    df = spark.createDataFrame([(1, "ab c"), (1, "😀"), (2, None)], "g int, s string")
    got = {r.g: r.n for r in df.groupBy("g").agg(A.total_letters("s").alias("n")).collect()}
    assert got == {1: 5, 2: 0}


def test_sum_integral_refuses_floats(spark):
    df = spark.createDataFrame([(1, 2.5)], "g int, v double")
    with pytest.raises(TypeError):
        A.sum_integral(df, ["g"], "v")
    ints = spark.createDataFrame([(1, 2), (1, None), (2, None)], "g int, v int")
    got = {r.g: r.sum for r in A.sum_integral(ints, ["g"], "v").collect()}
    assert got == {1: 2, 2: None}


def test_collect_values_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 3), (1, None), (2, None)], "g int, v int")
    got = {r.g: r.vs for r in df.groupBy("g").agg(A.collect_values("v").alias("vs")).collect()}
    assert got == {1: [1, 3, 3], 2: []}


def test_year_on_year_by_name_equals_the_operator(spark):
    register_aggregates(spark)
    # Made-up sales: growth, no earlier sales, leap day and bounds, a null day and a null amount.
    rows = [("a", "2016-03-01", 30.0), ("a", "2015-03-01", 20.0), ("b", "2016-05-01", 5.0), ("c", "2016-02-29", 9.0), ("c", "2016-12-31", 9.0),
            ("c", "2015-12-30", 4.0), ("c", None, 7.0), ("d", "2015-06-06", 2.0), ("d", "2016-06-06", None)]
    df = spark.createDataFrame(rows, "state string, day string, amount double").selectExpr("state", "date(day) AS day", "amount")
    found = spark.sql("SELECT state, year_on_year(day, amount, date'2016-02-29', date'2016-12-31') AS growth FROM {df} GROUP BY state", df=df)
    expected = year_on_year(df, ["state"], "amount", "day", "2016-02-29", "2016-12-31")
    assert sorted(map(tuple, found.collect())) == sorted((r.state, r.growth_pct) for r in expected.collect())
    assert dict(found.collect()) == {"a": 50.0, "b": 0.0, "c": -100.0, "d": -100.0}
