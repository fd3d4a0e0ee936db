from pyspark.sql import functions as F

from tidepool.functions import change_case, composite_key, extract_pairs, field, pair_pieces, remove_quotes
from tidepool.functions import split_fields, tokens


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_fields_drops_trailing_empties_keeps_inner(spark):
    assert one(spark, split_fields("v", " "), "a  b ") == ["a", "", "b"]
    assert one(spark, split_fields("v", " "), "") == [""]
    assert one(spark, split_fields("v", " "), "   ") == []
    assert one(spark, split_fields("v", "\t"), "7\t8\t") == ["7", "8"]
    assert one(spark, split_fields("v", " "), None) is None


def test_field_out_of_range_is_null(spark):
    assert one(spark, field("v", 1), "only") is None
    assert one(spark, field("v", 1), "u1 spark 3") == "spark"


def test_remove_quotes_and_null(spark):
    assert one(spark, remove_quotes("v"), 'a"b"\'c”') == "ab'c”"
    assert one(spark, remove_quotes("v"), None) is None


def test_change_case_modes(spark):
    assert one(spark, change_case("v", "lower"), "ÀbC") == "àbc"
    assert one(spark, change_case("v", "upper"), "straße") == "STRASSE"
    assert one(spark, change_case("v", "title"), "MiXed") == "MiXed"
    assert one(spark, change_case("v", None), "MiXed") == "MiXed"


def test_composite_key_null_part(spark):
    df = spark.createDataFrame([("460", None)], "a string, b string")
    assert df.select(composite_key(["a", "b"]).alias("k")).first()["k"] == "460_null"


def test_extract_pairs_fixture_rows(spark):
    rows = [('{"p_id":"1","p_name":"pen","price":"3"}',), ('{"p_id":"2","p_name":"ink"}',),
            ('{"p_id":"3","p_name":"a:b","price":"4"}',), ('{"p_id":"4","p_id":"5"}',), ('{"p_id": "7"}',)]
    df = spark.createDataFrame(rows, "c string").withColumn("p", pair_pieces("c"))
    vals = extract_pairs("p", ["p_id", "p_name", "price"])
    got = [tuple(r) for r in df.select(vals["p_id"], vals["p_name"], vals["price"]).collect()]
    assert got == [("1", "pen", "3"), ("2", "ink", None), ("3", "a", None), ("5", None, None), (" ", None, None)]


def test_tokens_han_and_case(spark):
    got = one(spark, tokens("v"), "Spark流处理 v2.0 ÉCOLE")
    assert got == ["spark", "流", "处", "理", "v2", "0", "école"]
    assert one(spark, tokens("v"), None) == []


def test_line_end_is_part_of_the_last_field(spark):
    df = spark.createDataFrame([("a \r",), ("a  ",), ("a b\n",)], "line string")
    assert [r[0] for r in df.select(split_fields("line")).collect()] == [["a", "\r"], ["a"], ["a", "b\n"]]
