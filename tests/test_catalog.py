from tidepool.functions.registry import register_functions
from tidepool.sources import catalog


def test_registered_functions_by_name(spark):
    register_functions(spark)
    row = spark.sql("""SELECT remove_quotes('a"b'), change_case('aB', 'upper'), change_case('aB', 'lower'), change_case('aB', 'x'),
                              total_letters_of('a b'), total_letters_of(NULL), year_on_year_pct(150, 100), year_on_year_pct(5, 0)""").first()
    assert tuple(row) == ("ab", "AB", "ab", "aB", 3, 0, 50.0, 0.0)
    # Made-up product content.
    products = spark.sql("""SELECT p.* FROM VALUES ('{"p_id":"1","p_name":"pen"}') AS t(c), LATERAL product_rows(t.c) p""")
    assert [tuple(r) for r in products.collect()] == [("1", "pen", None)]


def test_temporary_views_are_no_tables(spark):
    spark.range(1).createOrReplaceTempView("a_passing_view")
    assert "a_passing_view" not in catalog.list_tables(spark)
