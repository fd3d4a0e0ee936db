import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import cells as C
from tidepool.plans import cellstore

SCHEMA = "row_key string, family string, qualifier string, version long, value binary"


def cells(spark, rows):
    return spark.createDataFrame([(k, f, q, v, bytearray(b)) for k, f, q, v, b in rows], SCHEMA)


def fixture(spark):
    rows = [("row1", "f", "id", 1, b"1"), ("row1", "f", "name", 1, b"a"), ("row1", "f", "age", 1, bytes.fromhex("0000001B")),
            ("row1", "f", "phone", 1, b"555"), ("row1", "f", "email", 1, b"a@x")]
    for i in (2, 3, 4):
        rows += [(f"row{i}", "f", "id", 1, str(i).encode()), (f"row{i}", "f", "name", 1, b"n")]
    return cells(spark, rows)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-2**31, max_value=2**31 - 1), min_size=1, max_size=10))
def test_int_bytes_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    back = [r.b for r in df.select(C.bytes_to_int(C.int_to_bytes(F.col("v"))).alias("b")).collect()]
    assert back == values


def test_scan_and_prefix_fixture(spark):
    scanned = C.scan_cells(fixture(spark), "row1", "row3")
    assert C.filter_qualifier_prefix(scanned, ["id", "name"]).count() == 4
    keys = cells(spark, [("row10", "f", "id", 1, b"x"), ("row2", "f", "id", 1, b"y"), ("row5", "f", "id", 1, b"z")])
    assert sorted(r.row_key for r in C.scan_cells(keys, "row1", "row3").collect()) == ["row10", "row2"]


def test_conditional_put_fails_on_mismatch(spark):
    base = fixture(spark)
    puts = cells(spark, [("row4", "f", "name", 2, b"new")])
    conds = spark.createDataFrame([("row4", "f", "id", bytearray(b"5"))], "row_key string, family string, qualifier string, expected binary")
    out = C.conditional_put(base, puts, conds)
    assert out.where("row_key = 'row4' AND qualifier = 'name'").first().value == bytearray(b"n")
    ok = spark.createDataFrame([("row4", "f", "id", bytearray(b"4"))], "row_key string, family string, qualifier string, expected binary")
    assert C.conditional_put(base, puts, ok).where("row_key = 'row4' AND qualifier = 'name'").first().value == bytearray(b"new")


def test_put_is_idempotent_and_newer_wins(spark):
    base = cells(spark, [("r", "f", "a", 1, b"old"), ("r", "f", "b", 1, b"keep")])
    puts = cells(spark, [("r", "f", "a", 2, b"new"), ("r", "f", "c", 2, b"added")])
    once = sorted(tuple(r) for r in C.put_cells(base, puts).collect())
    twice = sorted(tuple(r) for r in C.put_cells(C.put_cells(base, puts), puts).collect())
    assert once == twice and [r[4] for r in once] == [bytearray(b"new"), bytearray(b"keep"), bytearray(b"added")]


def test_delete_scopes(spark):
    base = cells(spark, [("r1", "info", "age", 1, b"1"), ("r2", "contact", "m", 1, b"x"), ("r2", "info", "n", 1, b"y"),
                         ("r3", "info", "age", 1, b"old"), ("r3", "info", "age", 2, b"new"), ("r3", "info", "n", 1, b"z")])
    deletes = spark.createDataFrame([("r1", "row", None, None), ("r2", "family", "contact", None), ("r3", "column", "info", "age")],
                                    "row_key string, scope string, family string, qualifier string")
    left = sorted((r.row_key, r.family, r.qualifier, r.version) for r in C.delete_cells(base, deletes).collect())
    assert left == [("r2", "info", "n", 1), ("r3", "info", "age", 1), ("r3", "info", "n", 1)]


def test_cells_to_rows_inverts_to_cells(spark):
    people = spark.createDataFrame([("k1", "Ann Lee", 27), ("k2", None, -1), ("k3", "Bo", None)], "k string, name string, age int")
    text_cells = C.to_cells(people.select("k", "name"), "k", "info", 1, ["name"])
    age_cells = people.where("age IS NOT NULL").select(F.col("k").alias("row_key"), F.lit("info").alias("family"),
                                                       F.lit("age").alias("qualifier"), F.lit(1).cast("long").alias("version"),
                                                       C.int_to_bytes(F.col("age")).alias("value"))
    rows = C.cells_to_rows(text_cells.unionByName(age_cells), {"name": ("info", "name", "text"), "age": ("info", "age", "int")})
    assert sorted(tuple(r) for r in rows.collect()) == [("k1", "Ann Lee", 27), ("k2", None, -1), ("k3", "Bo", None)]


def test_row_count_counts_rows_not_cells(spark):
    df = fixture(spark).withColumn("table_name", F.lit("t"))
    assert C.row_count(df).first().row_count == 4


def test_deletes_return_repeated_cells_once_and_bad_bytes_decode(spark):
    cells = spark.createDataFrame([("t", "r", "f", "q", 1, bytearray(b"a\xff"))] * 2,
                                  "table_name string, row_key string, family string, qualifier string, version long, value binary")
    none = spark.createDataFrame([], "row_key string, scope string, family string, qualifier string")
    left = C.delete_cells(cells, none)
    assert [r[0] for r in left.select(C.decode_text(left.value)).collect()] == ["a�"]


def test_failed_load_leaves_the_old_cells(spark, tmp):
    path = f"{tmp}/cells"
    lines = spark.createDataFrame([("r1,a,b,c,d,e",), ("r0,a,b,c,d,e",)], "line string")
    cellstore.bulk_load_cells(lines, path, 1)
    before = sorted(map(tuple, spark.read.parquet(path).collect()))
    broken = spark.read.parquet(path).withColumn("value", F.when(F.col("row_key") == "r1", F.raise_error(F.lit("broken")).cast("binary")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="broken"):
        C.write_sorted_cells(broken, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before
    C.write_sorted_cells(spark.read.parquet(path).where("row_key = 'r0'"), path)  # even from the cells that it replaces
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before[:5]


def rows_read(df):
    """Rows that a query's scan gave after skipping parts of its files."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run = df._jdf.queryExecution()
        run.toRdd().count()
        return run.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_look_up_of_few_keys_skips_most_rows(spark, tmp):
    """Made-up rows with even numbers as keys, so that odd ones are missing within every file's range."""
    key = lambda n: f"row{n:012d}"
    rows = spark.range(0, 400_000, 2).select(F.format_string("row%012d", "id").alias("row_key"), F.lit("f").alias("family"),
                                             F.lit("q").alias("qualifier"), F.lit(1).cast("long").alias("version"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    C.write_sorted_cells(rows, f"{tmp}/cells")
    stored = spark.read.parquet(f"{tmp}/cells")
    got = C.get_cells(stored, [key(70_000), key(70_000), key(300_002), key(300_001)])
    assert sorted(r.row_key for r in got.collect()) == [key(70_000), key(300_002)]
    assert 2 <= rows_read(stored.where(F.col("row_key").isin(key(70_000), key(300_002)))) <= 50_000
    assert rows_read(stored.where(F.col("row_key").isin(key(70_001)))) == 0
