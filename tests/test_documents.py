from pyspark.sql import functions as F

from tidepool.operators import documents as D

IDS = ["0123456789abcdef01234567", "0123456789abcdef01234568", "0123456789abcdef01234569"]


def docs(spark):
    rows = [(IDS[0], "a", 20, 0), (IDS[1], "b", 20, 2), (IDS[2], "c", None, 2)]
    return spark.createDataFrame(rows, "_id string, name string, age int, status int")


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id string")


def test_find_by_ids_ignores_case_and_malformed(spark):
    found = D.find_by_ids(docs(spark), ids(spark, [IDS[0].upper(), IDS[0], "xyz", "g" * 24]))
    assert [r._id for r in found.collect()] == [IDS[0]]


def test_update_by_ids_sets_null_and_never_inserts(spark):
    patches = spark.createDataFrame([(IDS[1], 9, None), ("f" * 24, 9, None)], "id string, status int, age int")
    out = sorted(tuple(r) for r in D.update_by_ids(docs(spark), patches, ["status", "age"]).collect())
    assert out == [(IDS[0], "a", 20, 0), (IDS[1], "b", None, 9), (IDS[2], "c", None, 2)]


def test_delete_by_ids_counts(spark):
    remaining, deleted = D.delete_by_ids(docs(spark), ids(spark, [IDS[1], IDS[1], "bad"]))
    assert remaining.count() == 2 and deleted.first().deleted == 1


def test_find_documents_nested_null_never_matches(spark):
    df = spark.createDataFrame([("1", 2, ("Harbor", None)), ("2", 2, None), ("3", None, ("Harbor", "1"))],
                               "_id string, status int, address struct<city:string,zip:string>")
    got = D.find_documents(df, (F.col("status") == 2) & (F.col("address.city") == "Harbor"))
    assert [r._id for r in got.collect()] == ["1"]
