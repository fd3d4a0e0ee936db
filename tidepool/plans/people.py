"""Jobs over the person document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.aggregates import count_by, fold_sum, sum_integral, total_letters
from tidepool.operators.cells import to_cells
from tidepool.operators.documents import find_documents, paginate_documents
from tidepool.operators.relational import require_fields
from tidepool.session import run_dir
from tidepool.sources.documents import append_documents, read_documents
from tidepool.sources.files import read_table

PERSON_SCHEMA = ("_id string, name string, age int, status int, "
                 "address struct<city:string,zip:string>, tags array<string>")


def age_histogram(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """People per age, skipping documents without one, written as (age, count) documents.

    The skipped documents are reported in ``_skipped`` beside the collection.
    """
    out = out_dir or run_dir(spark, "age_histogram")
    people = read_table(spark, folder, "person_docs", ["_id", "age"])
    with_age, skipped = require_fields(people, ["age"])
    counts = count_by(with_age, ["age"], "count")
    append_documents(counts, f"{out}/ages")
    skipped.select("_id", "reject_reason").write.mode("overwrite").json(f"{out}/_skipped")
    return read_documents(spark, f"{out}/ages", "age int, count bigint")


AGE_HISTOGRAM_SQL = """
SELECT age, count(*) AS count FROM person_docs WHERE age IS NOT NULL GROUP BY age
"""


def letters_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Total name length in code points per status; a group of null names gives 0."""
    return (read_table(spark, folder, "person_docs", ["status", "name"])
            .groupBy("status").agg(total_letters("name").alias("letters")))


TOTAL_LETTERS_SQL = """
SELECT status, coalesce(sum(length(name)), 0)::BIGINT AS letters FROM person_docs GROUP BY status
"""


def age_sum_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ages per status as a long; null for a group without any age."""
    return sum_integral(read_table(spark, folder, "person_docs", ["status", "age"]), ["status"], "age", "age_sum")


SUM_INTEGRAL_SQL = """
SELECT status, sum(age)::BIGINT AS age_sum FROM person_docs GROUP BY status
"""


def fold_ages(spark: SparkSession, folder: str, zero: int = 1, buckets: int = 8) -> DataFrame:
    """Sum of ages with the seed entering once per bucket and once at the merge."""
    return fold_sum(read_table(spark, folder, "person_docs", ["age"]), "age", zero, buckets, "total")


FOLD_SUM_SQL = """
SELECT (coalesce(sum(age), 0) + 9)::BIGINT AS total FROM person_docs
"""

PERSON_CELL_VERSION = 1709510400000


def person_cells(spark: SparkSession, folder: str, version: int = PERSON_CELL_VERSION) -> DataFrame:
    """One info cell per person document and non-null name, age or status."""
    people = read_table(spark, folder, "person_docs", ["_id", "name", "age", "status"])
    return to_cells(people, "_id", "info", version, ["name", "age", "status"])


TO_CELLS_SQL = """
SELECT _id AS row_key, 'info' AS family, q AS qualifier, 1709510400000::BIGINT AS version, encode(v) AS value
FROM (
  SELECT _id, 'name' AS q, name AS v FROM person_docs
  UNION ALL SELECT _id, 'age', CAST(age AS VARCHAR) FROM person_docs
  UNION ALL SELECT _id, 'status', CAST(status AS VARCHAR) FROM person_docs
) WHERE v IS NOT NULL
"""


def find_people(spark: SparkSession, folder: str, status: int = 2, city: str = "Harbor") -> DataFrame:
    """Documents with the given status and address city (a nested field)."""
    docs = read_table(spark, folder, "person_docs")
    return find_documents(docs, (F.col("status") == status) & (F.col("address.city") == city))


FIND_DOCUMENTS_SQL = """
SELECT * FROM person_docs WHERE status = 2 AND address.city = 'Harbor'
"""


def page_of_people(spark: SparkSession, folder: str, status: int = 1, page_no: int = 3,
                   page_size: int = 20) -> DataFrame:
    """Page ``page_no`` (1-based) of documents with the given status, sorted by id."""
    docs = read_table(spark, folder, "person_docs", ["_id", "name", "age", "status"])
    return (paginate_documents(docs, F.col("status") == status, page_no, page_size)
            .select("position", "_id", "name", "age"))


PAGINATE_DOCUMENTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY _id) AS position, _id, name, age FROM person_docs WHERE status = 1
) WHERE position > 40 AND position <= 60
"""
