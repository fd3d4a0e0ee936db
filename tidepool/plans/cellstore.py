"""Jobs over the sparse cell store export.

The export holds two logical tables, ``product`` and ``user``, as one long
table of cell versions.  Filters on table, family and qualifier are pushed into
the Parquet scan before any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import extract_pairs, pair_pieces
from tidepool.operators import cells as C
from tidepool.operators.relational import require_fields
from tidepool.session import run_dir
from tidepool.sources.files import read_table

USER_FIELDS = {
    "name": ("info", "name", "text"),
    "age": ("info", "age", "int"),
    "phone": ("contact", "phone", "text"),
    "email": ("contact", "email", "text"),
}
CELL_COLUMNS = list(C.CELL_COLUMNS)


def cell_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Cell versions of one logical table, without the table name column."""
    return read_table(spark, folder, "cell_store").where(F.col("table_name") == table).select(*CELL_COLUMNS)


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every cell of every table."""
    return C.latest_cells(read_table(spark, folder, "cell_store"))


LATEST_CELLS_SQL = """
SELECT table_name, row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM cell_store GROUP BY table_name, row_key, family, qualifier
"""


def user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user rows (name, age, phone, email) rebuilt from their newest cells."""
    return C.cells_to_rows(cell_table(spark, folder, "user"), USER_FIELDS) \
        .select("row_key", "name", "age", "phone", "email")


CELLS_TO_ROWS_SQL = """
WITH l AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value
  FROM cell_store WHERE table_name = 'user' GROUP BY row_key, family, qualifier
)
SELECT row_key,
  decode(max(CASE WHEN family = 'info' AND qualifier = 'name' THEN value END)) AS name,
  CAST(CASE WHEN octet_length(max(CASE WHEN family = 'info' AND qualifier = 'age' THEN value END)) = 4 THEN
    ((('0x' || hex(max(CASE WHEN family = 'info' AND qualifier = 'age' THEN value END)))::BIGINT + 2147483648) % 4294967296) - 2147483648
  END AS INTEGER) AS age,
  decode(max(CASE WHEN family = 'contact' AND qualifier = 'phone' THEN value END)) AS phone,
  decode(max(CASE WHEN family = 'contact' AND qualifier = 'email' THEN value END)) AS email
FROM l GROUP BY row_key
"""


def scan_products(spark: SparkSession, folder: str, start: str = "row0_1", stop: str = "row0_5",
                  family: str | None = "f") -> DataFrame:
    """Newest product cells in the row-key range ``[start, stop)`` in byte order."""
    return C.scan_cells(cell_table(spark, folder, "product"), start, stop, family)


SCAN_CELLS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM cell_store WHERE table_name = 'product' AND family = 'f' AND row_key >= 'row0_1' AND row_key < 'row0_5'
GROUP BY row_key, family, qualifier
"""


def user_cells_with_prefix(spark: SparkSession, folder: str, prefixes: tuple[str, ...] = ("na", "ph")) -> DataFrame:
    """Newest user cells whose qualifier starts with one of ``prefixes``."""
    return C.filter_qualifier_prefix(C.latest_cells(cell_table(spark, folder, "user")), prefixes)


FILTER_QUALIFIER_PREFIX_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM cell_store WHERE table_name = 'user' AND (starts_with(qualifier, 'na') OR starts_with(qualifier, 'ph'))
GROUP BY row_key, family, qualifier
"""


def copy_user_columns(spark: SparkSession, folder: str, target: str = "basic") -> DataFrame:
    """info:name and info:age cell versions of the user table copied into table ``target``."""
    return C.copy_columns(cell_table(spark, folder, "user"), "info", ["name", "age"], target)


COPY_COLUMNS_SQL = """
SELECT DISTINCT 'basic' AS table_name, row_key, family, qualifier, version, value
FROM cell_store WHERE table_name = 'user' AND family = 'info' AND qualifier IN ('name', 'age')
"""


def cell_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct row keys per table of the cell store."""
    return C.row_count(read_table(spark, folder, "cell_store", ["table_name", "row_key"]))


CELL_ROW_COUNT_SQL = """
SELECT table_name, count(DISTINCT row_key) AS row_count FROM cell_store GROUP BY table_name
"""

PRODUCT_KEYS = ("p_id", "p_name", "price")


def content_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the product content cells, of all families."""
    return cell_table(spark, folder, "product").where(F.col("qualifier") == "content")


def product_fields(cells: DataFrame) -> DataFrame:
    """id, name and price parsed from content cells; missing keys give null."""
    with_pieces = cells.withColumn("_pieces", pair_pieces(C.decode_text(F.col("value"))))
    vals = extract_pairs(F.col("_pieces"), PRODUCT_KEYS)
    return with_pieces.select("row_key", "version", vals["p_id"].alias("id"), vals["p_name"].alias("name"),
                              vals["price"].alias("price"))


def product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One (id, name, price) row per product content cell version, no validation."""
    return product_fields(content_cells(spark, folder))


_PRODUCT_PARSE_SQL = """
  SELECT row_key, version, regexp_extract_all(decode(value), '[^(){{}}|":,]+') AS p
  FROM {source}
"""
_PRODUCT_PAIRS_SQL = """
  SELECT row_key, version,
    list_filter(p, lambda x, i: i % 2 = 0 AND p[i - 1] = 'p_id')[-1] AS id,
    list_filter(p, lambda x, i: i % 2 = 0 AND p[i - 1] = 'p_name')[-1] AS name,
    list_filter(p, lambda x, i: i % 2 = 0 AND p[i - 1] = 'price')[-1] AS price
  FROM t
"""

PRODUCT_ROWS_SQL = (
    "WITH c AS (SELECT * FROM cell_store WHERE table_name = 'product' AND qualifier = 'content'),\n"
    "t AS (" + _PRODUCT_PARSE_SQL.format(source="c") + ")\n" + _PRODUCT_PAIRS_SQL
)


def product_etl_from(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean products keyed by product id with their source version, rejected contents).

    Uses the newest content per row; requires non-empty id, name and price; when
    rows share a product id the greatest source row key wins.
    """
    newest = C.latest_cells(cells)
    parsed = product_fields(newest)
    valid, rejected = require_fields(parsed, ["id", "name", "price"], empty_is_missing=True)
    best = (valid.groupBy("id")
            .agg(F.max_by(F.struct("name", "price", "row_key", "version"), F.col("row_key")).alias("_b"))
            .select(F.col("id").alias("product_id"), F.col("_b.name").alias("name"),
                    F.col("_b.price").alias("price"), F.col("_b.row_key").alias("source_row_key"),
                    F.col("_b.version").alias("source_version")))
    return best, rejected


def product_etl(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean product cells f:id, f:name, f:price keyed by product id, written and returned.

    Rejected contents are written to ``_rejected`` with their reason.
    """
    out = out_dir or run_dir(spark, "product_etl")
    best, rejected = product_etl_from(content_cells(spark, folder).where("family = 'f'"))
    best.write.parquet(f"{out}/products")
    saved = spark.read.parquet(f"{out}/products")
    cells = C.to_cells(saved.withColumn("id", F.col("product_id")), "product_id", "f",
                       F.col("source_version"), ["id", "name", "price"])
    C.write_sorted_cells(cells, f"{out}/cells")
    rejected.select("row_key", "reject_reason").write.json(f"{out}/_rejected")
    return saved.drop("source_version")


PRODUCT_ETL_SQL = (
    "WITH c AS (SELECT row_key, max(version) AS version, arg_max(value, version) AS value FROM cell_store\n"
    "  WHERE table_name = 'product' AND family = 'f' AND qualifier = 'content' GROUP BY row_key),\n"
    "t AS (" + _PRODUCT_PARSE_SQL.format(source="c") + "),\n"
    "v AS (" + _PRODUCT_PAIRS_SQL + ")\n"
    "SELECT id AS product_id, arg_max(name, row_key) AS name, arg_max(price, row_key) AS price,\n"
    "  max(row_key) AS source_row_key\n"
    "FROM v WHERE coalesce(id, '') <> '' AND coalesce(name, '') <> '' AND coalesce(price, '') <> ''\n"
    "GROUP BY id"
)


BULK_COLUMNS = ["name", "age", "sex", "address", "tel"]


def csv_to_cells(lines: DataFrame, columns: list[str], family: str, version: int,
                 col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(cells, rejected lines) from CSV lines ``row_key,<columns...>``.

    Fields become UTF-8 text cells named after ``columns`` (empty text kept);
    lines with another number of fields are rejected.
    """
    n = len(columns) + 1
    parts = F.split(F.col(col), ",", -1)
    tagged = lines.withColumn("_f", parts)
    valid = tagged.where(F.size("_f") == n)
    rejected = tagged.where(F.size("_f") != n).select(col, F.lit(f"expected {n} fields").alias("reject_reason"))
    wide = valid.select(F.get(F.col("_f"), 0).alias("row_key"),
                        *[F.get(F.col("_f"), i + 1).alias(c) for i, c in enumerate(columns)])
    return C.to_cells(wide, "row_key", family, version, columns), rejected


def bulk_load_cells(lines: DataFrame, out_dir: str, version: int, columns: list[str] | None = None,
                    family: str = "info") -> DataFrame:
    """Replace ``out_dir`` with key-sorted cell files built from CSV lines and return them.

    Rejected lines are written to ``<out_dir>_rejected``.
    """
    cells, rejected = csv_to_cells(lines, columns or BULK_COLUMNS, family, version)
    C.write_sorted_cells(cells, out_dir)
    rejected.write.mode("overwrite").json(f"{out_dir}_rejected")
    return lines.sparkSession.read.parquet(out_dir)
