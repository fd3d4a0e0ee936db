"""Jobs over the click, search and ad-click logs.

Log lines are split on single spaces with :func:`tidepool.functions.field`;
positions are 0-based.  The parsers here are shared with the streaming jobs, so
a stream and its batch form read lines the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import field
from tidepool.operators.aggregates import word_count
from tidepool.operators.relational import attach_flag, top_k, top_n_per_group
from tidepool.sources.catalog import load_table, save_table
from tidepool.sources.files import read_table


def parse_clicks(lines: DataFrame, keep: tuple[str, ...] = ("arrival_ts",)) -> DataFrame:
    """``user product category`` lines to (product, category) plus ``keep``; bad lines skipped."""
    return (lines.select(*keep, field("line", 1).alias("product"), field("line", 2).alias("category"))
            .where((F.col("product") != "") & (F.col("category") != "")))


def parse_searches(lines: DataFrame, keep: tuple[str, ...] = ("arrival_ts",)) -> DataFrame:
    """``user word n`` lines to (word) plus ``keep``; lines without a word are skipped."""
    return (lines.select(*keep, field("line", 1).alias("word"))
            .where(F.col("word") != ""))


def product_click_counts(clicks: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return clicks.groupBy(*keys, "category", "product").agg(F.count(F.lit(1)).alias("click_count"))


def rank_products(counts: DataFrame, keys: tuple[str, ...] = (), n: int = 3) -> DataFrame:
    """Top ``n`` products per category (and extra keys) by clicks, ties by product."""
    return top_n_per_group(counts, [*keys, "category"],
                           [F.col("click_count").desc(), F.col("product").asc()], n)


def top_products_by_category(spark: SparkSession, folder: str, n: int = 3,
                             lines_table: str = "click_lines",
                             result_table: str = "top_products_by_category") -> DataFrame:
    """Load click lines into a catalog table, rank products per category, save the top ``n``.

    The raw lines are loaded into ``lines_table``; the result replaces
    ``result_table`` and is returned as scanned back by name.
    """
    raw = load_table(read_table(spark, folder, "click_log", ["line"]), lines_table)
    ranked = rank_products(product_click_counts(parse_clicks(raw, keep=())), n=n)
    saved = save_table(ranked.select("category", "product", "click_count"), result_table)
    return saved


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH f AS (
  SELECT string_split(line, ' ') AS p FROM click_log
), c AS (
  SELECT p[3] AS category, p[2] AS product, count(*) AS click_count
  FROM f WHERE coalesce(p[2], '') <> '' AND coalesce(p[3], '') <> ''
  GROUP BY 1, 2
)
SELECT category, product, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY click_count DESC, product) AS rn FROM c
) WHERE rn <= 3
"""


def top_search_words(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most searched words over the whole log with their rank."""
    counts = (parse_searches(read_table(spark, folder, "search_log", ["arrival_ts", "line"]))
              .groupBy("word").agg(F.count(F.lit(1)).alias("search_count")))
    top = top_k(counts, [F.col("search_count").desc(), F.col("word").asc()], k, rank_col="rank")
    return top.select(F.col("rank").cast("int"), "word", "search_count")


TOP_SEARCH_WORDS_SQL = """
WITH c AS (
  SELECT string_split(line, ' ')[2] AS word, count(*) AS search_count
  FROM search_log WHERE coalesce(string_split(line, ' ')[2], '') <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY search_count DESC, word) AS INTEGER) AS rank, word, search_count
FROM c ORDER BY search_count DESC, word LIMIT 3
"""


def document_lines(docs: DataFrame, col: str = "text") -> DataFrame:
    """One row per line of a text column, cut at newline characters."""
    return docs.select(F.explode(F.split(F.col(col), "\n", -1)).alias("line"))


def word_count_file(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document line split on single spaces, counted case-sensitively."""
    lines = document_lines(read_table(spark, folder, "documents", ["text"]))
    return word_count(lines, "line")


def ad_clicks_with_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad click with the blacklist flag of its user (field 1), without multiplying clicks."""
    clicks = read_table(spark, folder, "ad_click_log", ["arrival_ts", "line"])
    listing = read_table(spark, folder, "ad_blacklist", ["user_name", "flag"])
    return (attach_flag(clicks.withColumn("user", field("line", 1)), F.col("user"), listing, "user_name", "flag")
            .select("arrival_ts", "line", "user", "flag"))


AD_CLICKS_WITH_FLAG_SQL = """
WITH f AS (SELECT user_name, bool_or(flag) AS flag FROM ad_blacklist GROUP BY user_name)
SELECT c.arrival_ts, c.line, string_split(c.line, ' ')[2] AS "user", f.flag
FROM ad_click_log c LEFT JOIN f ON string_split(c.line, ' ')[2] = f.user_name
"""


def also_clicked(lines: DataFrame, n: int = 10, min_shared: int = 2) -> DataFrame:
    """For each product the ``n`` products whose users are most alike, by users of both over users of either.

    Pairs of products come from users who clicked both, so products without common users
    never meet; they are counted where they arise, before anything is shuffled.  Products and
    users that cannot reach ``min_shared`` are left out first.
    """
    clicks = (lines.select(field("line", 0).alias("user"), field("line", 1).alias("product"))
              .where("user != '' and product != ''").distinct())
    users = clicks.groupBy("product").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_shared)
    known = clicks.join(users, "product")
    pairs = (known.join(known.toDF("other_product", "user", "other_users"), "user").where("product < other_product")
             .groupBy("product", "other_product", "users", "other_users").agg(F.count(F.lit(1)).alias("shared_users"))
             .where(F.col("shared_users") >= min_shared)
             .withColumn("similarity", F.col("shared_users") / (F.col("users") + F.col("other_users") - F.col("shared_users"))))
    sides = F.inline(F.array(F.struct("product", "other_product"), F.struct(F.col("other_product").alias("product"), F.col("product").alias("other_product"))))
    both = pairs.select(sides, "shared_users", "similarity")
    return (top_n_per_group(both, ["product"], [F.col("similarity").desc(), F.col("other_product").asc()], n, "rank")
            .select("product", "rank", "other_product", "shared_users", "similarity"))


def also_clicked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten recommendations for every product of the shop."""
    return also_clicked(read_table(spark, folder, "click_log", ["line"]))


ALSO_CLICKED_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT string_split(line, ' ')[1] AS u, string_split(line, ' ')[2] AS p FROM click_log
           WHERE coalesce(string_split(line, ' ')[1], '') <> '' AND coalesce(string_split(line, ' ')[2], '') <> ''),
n AS (SELECT p, count(*) AS n FROM c GROUP BY p),
s AS (SELECT a.p, b.p AS q, count(*) AS shared FROM c a JOIN c b ON a.u = b.u AND a.p <> b.p GROUP BY ALL HAVING count(*) >= 2),
j AS (SELECT s.p, q, shared, shared / (x.n + y.n - shared) AS similarity FROM s JOIN n x ON x.p = s.p JOIN n y ON y.p = q)
SELECT * FROM (SELECT p AS product, CAST(row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) AS INTEGER) AS rank,
                      q AS other_product, shared AS shared_users, similarity FROM j) WHERE rank <= 10
"""
