"""Sale-record jobs: typed parsing and year-on-year growth per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.registry import register_aggregates
from tidepool.operators.aggregates import parse_day, year_on_year
from tidepool.sources.files import read_table

SALE_FIELDS = ["id", "name", "sales", "discount", "state", "sale_date"]


def parse_sale_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Split ``id, name, sales, discount, state, saleDate`` lines into typed, trimmed columns.

    A field that does not parse becomes null; a line without exactly six fields
    gives nulls everywhere except ``raw``.
    """
    parts = F.split(F.col(col), ",", -1)
    ok = F.size(parts) == 6

    def part(i):
        return F.when(ok, F.trim(F.get(parts, i)))

    return lines.select(
        F.col(col).alias("raw"),
        part(0).alias("_id"), part(1).alias("name"), part(2).alias("_sales"),
        part(3).alias("_discount"), part(4).alias("state"), part(5).alias("_date"),
    ).select(
        "raw",
        F.col("_id").try_cast("bigint").alias("id"),
        "name",
        F.col("_sales").try_cast("double").alias("sales"),
        F.col("_discount").try_cast("double").alias("discount"),
        "state",
        parse_day(F.col("_date")).alias("sale_date"),
    )


def parse_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale line as typed columns (raw, id, name, sales, discount, state, sale_date)."""
    return parse_sale_lines(read_table(spark, folder, "sale_records", ["line"]))


PARSE_SALE_RECORDS_SQL = """
WITH p AS (SELECT line, string_split(line, ',') AS f FROM sale_records)
SELECT line AS raw,
  CASE WHEN len(f) = 6 THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS id,
  CASE WHEN len(f) = 6 THEN trim(f[2]) END AS name,
  CASE WHEN len(f) = 6 THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS sales,
  CASE WHEN len(f) = 6 THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS discount,
  CASE WHEN len(f) = 6 THEN trim(f[5]) END AS state,
  CASE WHEN len(f) = 6 AND regexp_matches(trim(f[6]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(trim(f[6]) AS DATE) END AS sale_date
FROM p
"""


def year_on_year_sales(spark: SparkSession, folder: str, start: str = "2015-01-01",
                       end: str = "2015-12-31") -> DataFrame:
    """Per state, sales strictly inside ``(start, end)`` against the same range a year earlier."""
    sales = (parse_sale_records(spark, folder)
             .where(F.col("sales").isNotNull() & F.col("sale_date").isNotNull()))
    return year_on_year(sales, ["state"], "sales", "sale_date", start, end) \
        .select("state", "current_sales", "previous_sales", "growth_pct")


YEAR_ON_YEAR_SALES_SQL = """
WITH p AS (SELECT string_split(line, ',') AS f FROM sale_records),
v AS (
  SELECT trim(f[5]) AS state, TRY_CAST(trim(f[3]) AS DOUBLE) AS sales,
         CASE WHEN regexp_matches(trim(f[6]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(f[6]) AS DATE) END AS d
  FROM p WHERE len(f) = 6
), g AS (
  SELECT state,
    coalesce(sum(CASE WHEN d > DATE '2015-01-01' AND d < DATE '2015-12-31' THEN sales END), 0.0) AS current_sales,
    coalesce(sum(CASE WHEN d > DATE '2014-01-01' AND d < DATE '2014-12-31' THEN sales END), 0.0) AS previous_sales
  FROM v WHERE sales IS NOT NULL AND d IS NOT NULL GROUP BY state
)
SELECT state, current_sales, previous_sales,
  CASE WHEN previous_sales = 0 THEN 0.0 ELSE (current_sales - previous_sales) / previous_sales * 100 END AS growth_pct
FROM g
"""


def quarterly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of each quarter per state and in total (state null), with growth against the same quarter a year earlier.

    Every quarter with sales has a row for every state, also for those that sold nothing in it.  The figures
    come from aggregates called by name, over totals per state and day.
    """
    register_aggregates(spark)
    sales = (parse_sale_records(spark, folder)
             .where("state != '' and sale_date is not null and sales is not null and not isnan(sales) and abs(sales) != double('Infinity')"))
    return spark.sql("""
        WITH days AS (
          SELECT state, sale_date, sum(sales) AS sales FROM {sales} GROUP BY GROUPING SETS ((state, sale_date), (sale_date))
        ), quarters AS (
          SELECT state, explode((SELECT collect_set(date(date_trunc('quarter', sale_date))) FROM days)) AS quarter_start
          FROM days GROUP BY state
        ), compared AS (  -- each day counts in its own quarter and in the one a year later
          SELECT state, sale_date, sales, explode(array(date(date_trunc('quarter', sale_date)),
                 add_months(date(date_trunc('quarter', sale_date)), 12))) AS quarter_start FROM days
        ), rows AS (
          SELECT q.state, q.quarter_start, c.sale_date, c.sales, q.quarter_start - 1 AS after, add_months(q.quarter_start, 3) AS before,
                 add_months(q.quarter_start, -12) - 1 AS earlier_after, add_months(q.quarter_start, -9) AS earlier_before
          FROM quarters q LEFT JOIN compared c ON q.state <=> c.state AND q.quarter_start = c.quarter_start
        )
        SELECT state, quarter_start, sum_between(sale_date, sales, after, before) AS sales,
               sum_between(sale_date, sales, earlier_after, earlier_before) AS previous_sales,
               year_on_year(sale_date, sales, after, before) AS growth_pct
        FROM rows GROUP BY state, quarter_start""", sales=sales)


QUARTERLY_SALES_REPORT_SQL = """
WITH p AS (SELECT string_split(line, ',') AS f FROM sale_records),
v AS (
  SELECT trim(f[5]) AS state, TRY_CAST(trim(f[3]) AS DOUBLE) AS sales,
         CASE WHEN regexp_matches(trim(f[6]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(f[6]) AS DATE) END AS d
  FROM p WHERE len(f) = 6
), s AS (SELECT state, sales, date_trunc('quarter', d)::DATE AS q FROM v WHERE state <> '' AND isfinite(sales) AND d IS NOT NULL),
t AS (SELECT state, q, sum(sales) AS sales FROM s GROUP BY GROUPING SETS ((state, q), (q))),
g AS (SELECT * FROM (SELECT DISTINCT state FROM t), (SELECT DISTINCT q FROM t)),
r AS (
  SELECT g.state, g.q AS quarter_start, coalesce(a.sales, 0) AS sales, coalesce(b.sales, 0) AS previous_sales
  FROM g LEFT JOIN t a ON a.state IS NOT DISTINCT FROM g.state AND a.q = g.q
         LEFT JOIN t b ON b.state IS NOT DISTINCT FROM g.state AND b.q = g.q - INTERVAL 1 YEAR
)
SELECT *, CASE WHEN previous_sales = 0 THEN 0.0 ELSE (sales - previous_sales) / previous_sales * 100 END AS growth_pct FROM r
"""
