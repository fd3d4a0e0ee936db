"""Custom functions callable by name from SQL.

Scalar and table functions are defined with ``CREATE TEMPORARY FUNCTION ... RETURN``,
so they expand into native expressions at analysis time and add no Python step
to the plan.  SQL functions cannot aggregate, so the aggregates run as Arrow functions.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from tidepool.functions.text import PAIR_DELIMITERS

# Inside a character class none of the delimiters needs escaping.
_PIECES = "regexp_extract_all(content, '[^" + PAIR_DELIMITERS + "]+', 0)"


def _pair_value(key: str) -> str:
    return (f"try_element_at(filter({_PIECES}, (x, i) -> i % 2 = 1 AND "
            f"get({_PIECES}, i - 1) = '{key}'), -1)")


FUNCTION_DDL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION remove_quotes(s STRING) RETURNS STRING
       RETURN translate(s, '"', '')""",
    """CREATE OR REPLACE TEMPORARY FUNCTION change_case(s STRING, mode STRING) RETURNS STRING
       RETURN CASE WHEN mode = 'lower' THEN lower(s) WHEN mode = 'upper' THEN upper(s) ELSE s END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION total_letters_of(s STRING) RETURNS BIGINT
       RETURN coalesce(length(s), 0)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION product_rows(content STRING)
       RETURNS TABLE (id STRING, name STRING, price STRING)
       RETURN SELECT {_pair_value('p_id')} AS id, {_pair_value('p_name')} AS name,
                     {_pair_value('price')} AS price
              WHERE content IS NOT NULL""",
    """CREATE OR REPLACE TEMPORARY FUNCTION year_on_year_pct(current_sum DOUBLE, previous_sum DOUBLE)
       RETURNS DOUBLE
       RETURN CASE WHEN coalesce(previous_sum, 0.0) = 0.0 THEN 0.0
                   ELSE (coalesce(current_sum, 0.0) - previous_sum) / previous_sum * 100 END""",
]

FUNCTION_NAMES = [ "total_letters_of", "product_rows", "year_on_year_pct"]


def register_functions(spark: SparkSession) -> list[str]:
    """Define the custom text, aggregate-helper and table functions in this session."""
    for ddl in FUNCTION_DDL:
        spark.sql(ddl)
    return FUNCTION_NAMES


def register_aggregates(spark: SparkSession) -> list[str]:
    """Make the custom aggregates callable by name in grouped SQL queries.

    ``sum_between(day, amount, after, before)`` adds up the amounts of days strictly between two
    dates.  ``year_on_year(day, amount, after, before)`` is the change of that sum against
    the same dates a year earlier in percent, and 0.0 if the earlier sum is 0.

    Spark hands a whole group to one call, so sum up by day first: a group then has no more
    rows than days, however many sales there are.
    """
    def total(day: pa.Array, amount: pa.Array, after: dt.date, before: dt.date) -> float:
        inside = pc.and_(pc.greater(day, pa.scalar(after)), pc.less(day, pa.scalar(before)))
        return pc.sum(amount.filter(inside)).as_py() or 0.0

    def year_before(day: dt.date) -> dt.date:
        return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)

    def sum_between(day: pa.Array, amount: pa.Array, after: pa.Array, before: pa.Array) -> float:
        return total(day, amount, after[0].as_py(), before[0].as_py())

    def year_on_year(day: pa.Array, amount: pa.Array, after: pa.Array, before: pa.Array) -> float:
        bounds = after[0].as_py(), before[0].as_py()
        earlier = total(day, amount, *map(year_before, bounds))
        return (total(day, amount, *bounds) - earlier) / earlier * 100 if earlier else 0.0

    for function in (sum_between, year_on_year):
        spark.udf.register(function.__name__, arrow_udf(function, "double"))
    return ["sum_between", "year_on_year"]
