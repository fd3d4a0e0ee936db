"""Search jobs: postings over the document corpus, filtered and ranked search, highlights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import field, tokens
from tidepool.operators import search as S
from tidepool.operators.spelling import suggest_terms
from tidepool.session import run_dir
from tidepool.sources.files import read_table


def build_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequencies and document lengths for every document of the corpus."""
    return S.build_postings(read_table(spark, folder, "documents", ["doc_id", "text"]))


def url_search(spark: SparkSession, folder: str, term: str = "com", id_pattern: str = "*7",
               rows: int = 10) -> DataFrame:
    """Pages whose url holds ``term`` as a token and whose id text matches ``id_pattern``.

    Returns the ``rows`` smallest page ids with the total number of hits.
    """
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    return S.filtered_search(pages, [S.term_filter("url", term), S.wildcard_filter("page_id", id_pattern)],
                             "page_id", rows).select("page_id", "url", "total_hits")


def ranked_search(spark: SparkSession, folder: str, start: int = 10, rows: int = 10, n_terms: int = 2,
                  index_dir: str | None = None) -> DataFrame:
    """BM25 page of documents holding the corpus's two most common terms, 0-based offset.

    The corpus is indexed once into ``index_dir``; the search reads the index.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    index = S.write_index(docs, index_dir or run_dir(spark, "search_index"))
    return S.bm25_search(index, S.common_terms(index, n_terms), start, rows).select("position", "doc_id", "score")


def highlight_parts(spark: SparkSession, folder: str, terms: tuple[str, ...] = ("green", "red")) -> DataFrame:
    """Part names with every whole-token hit of ``terms`` wrapped in red span markup."""
    parts = read_table(spark, folder, "part", ["p_partkey", "p_name"])
    return (parts.where(S.has_hit("p_name", terms))
            .select("p_partkey", S.highlight_hits("p_name", terms).alias("highlighted")))


def parts_by_example(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Parts equal to every non-null field of the example (brand 13, size 18)."""
    parts = read_table(spark, folder, "part", ["p_partkey", "p_name", "p_brand", "p_size"])
    example = {"p_partkey": None, "p_name": None, "p_brand": "Brand#13", "p_size": 18}
    return S.search_by_example(parts, example, "p_partkey", rows)


def search_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """A "did you mean" correction for every searched term that occurs in no document."""
    searched = read_table(spark, folder, "search_log", ["line"]).select(F.explode(tokens(field("line", 1))).alias("term"))
    return suggest_terms(searched, build_postings(spark, folder).select("term"))


SEARCH_BY_EXAMPLE_SQL = """
SELECT p_partkey, p_name, p_brand, p_size FROM part WHERE p_brand = 'Brand#13' AND p_size = 18
ORDER BY p_partkey LIMIT 10
"""

_TOKENS_SQL = r"list_transform(regexp_extract_all(coalesce({col}, ''), '\p{{Han}}|(?:[^\P{{L}}\p{{Han}}]|\p{{Nd}})+'), lambda x: lower(x))"

BUILD_POSTINGS_SQL = (
    "WITH t AS (SELECT doc_id, " + _TOKENS_SQL.format(col="text") + " AS toks FROM documents)\n"
    "SELECT doc_id, term, count(*) AS tf, any_value(len(toks))::BIGINT AS doc_length\n"
    "FROM (SELECT doc_id, toks, unnest(toks) AS term FROM t) GROUP BY doc_id, term"
)

URL_SEARCH_SQL = (
    "WITH m AS (SELECT page_id, url FROM pages WHERE list_contains(" + _TOKENS_SQL.format(col="url")
    + ", 'com') AND CAST(page_id AS VARCHAR) LIKE '%7')\n"
    "SELECT page_id, url, (SELECT count(*) FROM m) AS total_hits FROM m ORDER BY page_id LIMIT 10"
)

RANKED_SEARCH_SQL = (
    "WITH t AS (SELECT doc_id, " + _TOKENS_SQL.format(col="text") + " AS toks FROM documents),\n"
    "st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM t),\n"
    "p AS (SELECT doc_id, term, count(*) AS tf, any_value(len(toks)) AS dl\n"
    "      FROM (SELECT doc_id, toks, unnest(toks) AS term FROM t) GROUP BY doc_id, term),\n"
    "q AS (SELECT term, count(*) AS df FROM p GROUP BY term ORDER BY df DESC, term LIMIT 2),\n"
    "s AS (SELECT p.doc_id, sum(ln(1 + (st.n - q.df + 0.5) / (q.df + 0.5)) * p.tf * 2.2\n"
    "        / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avgdl))) AS score, count(*) AS m\n"
    "      FROM p JOIN q USING (term), st GROUP BY p.doc_id)\n"
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY score DESC, doc_id) AS position, doc_id, score\n"
    "  FROM s WHERE m = 2) WHERE position > 10 AND position <= 20"
)
