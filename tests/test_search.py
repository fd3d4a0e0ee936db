import math
from collections import Counter

from pyspark.sql import functions as F

from tidepool.operators import search as S

# Made-up documents for the test.
TEXTS = {1: "Spark streams data, spark SQL", 2: "data lakes and 数据 streams", 3: "SQL data data", 4: "", 5: None}


def corpus(spark):
    return spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")


def test_postings_counts(spark):
    p = {(r.doc_id, r.term): (r.tf, r.doc_length) for r in S.build_postings(corpus(spark)).collect()}
    assert p[(1, "spark")] == (2, 5) and p[(2, "数")] == (1, 6) and p[(3, "data")] == (2, 3)
    assert not any(k[0] in (4, 5) for k in p)


def test_postings_need_no_shuffle(spark):
    plan = S.build_postings(corpus(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_updated_index_equals_rebuild(spark, tmp):
    """Two updates in a row: replaced, new, emptied, deleted and returning documents."""
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    ids = lambda *n: spark.createDataFrame([(i,) for i in n], "doc_id long")
    docs, path = dict(TEXTS), f"{tmp}/index"
    S.write_index(corpus(spark), path)
    for upserts, deletes in [({3: "new data text", 6: "brand new"}, (1, 6, 99)), ({1: "data is back", 2: None, 3: "newer data"}, (4,))]:
        updated = S.update_index(table(list(upserts.items())), ids(*deletes), path)
        docs = {i: text for i, text in (docs | upserts).items() if i not in deletes}
        rebuilt = S.write_index(table(list(docs.items())), f"{tmp}/rebuilt-{len(upserts)}")
        rows = lambda index: sorted(map(tuple, index.collect()), key=str)
        assert rows(updated) == rows(rebuilt)
        assert rows(S.bm25_search(updated, ["data"])) == rows(S.bm25_search(rebuilt, ["data"]))
    last = spark.read.parquet(path).where(F.col("segment") == spark.read.parquet(path).agg(F.max("segment")).scalar())
    assert {r.doc_id for r in last.collect()} == {1, 2, 3, 4}
    assert rows(S.merge_index(spark, path, f"{tmp}/merged")) == rows(rebuilt)


def test_bm25_matches_brute_force(spark, tmp):
    index = S.write_index(corpus(spark), tmp + "/index")
    assert S.common_terms(index, 2) == ["data", "sql"]
    got = [(r.doc_id, round(r.score, 9)) for r in S.bm25_search(index, ["data", "streams"], 0, 10).collect()]
    assert S.bm25_search(index, ["data", "absent"]).count() == 0
    toks = {d: [t.lower() for t in __import__("re").findall(r"[^\W_]+", t or "")] for d, t in TEXTS.items()}
    toks[2] = ["data", "lakes", "and", "数", "据", "streams"]
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    df = {w: sum(1 for t in toks.values() if w in t) for w in ("data", "streams")}
    exp = []
    for d, t in toks.items():
        c = Counter(t)
        if all(c[w] for w in df):
            s = sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
                    for w in df)
            exp.append((d, round(s, 9)))
    assert got == sorted(exp, key=lambda x: (-x[1], x[0]))


def test_highlight_whole_tokens_keep_case(spark):
    df = spark.createDataFrame([("Red rose and redwood GREEN",)], "t string")
    out = df.select(S.highlight_hits("t", ["green", "red"]).alias("h")).first().h
    assert out == '<span style="color:red">Red</span> rose and redwood <span style="color:red">GREEN</span>'


def test_filtered_search_total_and_example(spark):
    pages = spark.createDataFrame([(i, f"http://s{i}.com/x") for i in range(1, 40)], "page_id long, url string")
    out = S.filtered_search(pages, [S.term_filter("url", "com"), S.wildcard_filter("page_id", "*7")], "page_id", 2).collect()
    assert [r.page_id for r in out] == [7, 17] and out[0].total_hits == 4
    assert S.search_by_example(pages, {"page_id": None, "url": None}, "page_id").count() == 0
    assert S.search_by_example(pages, {"page_id": 5, "url": None}, "page_id").first().page_id == 5
