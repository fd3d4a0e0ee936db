"""Shard files that filters can skip, and pseudonyms under the session's key."""

import zlib

import pytest
from pyspark.sql import functions as F

from tidepool.llm import hilbert_shards, pseudonyms

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_cuts_have_equal_shares_and_nulls_lowest(spark):
    values = spark.createDataFrame([(v,) for v in [None] * 30 + ["a"] * 10 + ["common_crawl_2019"] * 20 + ["common_crawl_2020"] * 20], "v string")
    assert hilbert_shards.range_cuts(values.repartition(5), F.col("v"), 8) == [None] * 3 + ["a"] + ["common_crawl_2019"] * 2 + ["common_crawl_2020"]


def test_filters_skip_shard_files(spark, tmp):
    rows = [(i, f"text {i % 50} " * (i % 40), ("de", "en", "es", "fr")[i * 7 % 4], f"crawl_{i * 11 % 9}", None) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    shards = hilbert_shards.write_shards(docs, f"{tmp}/shards", [F.col("source"), F.col("lang"), F.length("text")], ["doc_id"])
    files = shards.groupBy(F.input_file_name()).agg(*(f(c).alias(f"{c}_{n}") for c in ("source", "lang") for n, f in (("lo", F.min), ("hi", F.max)))).collect()
    for column, values in (("lang", ("de", "en", "es", "fr")), ("source", [f"crawl_{k}" for k in range(9)])):
        read = [sum(f[f"{column}_lo"] <= v <= f[f"{column}_hi"] for f in files) for v in values]
        assert sum(read) / len(read) < 0.65 * len(files), (column, read, len(files))
    assert sorted(map(tuple, shards.select(docs.columns).collect()), key=str) == sorted(rows, key=str)


def test_every_document_lies_in_one_slot(spark, tmp):
    rows = [(i, f"a{i % 5} é", "en" if i % 3 else None, "s", None) for i in range(100)] + [(None, None, None, None, None)] * 2 + [(7, "", "en", "s", 0)] * 3
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp}/documents.parquet")
    found = hilbert_shards.sharded_documents(spark, tmp).collect()
    data = lambda text: (text or "").encode()
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str) == sorted(((r[0], len(data(r[1])) + 1, zlib.crc32(data(r[1]))) for r in rows), key=str)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {6, 7}


def test_no_documents_give_no_shards(spark, tmp):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp}/documents.parquet")
    assert hilbert_shards.sharded_documents(spark, tmp).count() == 0


@pytest.mark.parametrize("forms", [("+49 30 1234567", "+49301234567", "0049 30 1234567", "030 1234567", "+49 (0)30 1234567"),
                                   ("+1 212 555 0143", "+12125550143")])
def test_one_pseudonym_for_a_number_in_all_forms(forms):
    # Made-up phone numbers.
    new = [pseudonyms.replace_personal(f, "k") for f in forms]
    digits = {"".join(c for c in text if c.isdigit())[-9:] for text, _ in new}
    assert len(digits) == 1 and all(n == 1 for _, n in new) and new[0][0].split(" ")[0] == forms[0].split(" ")[0]


@pytest.mark.parametrize("name", ["иван", "Ὀδυσσεύς", "渡辺", "josé"])
def test_names_of_other_scripts_are_replaced(name):
    # Made-up addresses.
    new, n = pseudonyms.replace_personal(f"{name}@mail.example", "k")
    new = new.split("@")[0]
    assert n == 1 and len(new) == len(name) and new != name and [c.isupper() for c in new] == [c.isupper() for c in name]


def test_the_session_has_one_secret_key(spark):
    docs = spark.createDataFrame([(1, "a@b.example"), (2, "a@b.example")], "doc_id long, text string")
    first, second = (r.text for r in pseudonyms.pseudonymised(docs).collect())
    key = spark.conf.get(pseudonyms.KEY_SETTING)
    assert first == second == pseudonyms.replace_personal("a@b.example", key)[0] and len(key) == 64


# Made up for the test; two have digits of another script.
PERSONAL = {"email": ["a.b@mail.example"], "key": ["deadbeef" * 4, "0A" * 20], "iban": ["DE89 3704 0044 0532 0130 00"], "ip": ["1.1.1.1"],
            "date": ["1.2.2024", "2024-02-29", "٢٠٢٤-٠٣-٠٤"], "ssn": ["123-45-6789", "٣٤٥-١٢-٣٤٥٦"], "account": ["4111 1111 1111 1111", "4" * 13],
            "phone": ["+11 1234", "(030) 123 4567", "030 1234567", "91 123 45 67", "+4930123456", "0301234567"]}


def test_values_are_looked_for_only_where_one_can_begin():
    for kind, values in PERSONAL.items():
        for value in values:
            for text in (value, f"é {value}", f"x{value} ({value}"):
                plain = [m.start() for m in pseudonyms._PATTERNS[kind].finditer(text)]
                assert plain and {*plain} <= {k for k in range(len(text)) if (m := pseudonyms._BEGINNINGS[kind].search(text, k)) and m.start() == k}
    for text in ("", "In 2024, 3.5 % of 1200 people (or 42) had +7 points; see ABC12.", "x4111111111111111 _1.1.1.1"):
        assert not any(beginning.search(text) for beginning in pseudonyms._BEGINNINGS.values())
        assert pseudonyms.replace_personal(text, "k") == (text, 0)
