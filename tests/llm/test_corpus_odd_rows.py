"""Odd rows and sizes that single corpus operators and the pipeline's stages have to bear; all texts are made up."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidepool.llm import bottom_k, divergence_rules, language_id, pattern_packing, source_mixing, tables, tokens, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_each_row_is_fingerprinted_once(spark, tmp):
    """Null, repeated and single ids; few shingles, so that the estimates are exact."""
    rows = [(3, "a b c d e f g h"), (3, "a b c d e f g h"), (3, "q r s"), (None, "a b c d e f"), (None, None), (7, ""), (5, "é b c d e f g h")]
    spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA).coalesce(1).write.parquet(f"{tmp}/documents.parquet")
    found = bottom_k.fingerprinted_documents(spark, tmp).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    expected = []
    for k, (i, text) in enumerate(ordered):
        text, after = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + after[:n]
        own, changed, next_ = shingles(text), shingles(edited), shingles(after)
        alike = lambda a, b: round(len(a & b) / len(a | b), 9) if a | b else 1.0
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), alike(own, changed), alike(own, next_)))
    got = [(r.doc_id, r.n_chars, r.edited_sha256, round(r.near_edited, 9), round(r.near_next, 9)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_sample_share_is_never_nothing():
    assert language_id.hash_bound(1000 / 1e11) > -2 ** 63 and language_id.hash_bound(1) == language_id.hash_bound(7.5) == 2 ** 63 - 1


def test_single_words_are_told_apart(spark):
    known = {"xx": ["the", "with", "house"], "yy": ["der", "und", "haus"]}
    docs = [(k, known[lang][k % 3], lang) for k in range(300) for lang in known]
    labelled = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = language_id.predict(spark.createDataFrame([(k, w) for k, w in enumerate(sum(known.values(), []))], "doc_id long, text string").coalesce(1),
                                language_id.train(labelled))
    assert [r.lang_pred for r in sorted(found.collect())] == ["xx"] * 3 + ["yy"] * 3


def test_the_linear_program_plans_small_supplies(monkeypatch):
    histogram = Counter(np.random.default_rng(3).integers(1, 2048, 300).tolist())
    calls, solve = [], pattern_packing._fractional
    monkeypatch.setattr(pattern_packing, "_fractional", lambda *args: calls.append(1) or solve(*args))
    plan = pattern_packing.plan_patterns(histogram)
    held = Counter()
    for pattern, times in plan.items():
        held.update({length: n * times for length, n in pattern})
    assert calls and held == histogram and sum(plan.values()) <= sum(pattern_packing._best_fit(dict(histogram), 2048).values())


def test_a_text_with_more_words_than_the_table(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    texts = pa.array([" ".join(f"w{k}" for k in range(500)), "w1 w2", " ".join(f"v{k}" for k in range(100))])
    source = tokens.read_tokenizer()
    small = [ids.ids.tolist() for ids in tokens.TextEncoder(source).encode(texts, 0)]
    monkeypatch.undo()
    assert small == [ids.ids.tolist() for ids in tokens.TextEncoder(source).encode(texts, 0)]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    texts = pa.array(["a  bc\tdéf " * 40, "x" * 300 + " y " + "z" * 100, " " * 90, "", None, "w " * 31 + "w"])
    whole = [part.hashes.tolist() for part in words.hashed_words(texts)]
    monkeypatch.setattr(words, "SLICE_BYTES", 16)
    parts = list(words.hashed_words(texts))
    assert len(parts) > 1 and sum((p.hashes.tolist() for p in parts), []) == sum(whole, [])
    found = [p.data[a:b].tobytes().decode() for p in parts for a, b in zip(p.starts, p.ends)]
    assert found == " ".join(t or "" for t in texts.to_pylist()).split()


def test_references_do_not_depend_on_partitions(spark):
    common = "the of and to in that it for was with".split()
    docs = [(k, " ".join([*common[k % 7:], f"rare{k}", "###", "junk"]), "xx" if k % 3 else "yy", None, None) for k in range(60)]
    docs += [(k, "$$$ ### " * 50, None, None, None) for k in range(100, 110)]
    one, many = (divergence_rules.language_references(spark.createDataFrame(docs, SCHEMA).repartition(n)) for n in (1, 40))
    assert one.languages == many.languages == ["xx", "yy"]
    assert all(np.array_equal(a, b) for a, b in zip(one[:3], many[:3]))


def test_only_words_that_may_be_common_leave_a_task(spark, monkeypatch):
    docs = spark.createDataFrame([(k, " ".join(["common"] + [f"rare{k}x{i}" for i in range(100)]), "xx", None, None) for k in range(60)], SCHEMA).coalesce(2)
    sent, run = [], divergence_rules.in_batches
    monkeypatch.setattr(divergence_rules, "in_batches", lambda *args: sent.append(run(*args)) or sent[-1])
    references = divergence_rules.language_references(docs)
    assert len(references.vocabulary) == 1 and references.words[0].tolist() == [60 / 6060, 1 - 60 / 6060]
    assert sum(df.count() for df in sent) < 100


def test_a_worker_keeps_values_for_one_job_only():
    made = []
    task = lambda batches: (tables.kept("table", lambda: made.append(1) or len(made)) for _ in batches)
    assert [list(tables.run_task(job, task, iter("ab"))) for job in ("first", "first", "second")] == [[1, 1], [1, 1], [2, 2]]


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1, "c": 1}, {"a": 1000, "b": 1}, {"a": 0.5, "b": 0.3, "c": 0.2}])
def test_mix_follows_given_weights_over_many_periods(weights):
    order, seen, total = source_mixing.period_order(source_mixing.whole_shares(weights)), Counter(), sum(weights.values())
    for slots, (name, _) in enumerate(order * 100, 1):
        seen[name] += 1
        assert all(abs(seen[s] - slots * w / total) < 1 for s, w in weights.items())


def test_near_duplicates_keep_rows_without_id_and_one_of_each_id(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in [(1, text), (1, text), (1, text), (None, text), (2, text), (3, "other words")]], SCHEMA)
    assert sorted((r.doc_id or 0) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1, 3]


def test_stages_bear_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, "").select(docs.columns).collect() == [], name
