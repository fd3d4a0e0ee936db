"""Each corpus operator against a brute-force version, a round trip or held-out accuracy, on rows made up here."""

import datetime
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidepool.llm import (bottom_k, credential_links, divergence_rules, hilbert_shards, language_id, ngram_join,
                          pattern_packing, pseudonyms, source_mixing, wavelet_shards)
from tidepool.llm.tables import in_order, total_before
from tidepool.llm.tokens import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up words of two languages.
WORDS = {"xx": "the of and to in that it for was with on are by this".split(), "yy": "der die und von mit den im für ist auf".split()}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) if rng.random() < 0.6 else "".join(rng.choices("aeinrst" if lang == "xx" else "ghkuüzö", k=6))
                    for _ in range(n))


def rows(n=60, seed=1):
    rng = random.Random(seed)
    return [(i, prose(rng, ("xx", "yy")[i % 2], rng.randint(30, 90)), ("xx", "yy")[i % 2], f"s{i % 3}", None) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, and odd rows: nulls, empty, blank, wordless, one word, a long text, non-ASCII text."""
    rng = random.Random(2)
    base = rows()
    near = [(100 + i, " ".join(w if k != 7 * i else "changed" for k, w in enumerate(base[0][1].split() * 4)), "xx", "s0", 1) for i in range(8)]
    odd = [(200, None, None, None, None), (201, "", "xx", "s1", 0), (202, " \t\n", None, "s1", 3), (203, "12 !?", "yy", None, 5),
           (204, "word", "xx", "s0", 4), (205, prose(rng, "xx", 20_000), "xx", "s0", None), (206, "日本語 текст é\n\né\né", "xx", "s2", None),
           (207, base[3][1].upper(), "yy", "s1", None), (208, base[3][1], "yy", "s2", None), (-5, base[3][1], "yy", "s0", None)]
    return spark.createDataFrame(base + near + odd, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


OPERATORS = {
    "language": lambda d: language_id.predict(d, language_id.train(d)),
    "join": ngram_join.near_duplicates,
    "pseudonyms": pseudonyms.pseudonymised,
    "mix": source_mixing.mix_places,
    "mixed": source_mixing.mixed,
    "quality": divergence_rules.keep_good,
    "secrets": credential_links.find_secrets,
    "shards": lambda d: hilbert_shards.shard_rows(hilbert_shards.curve_positions(d, [F.col("n_chars"), F.col("lang")]), ["curve", "doc_id"]),
    "sketch": lambda d: d.select(bottom_k.sketch("text")),
    "packing": lambda d: pattern_packing.pack(pattern_packing.token_pieces(d, read_tokenizer())),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    """Empty tables, all-null rows, repeated rows and extra columns with names the operators use."""
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(1, "a b c", "xx", "s", 5)] * 3 + [(None, None, None, None, None)] * 2, SCHEMA)
    odd = odd.withColumns({c: F.lit("mine") for c in ("shingles", "component_id", "size", "block", "kept", "score", "spans")})
    assert OPERATORS[name](odd).count() == {"quality": 0, "mix": 2}.get(name, 5)


def test_running_totals(spark, docs):
    placed = in_order(docs.select("doc_id", "source"), "doc_id")
    total = total_before(placed, [], ["doc_id"], F.lit(1), "rank").orderBy("doc_id").collect()
    assert [r["rank"] for r in total] == list(range(docs.count()))


def test_language_of_held_out_texts(spark):
    sample = spark.createDataFrame(rows(400), SCHEMA)
    found = language_id.predict(sample.filter(language_id.held_out()), language_id.train(sample.filter(~language_id.held_out())))
    right = found.join(sample, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_are_undetermined(docs):
    found = {r.doc_id: r for r in OPERATORS["language"](docs).collect()}
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {200, 201, 202, 203}
    assert all((r.score == 0) == (r.lang_pred == "und") and r.score <= 1 for r in found.values())


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 3])
def test_join_against_all_pairs(docs, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in texts}


def test_pseudonyms_keep_format_and_links():
    # Made-up personal data.
    text = "a.b@mail.example.com 4111 1111 1111 1111 1.2.3.4 2024-02-29 +1 (017) 555-7713 GB82WEST12345698765432"
    new, n = pseudonyms.replace_personal(text, "k")
    assert n == 6 and (new, n) == pseudonyms.replace_personal(text, "k") and new != pseudonyms.replace_personal(text, "other")[0]
    mail, *card, ip, day, _, area, phone, _ = new.split(" ")
    assert mail.endswith(".com") and phone != "555-7713"
    digits = "".join(card)
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1] and len(digits) == 16
    assert max(map(int, ip.split("."))) < 256 and datetime.date.fromisoformat(day)
    assert pseudonyms.replace_personal("version 3.1 of 2024, 99.999 and 2024-02-30", "k")[1] == 0


@pytest.mark.parametrize("number", ["+49 30 1234567", "030 1234567", "+33 1 23 45 67 89", "01 23 45 67 89", "91 123 45 67", "+34 91 123 45 67",
                                    "+45 12 34 56 78", "+49 (0)30 1234567", "0170/1234567", "044 123 45 67", "(030) 1234567", "0123456789"])
def test_european_phone_numbers(number):
    """Made-up numbers, replaced as a whole, with their country code and format."""
    new, n = pseudonyms.replace_personal(f"Call {number}, or on 2024-02-29.", "k")
    new = new[5:5 + len(number)]
    assert n == 2 and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number) and new != number
    assert number[0] != "+" or new.split(" ")[0] == number.split(" ")[0]
    assert pseudonyms.replace_personal(f"{number} 29.02.2024", "k")[0].startswith(new)


def test_bank_accounts_in_groups_stay_linked():
    # Made-up texts around sample account numbers.
    for number in ("DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"):
        bare = pseudonyms.replace_personal(number.replace(" ", ""), "k")[0]
        new, n = pseudonyms.replace_personal(f"{number} EUR and {number} DE89 3704 0044 0532 0130 00", "k")
        assert n == 3 and new[:len(number)].replace(" ", "") == bare and new[len(number):].startswith(" EUR and ")


def test_other_numbers_stay():
    text = "from 1999-2000, 10 20 30, 3.14159265, 0.12345678, 1 000 and 12:30 to 14:45 on page 12-15"
    assert pseudonyms.replace_personal(text, "k") == (text, 0)


@pytest.mark.parametrize("size", [2, 10, 97, 1000])
def test_permutation_moves_every_value(size):
    changed = list(map(pseudonyms.Permutation("k", size), range(size)))
    assert sorted(changed) == list(range(size)) and all(a != b for a, b in enumerate(changed))


def test_mix_stays_within_a_block_of_its_weights():
    shares = source_mixing.whole_shares({"a": 5, "b": 2, "c": 0.01, "d": 3.3})
    order, seen = source_mixing.period_order(shares), Counter()
    for slots, (name, _) in enumerate(order, 1):
        seen[name] += 1
        assert all(abs(seen[s] - n * slots / len(order)) < 1 for s, n in shares.items())
    assert seen == shares


def test_mix_keeps_all_documents(docs):
    key = lambda r: (r.doc_id, str(r.text))
    assert sorted(source_mixing.mixed(docs).collect(), key=key) == sorted(docs.collect(), key=key)


def test_quality_measures_against_plain_counts(docs, texts):
    repeated = "one two three four five six seven eight nine\n" * 3 + "a | b"
    cases = {**texts, 900: repeated}
    languages = divergence_rules.pa.array(["xx"] * len(cases))
    found = divergence_rules.measures(divergence_rules.pa.array(list(cases.values())), divergence_rules.language_references(docs), languages)
    for k, text in enumerate(cases.values()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert [found[c][k] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == \
            [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_quality_keeps_prose_and_drops_junk(spark):
    good = rows(80)
    junk = [(1000 + i, " ".join(w.upper() + "!!" if i % 2 else w + " ###$$$" for w in good[i][1].split()), "xx", "s", None) for i in range(4)]
    kept = {r.doc_id for r in divergence_rules.keep_good(spark.createDataFrame(good + junk, SCHEMA)).collect()}
    assert kept == {r[0] for r in good}


def test_quality_drops_texts_without_common_words(spark):
    """Made-up texts: prose with a quarter of common words, words at random, and a language of words that never recur."""
    rng = random.Random(5)

    def text(share, letters="abcdefghiklmnoprstu"):
        return " ".join(rng.choice(WORDS["xx"]) if rng.random() < share else "".join(rng.choices(letters, k=7)) for _ in range(200))

    prose_, salad = [(i, text(0.27), "xx", "s", 1) for i in range(200)], [(1000 + i, text(0), "xx", "s", 1) for i in range(5)]
    other = [(2000 + i, text(0, "абвгдежзиклмн"), "zz", "s", 1) for i in range(20)]
    kept = {r.doc_id for r in divergence_rules.keep_good(spark.createDataFrame(prose_ + salad + other, SCHEMA)).collect()}
    assert kept == {r[0] for r in prose_ + other}


def test_weak_parts_count_only_together():
    # Made-up credentials.
    def kinds(text):
        plain = credential_links.plain_secrets(text)
        return [credential_links.KINDS[s.kind] for s in sorted([*plain, *credential_links.linked_parts(text, plain)])]

    word = "aB3dE5gH7jK9mN1pQ3"
    assert kinds(f"see {word} there") == [] and kinds("user = alice") == []
    assert kinds(f"user = alice\nkey is {word}") == ["identifier", "word"]
    assert kinds(f"user = alice{' ' * 500}{word}") == []
    assert kinds("host: db.example.com password: hunter2hunter2") == ["endpoint", "assign"]
    assert kinds("token=abc AKIA" + "A" * 12 + " " + "0f" * 16) == ["access", "hex"]
    secret = "aB3dE5gH7jK9/mN1pQ3rS5tU7vW9xY1zA3bC5dE7f"
    assert kinds(f"aws_access_key_id = AKIA{'B2' * 8}\naws_secret_access_key = {secret}") == ["identifier", "access", "word"]
    assert kinds(f"AKIA{'B2' * 8} {secret}") == ["access", "word"]
    assert kinds(f"DB_USER=alice\nDB_HOST=db.example.com\nkey is {word}") == ["identifier", "endpoint", "word"]


def test_hilbert_neighbours_touch():
    path = sorted(((hilbert_shards.hilbert_index((a, b, c), 3), (a, b, c)) for a in range(8) for b in range(8) for c in range(8)))
    assert [i for i, _ in path] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(path, path[1:]))


def test_shards_differ_by_one_row_and_have_no_gaps(docs):
    placed = hilbert_shards.shard_rows(docs.select("doc_id"), ["doc_id"], 7).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_sketches_estimate_likeness(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    pair = spark.createDataFrame([(a, b)], "a string, b string").select(bottom_k.sketch("a", 256).alias("a"), bottom_k.sketch("b", 256).alias("b"))
    alike, inside, many = pair.select(bottom_k.resemblance("a", "b", 256), bottom_k.containment("a", "b", 256), bottom_k.distinct_shingles("a", 256)).first()
    assert abs(alike - 1 / 3) < 0.12 and abs(inside - 0.5) < 0.2 and abs(many / 1996 - 1) < 0.25


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 300, 9000).astype(np.uint16)
    matrix = wavelet_shards.WaveletMatrix(wavelet_shards.WaveletMatrix.build(ids))
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in range(0, 9000, 997)] == ids[::997].tolist()
    assert matrix.occurrences(7) == np.flatnonzero(ids == 7).tolist() and matrix.count(301) == 0
    assert matrix.rank(9, 4321) == (ids[:4321] == 9).sum()


def test_token_shards_read_back(spark, docs, texts, tmp):
    wavelet_shards.write_shards(docs, f"{tmp}/shards", read_tokenizer(), shard_tokens=1000)
    plain = Tokenizer.from_str(read_tokenizer())
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    shards = wavelet_shards.read_shards(spark, f"{tmp}/shards")
    found = wavelet_shards.document_ids(shards, with_ids=True).orderBy("part", "shard", "before").collect()
    assert [r.doc_id for r in found] == sorted(texts)
    assert {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in found} == want
    assert all(r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id], "<u4").tobytes()) for r in found)


@pytest.mark.parametrize("copies", [1, 5000])
def test_patterns_hold_every_piece(copies):
    rng = random.Random(3)
    histogram = {n: copies for n in rng.sample(range(1, 2049), 700)}
    plan, held = pattern_packing.plan_patterns(histogram), Counter()
    for pattern, times in plan.items():
        assert sum(n * k for n, k in pattern) <= 2048
        held.update({n: k * times for n, k in pattern})
    assert held == histogram
    # No packing has fewer sequences than pieces of over half a sequence, or than the tokens fill.
    least = max(sum(n * k for n, k in histogram.items()) / 2048, sum(k for n, k in histogram.items() if n > 1024))
    assert sum(plan.values()) <= 1.01 * least + 1


def test_packed_sequences_hold_the_texts(docs, texts):
    pieces = pattern_packing.token_pieces(docs, read_tokenizer(), size=256, with_ids=True)
    packed = pattern_packing.pack(pieces, 256).cache()
    plain = Tokenizer.from_str(read_tokenizer())
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u2").tolist() for r in pattern_packing.fill_sequences(packed).collect()}
    found = {i: [] for i in texts}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == 256 * r.piece == len(found[r.doc_id])
        found[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length]
    assert found == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    assert max(map(len, sequences.values())) <= 256


def test_pipeline_sequences_hold_the_texts(spark, docs, texts, tmp):
    mixed = corpus_pipeline.mix_sources(spark, docs, tmp)
    packed = corpus_pipeline.pack_sequences(spark, mixed, tmp).cache()
    plain, found = Tokenizer.from_str(read_tokenizer()), {i: [] for i in texts}
    for r in packed.orderBy("doc_id", "piece").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u2").tolist()
    assert found == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    places = packed.orderBy("sequence_id", "offset").collect()
    assert all(b.offset == (a.offset + a.length if a.sequence_id == b.sequence_id else 0) and b.sequence_id - a.sequence_id in (0, 1)
               for a, b in zip(places, places[1:])) and max(r.offset + r.length for r in places) <= 2048


def test_sequences_follow_the_mix(spark):
    """One source of long documents goes on when the short ones have ended."""
    rng = random.Random(4)
    sources = ["long" if i % 2 or i >= 4000 else "short" for i in range(8000)]
    pieces = [(i, 0, rng.randint(900, 1100) if s == "long" else rng.randint(90, 110), 1000 * i) for i, s in enumerate(sources)]
    df = spark.createDataFrame(pieces, "doc_id long, piece int, length long, place long").repartition(3)
    packed = pattern_packing.pack_in_order(df, "place", stretch=1_000_000).orderBy("sequence_id").collect()
    assert len(packed) == 8000 and [r.doc_id // 1000 for r in packed] == sorted(r.doc_id // 1000 for r in packed)
    for at in range(0, 4000, 500):
        assert 0.4 < np.mean([sources[r.doc_id] == "short" for r in packed[at:at + 500]]) < 0.6
