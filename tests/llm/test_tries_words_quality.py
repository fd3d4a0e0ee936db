"""Conversation tries, spelling variants and the quality classifier, on rows made up here."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import prefix_trie, quality_network, spelling_variants

TURNS = "conv_id long, turn long, role string, text string, range string, n int"


def trie_rows(spark, rows):
    turns = prefix_trie.conversation_turns(spark.createDataFrame([(*r, "extra", 1) for r in rows], TURNS))
    return sorted(map(tuple, prefix_trie.digested_nodes(prefix_trie.prefix_trie(turns)).collect()), key=str)


def brute_force_trie(rows):
    paths = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()
            paths[conv].append((turn is not None, turn or 0, role, digest, text))
    paths = {c: [(t[2], t[4]) for t in sorted(v)] for c, v in paths.items()}
    members = defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].add(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("ranges", [1, 7])
def test_trie_equals_brute_force(spark, ranges):
    """Made-up chats: most open alike, a third are the same, one is long; nulls, repeated rows and repeated turn numbers."""
    rng = random.Random(4)
    rows = [(c, t, "user" if t % 2 == 0 else "bot", rng.choice(["hi", "hé", "bye"]) if t else "hello") for c in range(60) for t in range(rng.randint(1, 4))]
    rows += [(c, t, "user", f"same {t}") for c in range(100, 140) for t in range(3)]
    rows += [(c, t, "user", "on and on") for c in (200, 201) for t in range(50)]
    rows += [(300, None, None, None), (300, 0, "user", ""), (300, 0, "bot", "x"), (301, 1, None, "y"), (301, 1, None, "y"), (None, 0, "user", "lost"), (-7, 5, "user", "hello")]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert trie_rows(spark, rows) == brute_force_trie(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_trie_of_nothing_is_empty(spark):
    assert trie_rows(spark, []) == []


def edits(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


@pytest.mark.parametrize("size", [7, 10_000])
def test_variants_equal_brute_force(spark, monkeypatch, size):
    """Made-up words of few letters, many with a common start or end, in small ranges and in one."""
    monkeypatch.setattr(spelling_variants, "WORDS_PER_RANGE", size)
    rng = random.Random(3)
    words = {a + "".join(rng.choices("abé", k=rng.randint(1, 4))) + z for a, z in [("", ""), ("prefix", ""), ("", "suffix"), ("xxxxxxxxxxxx", "yy")] for _ in range(60)}
    counts = {w: rng.choice([1, 2, 2, 5, 11, 40]) for w in words}
    found = spelling_variants.spelling_variants(spark.createDataFrame([(w, n, "extra") for w, n in counts.items()], "word string, n long, key string"))
    expected = set()
    forms, near = {}, {w: [v for v in words if edits(w, v)] for w in words}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        expected.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    assert {tuple(r) for r in found.collect()} == expected


def test_no_words_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_whole_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "_PIECE", 10)
    monkeypatch.setattr(spelling_variants, "_COUNTED", 3)
    texts = ["The the THÉ Éa é1é", None, "", "12 !?", "word " * 50 + "averylongwordindeed", "日本 x×y"]
    found = spelling_variants.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").coalesce(1))
    assert {r.word: r.n for r in found.collect()} == Counter(
        {"the": 2, "thÉ": 1, "Éa": 1, "é": 2, "word": 50, "averylongwordindeed": 1, "x×y": 1})


def quality_texts(n, seed=5):
    """Made-up prose, and junk of three kinds: symbols after words, one word again and again, lists between bars."""
    rng = random.Random(seed)
    words = "the of and to in that it for was with on are by this river stone house walks slowly under bright morning".split()
    out = []
    for k in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 60))]
        if k % 4 == 0:
            text = ([w + "$$$" for w in text], [text[0]] * len(text), [x for w in text for x in (w, "|")])[k // 4 % 3]
        out.append((k, " ".join(text), int(k % 4 != 0)))
    return out


def test_classifier_tells_junk_it_has_not_seen(spark):
    rows = quality_texts(900)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_network.train(docs, labels, quality_network.word_vectors(docs))
    found = {r.doc_id: r for r in quality_network.scored(docs, model).collect()}
    assert len(found) == 900 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    unseen = [found[i].predicted == q for i, _, q in rows if i % 3 == 0]
    assert np.mean(unseen) > 0.95


def test_classifier_on_odd_rows(spark):
    odd = [(1, None), (1, ""), (None, "some words here"), (2, " \n"), (3, "x" * 3_000_000), (4, "a b " * 700_000), (4, "日本語")]
    docs = spark.createDataFrame([(*r, 0.5) for r in odd], "doc_id long, text string, score double")
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_network.train(docs, nothing, quality_network.word_vectors(docs))
    found = quality_network.scored(docs, model).collect()
    assert sorted((r.doc_id or 0, r.score) for r in found) == [(0, 0.5), (1, 0.0), (1, 0.0), (2, 0.0), (3, 0.5), (4, 0.5), (4, 0.5)]
    empty = docs.where("doc_id > 99")
    assert quality_network.scored(empty, quality_network.train(empty, nothing, quality_network.word_vectors(empty))).collect() == []


def test_pieces_of_a_long_text_add_up():
    text = np.frombuffer(("some words, " * 200_000).encode(), dtype=np.uint8)
    pieces = list(quality_network._pieces(text))
    assert len(pieces) > 1 and np.array_equal(np.concatenate(pieces), text)
