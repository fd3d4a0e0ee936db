import random

from tidepool.operators.spelling import suggest_terms


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    # Made-up terms over a few letters, so that many are near each other.
    pick = random.Random(5)
    word = lambda longest: "".join(pick.choice("abé語") for _ in range(pick.randint(1, longest)))
    documents = [word(7) for _ in range(150)] + ["commonbeginning" + word(6) for _ in range(60)]
    searches = [word(8) for _ in range(150)] + ["commonbeginning" + word(7) for _ in range(60)] + ["zzzzzz", "zzzzzz"]
    counts = {t: documents.count(t) for t in documents}
    expected = set()
    for term in set(searches) - set(documents):
        near = [(edits(term, t), -n, t.encode(), t) for t, n in counts.items() if edits(term, t) <= 2 and 2 * edits(term, t) < len(term)]
        d, n, _, best = min(near, default=(None, None, None, None))
        expected.add((term, searches.count(term), best, d, None if n is None else -n))
    table = lambda terms: spark.createDataFrame([(t,) for t in terms], "term string")
    got = suggest_terms(table(searches), table(documents)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert suggest_terms(table([]), table([])).count() == 0
