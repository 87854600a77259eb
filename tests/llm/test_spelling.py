"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from orderstar.llm.spelling import spelling_variants
from tests.llm.samples import documents


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(counts: dict[str, int], dominance: int) -> dict[str, tuple]:
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if is_near(word, other))
        form = near[0][1] if near and -near[0][0] >= dominance * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = Counter()
    # Few letters, so that words repeat letters and have many neighbours of each kind.
    for _ in range(250):
        counts["".join(rng.choices("aabé", k=rng.randint(3, 6)))] += rng.choice([1, 2, 2, 3, 40, 500])
    rows = [(k, " ".join([word.upper() if k % 2 and "é" not in word else word] * n)) for k, (word, n) in enumerate(counts.items())]
    found = spelling_variants(documents(spark, rows).repartition(5), min_length=4, min_count=2, dominance=5).collect()
    expected = brute_force({w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}, 5)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected
    assert len(found) == len(expected)

    def root(word):
        return root(expected[word][0]) if expected[word][0] else word

    assert {r.word: r.root for r in found} == {w: root(w) for w in expected}
    assert any(expected[f][0] for f, *_ in expected.values() if f), "no chain of forms to follow"


def test_forms_are_followed_to_the_last(spark):
    # Each made-up word is one letter from the next, which occurs five times as often.
    chain = ["aaaaaa", "baaaaa", "bbaaaa", "bbbaaa", "bbbbaa"]
    docs = documents(spark, [(k, f"{word} " * 5**k) for k, word in enumerate(chain)])
    found = {r.word: (r.form, r.root) for r in spelling_variants(docs, 6, 1).collect()}
    assert found == {word: (following, chain[-1]) for word, following in zip(chain, [*chain[1:], None], strict=True)}


def test_odd_tables(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, None), (2, ""), (3, "12 € 。"), (4, "colour " * 5), (4, "colour " * 5), (None, "color " * 50_000)])
    clashing = docs.selectExpr("*", "'x' AS word", "1 AS n", "'y' AS prefix")
    found = spelling_variants(clashing, min_length=5).collect()
    assert sorted(map(tuple, found)) == [("color", None, "color", 50_000, 1, None), ("colour", "color", "color", 10, 1, 50_000)]
