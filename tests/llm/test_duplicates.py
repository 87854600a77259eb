"""Near-copies and repeated passages against brute force."""

import random
from itertools import combinations

from orderstar.llm.simhash import fingerprint, near_duplicates
from orderstar.llm.substring_dedup import remove_repeats
from tests.llm.samples import documents, words


def odd_rows(rng):
    base = words(rng, 80)
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, base), (7, base), (8, base + " end"), (9, words(rng, 30_000))]


def test_components_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = odd_rows(rng)
    for k in range(10, 60):
        source = rng.choice(rows)[1] or words(rng, 60)
        changed = source.split(" ")
        changed[rng.randrange(len(changed))] = "new"
        rows.append((k, " ".join(changed)))
    prints = {i: fingerprint(text, 3) for i, text in rows}
    smallest = {i: i for i in prints}
    for _ in rows:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates(documents(spark, rows).repartition(5), 3, 2).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", smallest[i]) for i in prints}
    assert smallest[7] == 6 and prints[1] == prints[2] == 0


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    repeated = documents(spark, [(1, "a b c"), (1, "a b c"), (None, "a b c")])
    assert [r.component_id for r in near_duplicates(repeated).collect()] == [1, 1]


def brute_force(rows, window):
    """Kept words per doc_id: a word goes if a window around it starts in an earlier document too."""
    texts = {i: (text or "").split() for i, text in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k : k + window]), i)
    result = {}
    for i, tokens in texts.items():
        gone = set()
        for k in range(len(tokens) - window + 1):
            if first[tuple(tokens[k : k + window])] < i:
                gone.update(range(k, k + window))
        result[i] = [w for k, w in enumerate(tokens) if k not in gone]
    return result


def test_removed_passages_equal_brute_force(spark):
    rng = random.Random(2)
    shared = [words(rng, n) for n in (11, 12, 13, 40, 300)] + ["same " * 30]
    rows = odd_rows(rng)
    for k in range(10, 50):
        parts = [rng.choice(shared) if rng.random() < 0.5 else words(rng, rng.randint(1, 30)) for _ in range(5)]
        rows.append((k, "\n".join(parts)))
    for window in (12, 50):
        found = remove_repeats(documents(spark, rows).repartition(4), window).collect()
        expected = brute_force(rows, window)
        assert {r.doc_id: (r.text or "").split() for r in found} == expected
        assert all(r.n_removed == r.n_words - len(expected[r.doc_id]) for r in found)


def test_removed_passages_of_odd_tables(spark):
    passage = " ".join(map(str, range(60)))
    docs = documents(spark, [(1, passage), (1, passage), (None, passage), (2, passage), (3, None)]).selectExpr("*", "7 as n_words")
    found = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found if r.doc_id != 3) == [
        (0, 0, passage), (1, 0, passage), (1, 0, passage), (2, 60, ""),
    ]
    assert [r.text for r in found if r.doc_id == 3] == [None]
    assert remove_repeats(documents(spark, [])).count() == 0
