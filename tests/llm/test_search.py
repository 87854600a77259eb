"""Vector search and benchmark leaks against brute force."""

import random

import numpy as np

from orderstar.llm import vector_search
from orderstar.llm.decontamination import find_leaks
from tests.llm.samples import documents, words


def best(vectors, query, k):
    scores = [(-sum(a * b for a, b in zip(vectors[query], v, strict=True)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_matches_equal_brute_force_with_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 32)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 5])).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    bad = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (None, rows[0][1])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 1024).astype(int).tolist() for i, v in rows}
    vectors = vector_search.whole_vectors(table)
    found = {}
    for r in vector_search.top_matches(vectors.where("vec_id % 10 = 0"), vectors, 7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: best(whole, q, 7) for q in whole if q % 10 == 0}


def test_matches_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    vectors = vector_search.whole_vectors(table)
    assert sorted(map(tuple, vector_search.top_matches(vectors, vectors).collect())) == [(1, 1, 2, 2 << 20), (2, 1, 1, 2 << 20)]
    nothing = vectors.where("false")
    assert vector_search.top_matches(nothing, nothing).count() == 0


def test_queries_are_not_copied_for_every_partition(spark):
    rng = np.random.default_rng(2)
    table = spark.createDataFrame([(i, rng.normal(size=16).tolist()) for i in range(600)], "vec_id long, embedding array<double>")
    changed = {"spark.sql.shuffle.partitions": "300", "spark.sql.maxBroadcastTableSize": "8m"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        vectors = vector_search.whole_vectors(table)
        assert vector_search.top_matches(vectors, vectors, 3).count() == 1800
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(7)
    items = [(k, words(rng, rng.randint(12, 150))) for k in range(40)] + [(40, None), (41, ""), (42, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, words(rng, rng.randint(0, 300))) for k in range(100)] + [(100, None), (101, "")]
    leaked = {}
    for k in range(200, 280):
        item, text = items[k % 40]
        tokens = text.upper().split() if k % 3 == 0 else text.split()
        if k % 2:
            tokens[rng.randrange(len(tokens) - 3)] = "changed"
        rows.append((k, " ".join([words(rng, rng.randint(0, 100)), *tokens, words(rng, rng.randint(0, 100))])))
        leaked[k] = item
    found = {r.doc_id: {x.item_id for x in r.leaks} for r in find_leaks(documents(spark, rows), benchmark).collect()}
    assert len(found) == len(rows)
    assert {k: v for k, v in found.items() if v} == {k: {v} for k, v in leaked.items()}
    assert find_leaks(documents(spark, rows), benchmark.where("false")).where("size(leaks) > 0").count() == 0
    assert find_leaks(documents(spark, []), benchmark).count() == 0


def test_paraphrases_of_one_sentence_are_found(spark):
    rng = random.Random(11)
    items = [words(rng, 24).split() for _ in range(8)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    rows = [(100 + k, words(rng, 200)) for k in range(20)]
    for k, item in enumerate(items):
        # Every third word but the closing ones is another: three quarters stay.
        changed = ["other" if i % 3 == 0 and i < 18 else word for i, word in enumerate(item)]
        rows.append((k, " ".join([words(rng, 50), *changed, words(rng, 50)])))
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {k: [k] if k < 100 else [] for k, _ in rows}


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions.
    items = [
        (1, "Who built the moon gate?", "Old Arno"), (2, "Name the seventh river.", None), (3, "月の門を作ったのは誰ですか。", None),
        (4, "第七条河流从北方的雪山出发，穿过三座古老的城市，最后流进南边的大海。", None), (5, "แม่น้ำสายที่เจ็ด", None), (6, "?!", None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    rng = random.Random(12)
    around = words(rng, 60)
    rows = [
        (1, f"{around} who built the moon gate? It was old Arno. {around}"), (2, f"{around} Name the seventh river {around}"),
        (3, f"昔の話です。月の門を作ったのは誰ですか。{around}"), (4, f"他说{items[3][1].replace('古老', '美丽')}我们都知道。"),
        (5, f"ชื่อของ{items[4][1]}คือ {around}"), (11, f"{around} who built the moon gate? {around} Old Arno"), (12, "Name the river, the seventh."),
        (13, "月の光は誰のものですか。"), (14, "城市的大海很美丽，北方的河流很古老。"), (15, "?!"),
    ]
    for chosen in (benchmark, benchmark.where("item_id <> 4")):
        found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(documents(spark, rows), chosen).collect()}
        ids = {r.item_id for r in chosen.collect()}
        assert found == {k: [k] if k in ids and k < 6 else [] for k, _ in rows}
