"""The stages from documents to training sequences."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from orderstar.llm.language_id import identify_languages, learn_languages
from tests.llm.samples import documents, words


def test_stages_keep_clean_documents(spark, scratch_dir):
    rng = random.Random(9)
    item = words(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = [(k, words(rng, 120), "aa") for k in range(20)]
    passage = " ".join(clean[0][1].split()[:70])
    rows = clean + [
        (20, clean[3][1], None), (21, None, None), (22, "123", None), (23, f"{words(rng, 60)} {item}", None),
        (24, f"{passage} {words(rng, 80)}", "aa"), (None, words(rng, 40), None), (5, clean[5][1], "aa"),
    ]
    docs = documents(spark, rows)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == columns
        left.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    clean_ids = list(range(20))
    assert left[0] == sorted([-1, *clean_ids, 5, 20, 23, 24])
    assert left[1] == left[2] == [-1, *clean_ids, 23, 24]
    assert left[3] == [-1, *clean_ids, 24]
    texts = {r.doc_id: r for r in docs.collect()}
    assert len(texts[24].text.split()) == 80 and texts[24].n_chars == len(texts[24].text)
    assert all(texts[k].text == text for k, text, _ in clean)


def test_texts_in_several_languages_stay(spark, scratch_dir):
    rng = random.Random(10)
    rows = [(k, words(rng, 60, lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 10)]
    mixed = "\n".join([words(rng, 40, "cc"), words(rng, 60, "aa"), words(rng, 45, "bb")])
    docs = documents(spark, [*rows, (30, mixed), (31, "12 !?")])
    score = {r.doc_id: r.score for r in identify_languages(docs, learn_languages(docs)).collect()}[30]
    assert 0 < score < 0.5
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch_dir).collect()) == list(range(31))


def test_run_over_an_odd_table(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_own_columns_and_texts_that_share_an_id_stay(spark, scratch_dir):
    rng = random.Random(15)
    spark.createDataFrame([(1, words(rng, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [(k // 2, words(rng, 80), "aa") for k in range(12)])
    names = ["lang_pred", "score", "spans", "text_key", "n_words", "n_removed", "leaks"]
    docs = docs.select("*", *[F.concat(F.lit(name), F.lit(" of "), F.substring("text", 1, 9)).alias(name) for name in names])
    given = sorted(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns
        assert sorted(map(tuple, found.collect())) == given
