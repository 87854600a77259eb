"""Learned scores: accuracy on texts that were held out, and odd input."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderstar.llm import class_lm, language_id, quality, toxicity
from orderstar.llm.words import BASE, BYTE_CODES, column_words, mix
from tests.llm.samples import SYLLABLES, documents, words


def test_word_hashes_equal_plain_sums():
    texts = ["Ab  c", None, "", " é\tAb\n", "zz " * 400_000 + "y" * 1_100_000 + " Ab"]

    def plain(word):
        total, power = len(word), 1
        for letter in word:
            total, power = total + int(BYTE_CODES[letter]) * power, power * int(BASE) % 2**64
        return int(mix(np.array([total % 2**64], np.uint64))[0])

    for lower in (False, True):
        found = np.concatenate([found.hashes(lower) for found in column_words(pa.array(texts))]).tolist()
        parts = [word for text in texts for word in ((text.lower() if lower else text) if text else "").encode().split()]
        known = {word: plain(word) for word in set(parts)}
        assert found == [known[word] for word in parts]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(k, words(rng, 40, lang), lang) for k in range(120) for lang in [rng.choice(list(SYLLABLES))]]
    model = language_id.learn_languages(documents(spark, rows[:80]))
    found = {r.doc_id: r for r in language_id.identify_languages(documents(spark, rows[80:]), model).collect()}
    assert all(found[k].lang_pred == lang and found[k].score > 0.9 for k, _, lang in rows[80:])
    mixed = words(rng, 60, "aa") + " " + words(rng, 30, "cc")
    odd = documents(spark, [(1, mixed), (2, None), (3, ""), (4, "12 !?"), (5, words(rng, 30_000, "bb"))]).withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in language_id.identify_languages(odd, model).collect()}
    assert [(s.lang, s.first_word, s.n_words) for s in found[1].spans] == [("aa", 0, 60), ("cc", 60, 30)]
    assert [found[k].lang_pred for k in (2, 3, 4, 5)] == ["und", "und", "und", "bb"]


def test_texts_of_signs_have_no_language(spark):
    rng = random.Random(3)
    model = language_id.learn_languages(documents(spark, [(k, words(rng, 30, lang), lang) for k in range(20) for lang in ("aa", "bb")]))
    signs = documents(spark, [(1, "—"), (2, "€ 12"), (3, "。、"), (4, "🙂👍"), (5, "— ka"), (6, "東京")])
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(signs, model).collect()}
    assert [found[k] for k in range(1, 5)] == ["und"] * 4 and found[5] == "aa" and found[6] != "und"


def test_languages_without_training_texts(spark):
    model = language_id.learn_languages(documents(spark, [(1, "text", None)]))
    assert [r.lang_pred for r in language_id.identify_languages(documents(spark, [(1, "ab cd")]), model).collect()] == ["und"]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(k, words(rng, 60) if k % 2 else "!! ".join(["BUY NOW"] * rng.randint(5, 40)), None) for k in range(80)]
    statistics = quality.document_statistics(documents(spark, [*rows, (80, None), (81, ""), (82, words(rng, 30_000))]))
    labels = spark.createDataFrame([(k, k % 2) for k in range(50)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(statistics, quality.learn_quality(statistics.join(labels, "doc_id"))).collect()}
    assert len(scores) == 83 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == (k % 2 == 1) for k in range(50, 80))
    assert quality.learn_quality(statistics.join(labels.where("quality = 1"), "doc_id")) is None


def test_toxicity_of_held_out_texts(spark):
    # "grobian" and "lout" are the insults of this made-up language.
    rng = random.Random(5)
    rows, toxic = [], {}
    for k in range(400):
        tokens = words(rng, 50).split()
        toxic[k] = int(k % 4 == 0)
        if toxic[k]:
            for _ in range(2):
                tokens[rng.randrange(50)] = rng.choice(["grobian", "Lout!"])
        rows.append((k, " ".join(tokens)))
    labels = spark.createDataFrame([(k, toxic[k]) for k in range(300)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents(spark, rows), labels)
    odd = [(1000, None), (1001, ""), (1002, words(rng, 30_000)), (1003, "ü é lout, GROBIAN ka")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, rows[300:] + odd), model).collect()}
    assert all((found[k].score >= 0.5) == bool(toxic[k]) for k in range(300, 400))
    assert [found[k].score < 0.5 for k in (1000, 1001, 1002, 1003)] == [True, True, True, False]
    assert [tuple(s) for s in found[1003].spans] == [(4, 17)]
    assert toxicity.learn_toxicity(documents(spark, rows), labels.where("toxic = 0")) is None


@pytest.mark.parametrize("shared_counts", [1 << 19, 50])
def test_language_model_counts_and_gain(spark, monkeypatch, shared_counts):
    monkeypatch.setattr(class_lm, "SHARED_COUNTS", shared_counts)
    rng = random.Random(6)
    # Two alternating kinds of words: what follows what can be learned.
    pairs = [[f"n{k}" for k in range(30)], [f"v{k}" for k in range(30)]]
    rows = [(k, " ".join(rng.choice(pairs[i % 2]) for i in range(rng.randint(2, 80)))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, "Unseen n1 unseen"), (203, "a " * 30_000)]
    model, rare = class_lm.learn_classes(documents(spark, rows[:150]))
    counts = Counter(token for _, text in rows[:150] for token in [*text.lower().split(), ""])
    total = sum(counts.values()) + len(counts) + 1
    found = {r.doc_id: r for r in class_lm.score_documents(documents(spark, rows), model, rare).collect()}
    for k, text in rows:
        tokens = [*(text or "").lower().split(), ""]
        assert found[k].n_tokens == len(tokens) and found[k].n_known == sum(counts[t] > 0 for t in tokens)
        assert found[k].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in tokens))
    held_out = [found[k] for k in range(150, 200)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.2 * sum(r.n_tokens for r in held_out)


@pytest.mark.parametrize("shared_counts", [1 << 19, 40])
def test_language_model_scores_equal_brute_force(spark, monkeypatch, shared_counts):
    monkeypatch.setattr(class_lm, "SHARED_COUNTS", shared_counts)
    monkeypatch.setattr(class_lm, "SINGLE_WORDS", 20)
    monkeypatch.setattr(class_lm, "ITEMS", 20 + class_lm.ENDINGS + 1)
    monkeypatch.setattr(class_lm, "END", 20 + class_lm.ENDINGS)
    rng = random.Random(13)
    kinds = [[f"{kind}{k}" for k in range(60)] for kind in "nva"]
    texts = [" ".join(kinds[i % 3][min(int(rng.expovariate(0.08)), 59)] for i in range(rng.randint(0, 60))) for _ in range(160)]
    rows = list(enumerate(texts))
    model, rare = class_lm.learn_classes(documents(spark, rows[:120]))
    assert rare.isEmpty() == (shared_counts > 40)

    hashes = {}
    for token in {token for text in texts for token in text.split()}:
        (found,) = column_words(pa.array([token]))
        ending = int(class_lm.word_items(found, found.hashes(), np.empty(0, np.uint64), np.empty(0, np.int64))[0]) - 20
        hashes[token] = (int(found.hashes(lower=True)[0]), ending)
    hashes[""] = (int(class_lm.END_HASH), class_lm.ENDINGS)
    carried = {int(w): (int(c), int(s)) for w, c, s in zip(model.words, model.classes, model.contexts, strict=True)}
    joined = {r["word"] % 2**64: (r["class"], r["context"]) for r in rare.collect()}

    def classes(token):
        word, ending = hashes[token]
        return joined.get(word) or carried.get(word, (int(model.ending_classes[ending]), int(model.ending_contexts[ending])))

    def moves(text):
        tokens = [*text.split(), ""]
        return [(classes(a)[1], classes(b)[0], b) for a, b in zip(["", *tokens], tokens, strict=False)]

    pairs, before, members, counts = Counter(), Counter(), Counter(), Counter()
    for text in texts[:120]:
        for a, b, token in moves(text):
            pairs[a, b] += 1
            before[a] += 1
            members[b] += 1 + (not counts[token])
            counts[token] += 1
    scores = {r.doc_id: r.score for r in class_lm.score_documents(documents(spark, rows), model, rare).collect()}
    for k, text in rows:
        expected = sum(
            math.log10((pairs[a, b] + 0.1) / (before[a] + 0.1 * class_lm.CLASSES) * (counts[token] + 1) / (members[b] + 1))
            for a, b, token in moves(text)
        )
        assert scores[k] == pytest.approx(expected)


def test_scores_do_not_depend_on_how_many_words_travel(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "SINGLE_WORDS", 20)
    monkeypatch.setattr(class_lm, "ITEMS", 20 + class_lm.ENDINGS + 1)
    monkeypatch.setattr(class_lm, "END", 20 + class_lm.ENDINGS)
    rng = random.Random(17)
    kinds = [[f"{kind}{k}" for k in range(90)] for kind in "nva"]
    rows = [(k, " ".join(kinds[i % 3][min(int(rng.expovariate(0.05)), 89)] for i in range(rng.randint(0, 60)))) for k in range(200)]
    found = []
    for shared_counts in (1 << 19, 100, 30):
        monkeypatch.setattr(class_lm, "SHARED_COUNTS", shared_counts)
        model, rare = class_lm.learn_classes(documents(spark, rows[:150]))
        scores = class_lm.score_documents(documents(spark, rows), model, rare).orderBy("doc_id").collect()
        found.append((rare.count(), [r.score for r in scores]))
    assert found[0][0] == 0 < found[1][0] < found[2][0]
    assert found[1][1] == pytest.approx(found[0][1]) and found[2][1] == pytest.approx(found[0][1])


def test_words_of_one_kind_share_classes(spark):
    # Endings tell nothing here: what a word is follows only from the words around it.
    rng = random.Random(14)
    kinds = [[f"w{k}x{k % 7}" for k in range(start, 1500, 3)] for start in range(3)]
    rows = [(k, " ".join(rng.choice(kinds[i % 3]) for i in range(60))) for k in range(900)]
    model, _ = class_lm.learn_classes(documents(spark, rows))
    assert len(model.words) == 1501
    (found,) = column_words(pa.array([" ".join(word for kind in kinds for word in kind)]))
    own = model.classes[np.searchsorted(model.words, found.hashes())].reshape(3, 500)
    shares = np.array([np.bincount(kind, minlength=class_lm.CLASSES) for kind in own])
    assert shares.max(0).sum() > 0.95 * 1500


def test_language_model_without_texts(spark):
    model, rare = class_lm.learn_classes(documents(spark, []))
    found = class_lm.score_documents(documents(spark, [(1, "a b"), (2, None)]), model, rare).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in found) and len(found) == 2
