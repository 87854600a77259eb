"""Toxicity of texts, by a conditional random field that tags toxic words.

Labels mark whole texts, so words are labelled first: a word counts as toxic
within toxic texts if it is much more frequent there than elsewhere. A
linear-chain conditional random field learns from these labelled words and
gives every word of a text its probability of being toxic, with regard to the
words around it (forward-backward marginals). Their sum and their maximum make
up the score of the text; runs of probable words are the offending passages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.chains import learn_field, marginals
from orderstar.llm.language_id import in_training
from orderstar.llm.storage import sent, stored
from orderstar.llm.words import IS_MARK, Words, column_words, mix

#: Labelled texts of each class that the model learns from.
TEXTS_PER_CLASS = 4000
#: Passages with, and as many without, toxic words that train the random field.
TRAINING_PASSAGES = 3000
#: Words that are tagged together; longer texts are several passages.
PASSAGE = 64
CELLS = 1 << 18
#: A word is toxic if it is this many times as frequent in toxic texts ...
LEAST_RATIO = 8.0
#: ... and the difference is this significant (log-likelihood ratio).
LEAST_EVIDENCE = 25.0


@dataclass
class ToxicityModel:
    """``weights`` of the word features, ``bias`` and ``moves`` (from, to) of the field; ``curve`` turns its output into a score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    curve: np.ndarray


def passage_offsets(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each passage and, last, the end of the final one; and the text of each passage."""
    sizes = np.diff(offsets)
    parts = -(-sizes // PASSAGE)
    text = np.repeat(np.arange(len(sizes)), parts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(offsets[text] + place * PASSAGE, offsets[-1]), text


def features(words: Words) -> np.ndarray:
    """The feature cells of each word: the word, its first letters, and the word with the one before it."""
    whole = words.hashes(lower=True)
    stem = replace(words, ends=np.minimum(words.ends, words.starts + 5)).hashes(lower=True)
    before = np.concatenate([np.zeros(1, np.uint64), whole[:-1]])[: len(whole)]
    first = words.offsets[:-1]
    before[first[first < len(whole)]] = 0
    pair = mix(whole + before * np.uint64(3))
    return (np.stack([whole, mix(stem), pair], axis=1) % np.uint64(CELLS)).astype(np.int32)


def toxic_words(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that mark toxic texts in ``labelled`` (text, toxic).

    A word counts once per pair of neighbours, so copies of a text add nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for words in column_words(batch.column(0), IS_MARK):
                hashes = words.hashes(lower=True)
                around = np.concatenate([np.zeros(1, np.uint64), hashes, np.zeros(1, np.uint64)])
                around = mix(around[:-2] + mix(around[2:] + hashes))
                owner = np.repeat(toxic[words.rows], np.diff(words.offsets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), pa.array(owner)], ["word", "around", "toxic"]
                )

    seen = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "word long, around long, toxic int").distinct()
    bad, good = (F.sum(F.when(F.col("toxic") == k, 1).otherwise(0)) for k in (1, 0))
    counts = stored(seen.groupBy("word").agg(bad.alias("bad"), good.alias("good")), "toxic_counts")
    all_bad, all_good = (float(x or 0) for x in counts.agg(F.sum("bad"), F.sum("good")).first())
    if not all_bad or not all_good:
        return np.empty(0, np.uint64)
    share = all_bad / (all_bad + all_good)
    n = F.col("bad") + F.col("good")
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / (n * share)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - share)))).otherwise(0))
    ratio = (F.col("bad") / all_bad) / ((F.col("good") + 1) / all_good)
    found = counts.where("bad > 0").where((evidence >= LEAST_EVIDENCE) & (ratio >= LEAST_RATIO)).select("word").toArrow()
    return np.sort(found.column("word").to_numpy().view(np.uint64))


def training_passages(labelled: DataFrame, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature cells and labels of the words of up to TRAINING_PASSAGES passages of each kind, and the passages' offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for words in column_words(batch.column(0), IS_MARK):
                edges, text = passage_offsets(words.offsets)
                if not len(text):
                    continue
                cells, hashes = features(words), words.hashes(lower=True)
                marked = np.isin(hashes, known)
                found = np.logical_or.reduceat(marked, edges[:-1])
                labels = marked & np.repeat(toxic[words.rows] == 1, np.diff(words.offsets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.bitwise_xor.reduceat(hashes, edges[:-1]).view(np.int64)),
                     pa.array([cells[a:b].tobytes() for a, b in zip(edges, edges[1:])]),
                     pa.array([labels[a:b].tobytes() for a, b in zip(edges, edges[1:])])],
                    ["found", "order", "cells", "labels"],
                )

    schema = "found boolean, order long, cells binary, labels binary"
    passages = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, schema)
    passages = stored(passages, "passages")
    rows = [r for kind in (True, False) for r in passages.where(F.col("found") == kind).orderBy("order").limit(TRAINING_PASSAGES).collect()]
    cells = np.frombuffer(b"".join(r["cells"] for r in rows), np.int32).reshape(-1, 3)
    labels = np.frombuffer(b"".join(r["labels"] for r in rows), bool)
    return cells, labels, np.concatenate([[0], np.cumsum([len(r["labels"]) for r in rows])]).astype(np.int64)


def word_toxicity(words: Words, model: ToxicityModel) -> np.ndarray:
    """The probability of each word to be toxic."""
    edges, _ = passage_offsets(words.offsets)
    scores = np.zeros((len(words.starts), 2))
    scores[:, 1] = model.weights[features(words)].sum(1) + model.bias
    return marginals(scores, edges, model.moves)[0][:, 1] if len(scores) else np.empty(0)


def text_evidence(words: Words, chances: np.ndarray) -> np.ndarray:
    """Per text: 1, the log of the expected number of toxic words, and the chance of the most toxic one."""
    n = len(words.offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    most = np.zeros(n)
    np.maximum.at(most, owner, chances)
    total = np.bincount(owner, weights=np.where(chances >= 0.05, chances, 0), minlength=n)
    return np.stack([np.ones(n), np.log(total + 0.1), most], axis=1)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the evidence (Newton's method, lightly regularised)."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        slope = evidence.T @ (weights * (toxic - chance)) - 0.5 * curve
        bend = (evidence * (weights * chance * (1 - chance))[:, None]).T @ evidence + 0.5 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """The model of ``docs`` (doc_id, text) as marked by ``labels`` (doc_id, toxic 0 or 1).

    About ``texts_per_class`` texts of each class are read, chosen by a hash
    of doc_id; classes with fewer texts are read in full. None if a class has
    no texts.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    rates = {k: min(1.0, texts_per_class / n) for k, n in sizes.items()}
    rate = F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000)
    # At most about 2 * texts_per_class ids, so the texts need no shuffle.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    cells, marks, offsets = training_passages(sample, toxic_words(sample))
    field = learn_field(cells.ravel(), np.arange(0, cells.size, 3), marks, offsets, CELLS)
    model = ToxicityModel(*field, np.zeros(3))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column(0), IS_MARK):
                evidence = text_evidence(words, word_toxicity(words, model))
                toxic = batch.column(1).slice(words.rows.start, len(evidence))
                yield pa.RecordBatch.from_arrays([toxic, *(pa.array(x) for x in evidence.T)], ["toxic", "one", "total", "most"])

    rows = sample.select("text", "toxic").mapInArrow(weigh, "toxic int, one double, total double, most double").toArrow()
    toxic, evidence = rows.column(0).to_numpy(), np.stack([rows.column(k).to_numpy() for k in (1, 2, 3)], axis=1)
    return replace(model, curve=fit_curve(evidence, toxic, np.where(toxic == 1, 1 / rates[1], 1 / rates[0])))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, spans) of every row of ``docs`` (doc_id, text, ...).

    ``score`` is the probability that the text is toxic. ``spans`` are its
    offending passages, as the first character (from 0) and the one after the
    last. NULL counts as an empty text, which scores low and has no spans.
    Without a model every score is 0.5.
    """
    shared = sent(docs, model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            for words in column_words(batch.column(1), IS_MARK):
                n = len(words.offsets) - 1
                scores, spans = np.full(n, 0.5), [[] for _ in range(n)]
                if model:
                    chances = word_toxicity(words, model)
                    scores = 1 / (1 + np.exp(-np.clip(text_evidence(words, chances) @ model.curve, -30, 30)))
                    for row, start, end in offending(words, chances >= 0.5):
                        spans[row].append((start, end))
                ids = batch.column(0).slice(words.rows.start, n)
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array(spans, pa.list_(span))], ["doc_id", "score", "spans"])

    schema = "doc_id long, score double, spans array<struct<start:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def offending(words: Words, toxic: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first character and end of each run of toxic words."""
    places = np.flatnonzero(toxic)
    if not len(places):
        return
    text = np.searchsorted(words.offsets, places, side="right") - 1
    opens = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(text) > 0)])
    first, last = places[opens], places[np.append(opens[1:], True)]
    # Bytes 0x80 to 0xBF continue a character.
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    base = characters[words.text_offsets[text[opens]]]
    starts, ends = characters[words.starts[first]] - base, characters[words.ends[last]] - base
    yield from zip(text[opens].tolist(), starts.tolist(), ends.tolist(), strict=True)


def run_score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    training = in_training(F.col("doc_id"), 5, 0)
    return score_toxicity(docs, learn_toxicity(docs, labels.where(training))).select(
        "doc_id",
        (~training).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "spans",
    )
