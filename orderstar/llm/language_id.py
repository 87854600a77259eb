"""Language identification, also within texts that mix languages.

Each word gets a score per language from its letter trigrams. The scripts of
its letters narrow the candidates: languages that hardly use a script in their
training texts cannot claim a word written in it. Viterbi decoding with a
penalty for switching then labels the words, so single odd words do not break
a passage, while longer foreign passages get their own label.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.llm.chains import viterbi
from orderstar.llm.storage import sent
from orderstar.llm.words import Words, column_words

UNKNOWN = "und"
#: Trigrams are counted in this many cells; collisions only blur rare ones.
CELLS = 1 << 16
#: The cost, in log10 units of likelihood, of changing language between two words.
SWITCH_PENALTY = 6.0
#: A language uses a script if at least this share of its training letters is written in it.
SCRIPT_SHARE = 0.01
#: Words decoded together, which bounds a worker's memory.
DECODED_WORDS = 1 << 20

# Scripts by the first UTF-8 byte of a letter: Latin, Greek, Cyrillic, Armenian and Hebrew,
# Arabic and Syriac, Indic and Thai, Georgian to Khmer, kana, Han, Hangul.
SCRIPT_RANGES = [
    (0x61, 0x7A), (0xC3, 0xCA), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF),
    (0xE0, 0xE0), (0xE1, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED),
]
SCRIPT_BITS = np.zeros(256, np.uint16)
for _bit, (_low, _high) in enumerate(SCRIPT_RANGES):
    SCRIPT_BITS[_low : _high + 1] = 1 << max(0, _bit - 1)

#: Letters, in lower case; all other bytes count as blanks.
LETTERS = np.full(256, 32, np.int32)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``scores`` (cells, languages) in log10 units above the mean language; ``scripts`` the script bits of each language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigram cell that ends at each byte, and whether it holds a letter."""
    last = LETTERS[data]
    middle = np.concatenate([[32], last[:-1]]).astype(np.int32)
    first = np.where(middle == 32, 32, np.concatenate([[32], middle[:-1]])).astype(np.int32)
    return (first * 7919 + middle * 263 + last * 31 + (first ^ last) * 4099) % CELLS, (last != 32) | (middle != 32)


def in_training(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document belongs to the training folds, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds != held_out


def learn_languages(labelled: DataFrame, texts_per_language: int = 4000) -> LanguageModel:
    """Trigram statistics of ``labelled`` (doc_id, text, lang).

    About ``texts_per_language`` texts of each language are read, chosen by a
    hash of doc_id; languages with fewer texts are read in full.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((CELLS, 0), np.float32), np.zeros(0, np.uint16))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)
    scripts_at = CELLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                data = np.frombuffer(text.as_py().encode() + b" ", np.uint8)
                cells, lettered = trigrams(data)
                total = totals.setdefault(lang, np.zeros(CELLS + 16, np.int64))
                total[:CELLS] += np.bincount(cells[lettered], minlength=CELLS)
                bits = SCRIPT_BITS[LETTERS[data]]
                total[scripts_at:] += [np.count_nonzero(bits >> k & 1) for k in range(16)]
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells)), pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["lang", "cell", "n"]
            )

    counts = chosen.select("text", "lang").mapInArrow(count, "lang string, cell int, n long")
    rows = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(languages), CELLS + 16))
    places = {lang: k for k, lang in enumerate(languages)}
    table[[places[x] for x in rows.column("lang").to_pylist()], rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    letters, scripts = table[:, :CELLS], table[:, CELLS:]
    likelihood = np.log10((letters + 0.5) / (letters.sum(1, keepdims=True) + 0.5 * CELLS))
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(
        languages, (likelihood - likelihood.mean(0)).T.astype(np.float32), (used @ (1 << np.arange(16))).astype(np.uint16)
    )


def word_scores(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The score of each language for each word, and each word's number of letter bytes."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64)
    data = np.append(words.data, np.uint8(32))
    inner = words.text_offsets[1:-1]
    cells, lettered = trigrams(data)
    rows = model.scores[cells]
    rows[~lettered] = 0
    rows[inner[inner < len(words.data)]] *= 0.5  # this trigram reaches back into the text before
    scores = np.add.reduceat(rows, words.starts, axis=0)
    letters = LETTERS[data]
    scripts = np.bitwise_or.reduceat(SCRIPT_BITS[letters], words.starts)
    barred = (scripts[:, None] & ~model.scripts[None, :]) != 0
    barred &= ~barred.all(1, keepdims=True)
    scores[barred] -= 50
    return scores, np.add.reduceat((letters != 32).astype(np.int64), words.starts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters of the text, ``score`` their
    share (0 to 1), and ``spans`` the passages in word order: language, first
    word (from 0) and number of words. NULL texts and texts without letters
    get ``und``, score 0 and no spans. Existing columns of these names are
    replaced.
    """
    shared = sent(docs, model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "spans")]
    docs = docs.select(*kept)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pickle.loads(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = [row for group in _groups(texts, languages) for row in _labelled(*group, languages)]
            for place, text in enumerate(texts):
                # Signs may have bytes that letters have too, so characters decide.
                if not languages.languages or not any(map(str.isalpha, text.as_py() or "")):
                    found[place] = (UNKNOWN, 0.0, [])
                elif found[place] is None:
                    # Letters that the script table does not know still make it a text in some language.
                    found[place] = (languages.languages[0], 0.0, [])
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.list_(span)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "spans"])

    added = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>")
    return docs.mapInArrow(label, T.StructType(docs.schema.fields + added.fields))


def _groups(texts: pa.Array, model: LanguageModel) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word scores, letters and offsets of consecutive texts, up to about DECODED_WORDS words at a time."""
    parts, size = [], 0
    for words in column_words(texts):
        parts.append((*word_scores(words, model), np.diff(words.offsets)))
        size += len(parts[-1][1])
        if size >= DECODED_WORDS:
            yield _joined(parts)
            parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores, letters, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return scores, letters, np.concatenate([[0], np.cumsum(sizes)])


def _labelled(scores: np.ndarray, letters: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> Iterator[tuple | None]:
    """Prediction, score and spans of each text; None where no letters of a known script were found."""
    k = len(model.languages)
    if not k:
        yield from [None] * (len(offsets) - 1)
        return
    labels = viterbi(scores, offsets, -SWITCH_PENALTY * (1 - np.eye(k)))
    weights = np.bincount(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * k + labels, weights=letters, minlength=(len(offsets) - 1) * k
    ).reshape(-1, k)
    changes = np.flatnonzero(np.diff(labels)) + 1
    for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        total = weights[row].sum()
        if not total:
            yield None
            continue
        best = int(weights[row].argmax())
        inner = changes[np.searchsorted(changes, begin, side="right") : np.searchsorted(changes, end)]
        edges = [begin, *inner, end]
        spans = [(model.languages[labels[a]], int(a - begin), int(b - a)) for a, b in zip(edges, edges[1:], strict=False)]
        yield model.languages[best], float(weights[row][best] / total), spans


def run_identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them; the rest is marked as held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = learn_languages(docs.where(in_training(F.col("doc_id"), 3, 1)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (~in_training(F.col("doc_id"), 3, 1)).alias("held_out"), "lang_pred", "score", "spans")
