"""Removal of passages that earlier documents already hold, by matching blocks of words.

Every stretch of at least ``window`` words that a document with a smaller
doc_id holds too is removed. Texts are compared in blocks. A block is the
stretch of windows that share the smallest hash among their short word
sequences, so equal passages are cut into equal blocks wherever they stand. A
block that an earlier document holds whole is removed at once. Only at the ends
of repeated stretches, where blocks agree in part, are single windows compared.

All comparisons are joins and grouped minima over hashes. No group is ever
gathered: a passage shared by any number of documents costs one row per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.llm.storage import set_aside, stored
from orderstar.llm.words import BASE, Words, column_words, mix, powers, window_hashes

#: Words of the short sequences whose hashes cut the text into blocks.
SHORT = 10
#: Rows with equal doc_id and text are one document.
IDENTITY = ["doc_id", "text_key"]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def text_blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """The blocks of all texts: text, first word, number of windows, key, and hash of all words covered."""
    hashes = words.hashes()
    short = min(SHORT, window)
    if len(hashes) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    keys = sliding_min(window_hashes(hashes, short), window - short + 1)
    owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    owner, last = owner[: len(keys)], owner[window - 1 :]
    whole = np.flatnonzero(owner == last)
    same = (np.diff(whole) == 1) & (np.diff(keys[whole].view(np.int64)) == 0) & (np.diff(owner[whole]) == 0)
    first = np.flatnonzero(np.concatenate([[len(whole) > 0], ~same])) if len(whole) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(whole)))
    starts = whole[first]
    ends = starts + counts + window - 1
    # A prefix sum of word hashes times powers of BASE gives the hash of any stretch.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes)))])
    covered = mix((sums[ends] - sums[starts]) * powers(inverse, len(hashes))[starts] + counts.astype(np.uint64))
    return owner[starts], starts - words.offsets[owner[starts]], counts, keys[starts], covered


def blocks(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, start, windows, key, content) of every block of ``docs`` (doc_id, text_key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column(2)):
                text, start, counts, keys, content = text_blocks(words, window)
                rows = pa.array(text + words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)),
                     pa.array(counts.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "text_key", "start", "windows", "key", "content"],
                )

    schema = "doc_id long, text_key long, start int, windows int, key long, content long"
    return docs.select(*IDENTITY, "text").mapInArrow(run, schema)


def boundary_windows(docs: DataFrame, partial: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, start, key, content) of the single windows of the blocks in ``partial``."""
    wanted = partial.groupBy(*IDENTITY).agg(F.collect_list(F.struct("start", "windows", "key")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(3)
            for words in column_words(batch.column(2)):
                hashes = window_hashes(words.hashes(), window)
                sizes = parts.slice(words.rows.start, words.rows.stop - words.rows.start).value_lengths().to_numpy()
                flat = parts.slice(words.rows.start, words.rows.stop - words.rows.start).flatten()
                start, counts, keys = (flat.field(k).to_numpy() for k in range(3))
                text = np.repeat(np.repeat(np.arange(len(sizes)), sizes), counts)
                place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(start, counts)
                rows = pa.array(text + words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place.astype(np.int32)),
                     pa.array(np.repeat(keys, counts)), pa.array(hashes[words.offsets[text] + place].view(np.int64))],
                    ["doc_id", "text_key", "start", "key", "content"],
                )

    schema = "doc_id long, text_key long, start int, key long, content long"
    return docs.select(*IDENTITY, "text").join(wanted, IDENTITY).mapInArrow(run, schema)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, start, end) of word spans that documents with a smaller doc_id hold too; spans may overlap."""
    found = stored(blocks(docs, window), "blocks")
    variants = stored(
        found.groupBy("key", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "variants"
    )
    keys = variants.groupBy("key").agg(
        F.count("*").alias("variants"), F.min("first").alias("key_first"), F.max("last").alias("key_last")
    )
    keys = stored(keys.where("key_first < key_last"), "keys")
    known = stored(variants.join(keys.select("key", "variants"), "key").where("first < last or variants > 1"), "known")
    matched = stored(
        found.join(known, ["key", "content"])
        .where("first < doc_id or variants > 1")
        .select(*IDENTITY, "start", "windows", "key", (F.col("first") < F.col("doc_id")).alias("whole")),
        "matched",
    )
    singles = stored(boundary_windows(docs, matched.where("not whole"), window), "windows")
    earliest = singles.groupBy("key", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    earliest = stored(earliest.where("first < last").drop("last"), "earliest")
    at_boundaries = singles.join(earliest, ["key", "content"]).where("first < doc_id")
    start = F.col("start")
    return (
        matched.where("whole")
        .select(*IDENTITY, "start", (start + F.col("windows") + window - 1).alias("end"))
        .union(at_boundaries.select(*IDENTITY, "start", (start + window).alias("end")))
    )


def cut_text(words: Words, row: int, text: str, spans: list[dict]) -> tuple[str, int]:
    """``text`` without the words in ``spans``, and how many those are; kept words keep the blanks before them."""
    begin, end = words.offsets[row], words.offsets[row + 1]
    change = np.zeros(end - begin + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    kept = np.cumsum(change[:-1]) == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    data = text.encode()
    base = words.text_offsets[row]
    starts, ends = words.starts[begin:end] - base, words.ends[begin:end] - base
    pieces = [data[ends[a - 1] if a and k else starts[a] : ends[b - 1]] for k, (a, b) in enumerate(edges.reshape(-1, 2))]
    return b"".join(pieces).decode(), int((~kept).sum())


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words that a document
    with a smaller doc_id holds as well. What counts are the texts as given,
    not what is left of them. Words are compared byte by byte. NULL texts stay
    NULL and have no words. Rows without a doc_id stay whole and serve no
    other row as reference. Rows with the same doc_id never shorten each
    other.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs, given = set_aside(docs.select(*names), ["spans", "text_key"])
    names = docs.columns
    keyed = docs.select("*", F.xxhash64("text").alias("text_key"))
    spans = repeated_spans(keyed.where("doc_id is not null and text is not null"), window)
    spans = spans.groupBy(*IDENTITY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(at), batch.column(len(names))
            kept, counts, removed = [], [], []
            for words in column_words(texts):
                counts.append(np.diff(words.offsets))
                for row in range(words.rows.stop - words.rows.start):
                    text, spans = texts[words.rows.start + row].as_py(), found[words.rows.start + row].as_py()
                    text, n = cut_text(words, row, text, spans) if spans else (text, 0)
                    kept.append(text)
                    removed.append(n)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(kept, pa.string())
            counts = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, counts, pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    fields = T.StructType.fromDDL("n_words long, n_removed long").fields
    joined = keyed.join(stored(spans, "spans"), IDENTITY, "left").select(*[keyed[c] for c in names], "spans")
    return joined.mapInArrow(cut, T.StructType(docs.schema.fields + fields)).select(*given, "n_words", "n_removed")


def run_remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    blanks = "[\\x20\\x09-\\x0D]+"
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), blanks, " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
