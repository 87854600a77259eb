"""Packing of documents into training sequences of several permitted lengths.

Pieces go, longest first, into the open bin that they fill best. A piece that
fits nowhere opens a new bin of the length that promises the least cost per
token. In the end each bin shrinks to the smallest permitted length that holds
its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.words import column_words

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
#: At this length attention costs as much as everything else, so a token costs twice as much.
BALANCED_LENGTH = 32768
#: Pieces packed together, which bounds a worker's memory.
PACKED_PIECES = 1 << 19


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, list[int]]:
    """The bin of each piece, and each bin's final length. No piece may exceed the greatest length."""
    lengths = sorted(lengths)
    bins = np.empty(len(sizes), np.int64)
    filled: list[int] = []
    # Open bins by the space they have left; bit s of `spaces` tells whether there is one with s left.
    open_bins: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    spaces = 0
    order = np.argsort(-sizes, kind="stable")
    # Tokens of the pieces from each place in the order on, and the first place whose piece fits into each space.
    tokens = np.append(np.cumsum(sizes[order][::-1])[::-1], 0).tolist()
    fits = np.searchsorted(-sizes[order], -np.arange(lengths[-1] + 1)).tolist()
    free = np.zeros(lengths[-1] + 1, np.int64)  # tokens that the open bins have left, by the space of each
    for done, (piece, size) in enumerate(zip(order.tolist(), sizes[order].tolist(), strict=True), 1):
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            place = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
            free[space] -= space
        else:
            costs = {}
            for length in (n for n in lengths if n >= size):
                coming = tokens[max(done, fits[length - size])]
                # Larger pieces fill greater spaces first; only what they leave there takes its share.
                narrow, wide = int(free[: length - size + 1].sum()), int(free[length - size + 1 :].sum())
                costs[length] = _cost_per_token(length, size, coming, narrow + max(0, wide - (tokens[done] - coming)))
            space = min(costs, key=costs.get)
            place = len(filled)
            filled.append(0)
        bins[piece] = place
        filled[place] += size
        left = space - size
        free[left] += left
        if left:
            open_bins[left].append(place)
            spaces |= 1 << left
    return bins, [next(n for n in lengths if n >= size) for size in filled]


def _cost_per_token(length: int, size: int, coming: int, free: int) -> float:
    """The cost of a new bin per token that it will hold.

    ``coming`` tokens are in pieces that fit beside the first one of ``size``.
    The bin shares them with the ``free`` space of other open bins.
    """
    left = length - size
    later = left * min(1.0, coming / max(1, free + left))
    return length * (1 + length / BALANCED_LENGTH) / (size + later)


def pack(lengths: DataFrame, sequence_lengths: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """Bins for all tokens of ``lengths`` (doc_id, n_tokens).

    Returns one row per piece of a document: ``bin_id``, ``sequence_length``
    and ``filled`` (tokens) of the bin, and the piece's ``doc_id``,
    ``first_token`` and ``n_tokens``. Documents longer than the greatest
    permitted length are split; no token is dropped. Each partition packs its
    own rows, so nothing is shuffled. Rows with the same doc_id, or none, are
    packed like any others; NULL or zero lengths have nothing to pack.
    """
    greatest = max(sequence_lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_bin = TaskContext.get().partitionId() << 36
        waiting, count = [], 0
        for batch in [*batches, None]:
            if batch is not None and batch.num_rows:
                total = batch.column(1).to_numpy()
                pieces = -(-total // greatest)
                row = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * greatest
                waiting.append((batch.column(0).take(pa.array(row)), start, np.minimum(total[row] - start, greatest)))
                count += len(row)
            if count and (batch is None or count >= PACKED_PIECES):
                ids = pa.concat_arrays([w[0] for w in waiting])
                start, size = (np.concatenate([w[k] for w in waiting]) for k in (1, 2))
                bins, final = best_fit(size, sequence_lengths)
                filled = np.bincount(bins, weights=size).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first_bin + bins), pa.array(np.array(final, np.int32)[bins]), pa.array(filled[bins].astype(np.int32)),
                     ids, pa.array(start), pa.array(size.astype(np.int32))],
                    ["bin_id", "sequence_length", "filled", "doc_id", "first_token", "n_tokens"],
                )
                first_bin += len(final)
                waiting, count = [], 0

    schema = "bin_id long, sequence_length int, filled int, doc_id long, first_token long, n_tokens int"
    rows = lengths.where("n_tokens > 0").select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"))
    return rows.mapInArrow(run, schema)


def word_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens) of ``docs``, with a token for each word and one for the end of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column(1)):
                counts = pa.array(np.diff(words.offsets) + 1)
                ids = batch.column(0).slice(words.rows.start, len(counts))
                yield pa.RecordBatch.from_arrays([ids, counts], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def run_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack(word_lengths(spark.read.parquet(f"{source_dir}/documents.parquet")))
