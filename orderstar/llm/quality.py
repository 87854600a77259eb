"""Quality classification by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics. The two classes are
normal distributions over them, with covariances drawn towards their common
covariance; the score compares the densities of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.language_id import in_training
from orderstar.llm.storage import stored
from orderstar.llm.words import Words, column_words, mix

STATISTICS = [
    "log_words", "word_bytes", "capitals", "digits", "stops", "symbols", "lines", "repeated_words", "top_word", "stutters",
]
#: Short texts say little about rates, so each starts from this many letters or words at a usual rate.
PRIOR_SIZE = 20
#: Share of the common covariance in each class's own.
SHRINKAGE = 0.2

KINDS = np.full(256, 4)  # symbols
KINDS[[*range(97, 123), *range(128, 256)]] = 0
KINDS[65:91] = 1
KINDS[48:58] = 2
KINDS[list(b".,;:'\"-()?")] = 3
KINDS[[9, 11, 12, 13, 32]] = 5
KINDS[10] = 6


def text_statistics(words: Words) -> np.ndarray:
    """One row of STATISTICS per text, as logarithms of smoothed rates."""
    n = len(words.offsets) - 1
    text = np.repeat(np.arange(n), np.diff(words.text_offsets))
    kinds = np.bincount(text * 7 + KINDS[words.data], minlength=7 * n).reshape(n, 7)
    count = np.diff(words.offsets)
    owner = np.repeat(np.arange(n), count)
    hashes = words.hashes(lower=True)
    keys, times = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_counts=True)
    # Every distinct word of a text again, with how often it occurs there.
    places = np.searchsorted(keys, hashes ^ mix(owner.astype(np.uint64)))
    distinct = np.bincount(owner, weights=1 / times[places] if len(places) else None, minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, owner, times[places] if len(places) else 0)
    same = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    size = kinds[:, :5].sum(1)


    def rate(part: np.ndarray, whole: np.ndarray, usual: float) -> np.ndarray:
        return np.log((part + usual * PRIOR_SIZE) / (whole + PRIOR_SIZE))

    return np.stack(
        [
            np.log(count + PRIOR_SIZE),
            np.log((size + 5 * PRIOR_SIZE) / (count + PRIOR_SIZE)),
            rate(kinds[:, 1], size, 0.03),
            rate(kinds[:, 2], size, 0.01),
            rate(kinds[:, 3], count, 0.15),
            rate(kinds[:, 4], size, 0.01),
            rate(kinds[:, 6], count, 0.03),
            rate(count - distinct, count, 0.3),
            rate(np.maximum(top - 1, 0), count, 0.05),
            rate(same, count, 0.01),
        ],
        axis=1,
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, the STATISTICS) of every document; NULL texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column(1)):
                values = text_statistics(words)
                ids = batch.column(0).slice(words.rows.start, len(values))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in values.T)], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


@dataclass
class QualityModel:
    """Per class (0, 1): the log prior, the mean, and the inverse Cholesky factor of the covariance."""

    priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        logs = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors, strict=True):
            distance = ((values - mean) @ factor.T) ** 2
            logs.append(prior + np.log(np.diag(factor)).sum() - distance.sum(1) / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def learn_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel | None:
    """The model of ``labelled`` (quality 0 or 1, the STATISTICS), from sums over all its rows.

    None if a class has no rows.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(F.col(x)).alias(f"s{i}") for i, x in enumerate(STATISTICS)]
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs]
    rows = labelled.where("quality in (0, 1)").groupBy("quality").agg(F.count("*").alias("n"), *sums, *products).collect()
    by_class = {row["quality"]: row for row in rows}
    if len(by_class) < 2:
        return None
    total = sum(row["n"] for row in rows)
    means, spreads = [], []
    for k in (0, 1):
        row = by_class[k]
        mean = np.array([row[f"s{i}"] for i in range(d)]) / row["n"]
        spread = np.zeros((d, d))
        for i, j in pairs:
            spread[i, j] = spread[j, i] = row[f"p{i}_{j}"] / row["n"] - mean[i] * mean[j]
        means.append(mean)
        spreads.append(spread)
    common = sum(by_class[k]["n"] / total * spreads[k] for k in (0, 1)) + 1e-3 * np.eye(d)
    factors = [np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * s + shrinkage * common)) for s in spreads]
    return QualityModel([float(np.log(by_class[k]["n"] / total)) for k in (0, 1)], means, factors)


def score_quality(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) for each row of ``document_statistics``; 0.5 throughout without a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(name).to_numpy() for name in STATISTICS], axis=1)
            scores = model.scores(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of two thirds of them."""
    statistics = stored(document_statistics(spark.read.parquet(f"{source_dir}/documents.parquet")), "statistics")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(statistics.join(labels.where(in_training(F.col("doc_id"), 3, 1)), "doc_id"))
    return score_quality(statistics, model).select(
        "doc_id",
        (~in_training(F.col("doc_id"), 3, 1)).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
