"""Exact search for the vectors with the greatest inner products.

Candidates are sorted by length and cut into blocks, longest first. The first
block gives every query a score that its results must reach. Of the others,
whole blocks drop out where even the longest vector is too short. Within a
block, vectors are turned so that their first components hold most of the
inner product; what the remaining ones can add is bounded by the lengths of
the remainders (Cauchy-Schwarz). Only pairs that can still reach the required
score are computed in full, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.storage import stored

#: Vectors per block of candidates and of queries.
BLOCK = 2048
QUERY_BLOCK = 256
#: Vectors from which the rotation is fitted; it affects speed only.
ROTATION_SAMPLE = 5000
#: Share of the components that the first, cheap comparison uses.
HEAD = 0.25


def whole_vectors(table: DataFrame, vector: str = "embedding", scale: float = 1024.0) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x), without unusable rows.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    Of several rows with the same vec_id, that with the smallest vector counts.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = table.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite)
    return usable.select("vec_id", scaled.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def packed(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Blocks of up to ``size`` vectors in the order of their partition: (part, place, longest, ids, data)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                rows = batch.slice(begin, size)
                data = np.zeros((rows.num_rows, width), np.int64)
                sizes = rows.column(1).value_lengths().to_numpy()
                data[np.arange(width) < sizes[:, None]] = rows.column(1).flatten().to_numpy()
                longest = float(np.linalg.norm(data.astype(float), axis=1).max())
                columns = [[part], [place], [longest], [rows.column(0).to_numpy().tobytes()], [data.tobytes()]]
                kinds = (pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["part", "place", "longest", "ids", "data"]
                )
                place += 1

    return vectors.select("vec_id", "vector").mapInArrow(run, "part int, place int, longest double, ids binary, data binary")


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, required: np.ndarray, ids: np.ndarray, block: np.ndarray, turn: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to k best (query place, vec_id, score) of a block for each query, among scores that reach ``required``."""
    lengths, query_lengths = np.linalg.norm(block.astype(float), axis=1), np.linalg.norm(queries.astype(float), axis=1)
    live = np.flatnonzero(query_lengths * lengths.max(initial=0) * (1 + 1e-9) + 1 >= required)
    head = max(1, int(turn.shape[1] * HEAD))
    turned, turned_queries = block @ turn, queries[live] @ turn
    rest = np.linalg.norm(turned[:, head:], axis=1)
    query_rest = np.linalg.norm(turned_queries[:, head:], axis=1)
    most = turned_queries[:, :head] @ turned[:, :head].T + np.outer(query_rest, rest)
    slack = 1 + 1e-9 * np.outer(query_lengths[live], lengths)
    near = (most + slack >= required[live, None]) & (query_ids[live, None] != ids)
    row, other = np.nonzero(near)
    place = live[row]
    scores = np.empty(len(place), np.int64)
    if len(place) * 16 > near.size and (query_lengths.max() + 1) * (lengths.max() + 1) < 2**52:
        # Most pairs are left: one product of matrices is cheaper. Whole numbers below 2**53 are exact in doubles.
        scores = (queries[live].astype(float) @ block.T.astype(float))[row, other].astype(np.int64)
    else:
        for begin in range(0, len(place), 1 << 16):
            part = slice(begin, begin + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", queries[place[part]], block[other[part]])
    reached = scores >= required[place]
    place, other, scores = place[reached], other[reached], scores[reached]
    order = np.lexsort((ids[other], -scores, place))
    place, other, scores = place[order], other[order], scores[order]
    rank = np.arange(len(place)) - np.searchsorted(place, place)
    kept = rank < k
    return place[kept], ids[other[kept]], scores[kept]


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the greatest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables have (vec_id, vector of whole numbers); ``whole_vectors``
    makes them. A candidate with the query's own vec_id does not count. Ties go
    to the smaller vec_id. Shorter vectors are filled up with zeros. Products
    must fit 64-bit integers.
    """
    candidates = stored(candidates, "vectors")
    width = candidates.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    sample = [row["vector"] + [0] * (width - len(row["vector"])) for row in candidates.select("vector").limit(ROTATION_SAMPLE).collect()]
    turn = np.linalg.svd(np.array(sample or [[0] * width], float), full_matrices=False)[2].T
    turn = turn if turn.shape[1] == width else np.linalg.qr(np.hstack([turn, np.eye(width)]))[0]

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = candidates.withColumn("length", length)
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Many equal vectors have equal lengths; the id spreads them over several partitions.
    by_length = by_length.repartitionByRange(parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    blocks = stored(packed(by_length, BLOCK, width), "blocks")
    asked = stored(packed(queries, QUERY_BLOCK, width), "queries").select(F.col("ids").alias("query_ids"), F.col("data").alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query_data, required, ids, data = (batch.column(c)[row].as_py() for c in range(5))
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                limits = np.full(len(query_ids), -np.inf) if required is None else np.frombuffer(required)
                query_data, data = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (query_data, data))
                place, found, scores = best_in_block(query_ids, query_data, limits, ids, data, turn, k)
                if required is None:
                    # The score that the k-th result so far has; with fewer results, anything may follow.
                    full = np.bincount(place, minlength=len(query_ids)) >= k
                    worst = np.full(len(query_ids), np.inf)
                    np.minimum.at(worst, place, scores)
                    limits = np.where(full, worst, -np.inf)
                # The length that a vector needs to reach the required score of any of the queries.
                reach = (limits - 1) / np.maximum(np.linalg.norm(query_data.astype(float), axis=1), 1e-9) * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query_ids.tobytes()]), pa.array([query_data.tobytes()]), pa.array([limits.tobytes()]),
                     pa.array([float(reach.min())]), pa.array([query_ids[place].tolist()], pa.list_(pa.int64())),
                     pa.array([found.tolist()], pa.list_(pa.int64())), pa.array([scores.tolist()], pa.list_(pa.int64()))],
                    ["query_ids", "queries", "required", "reach", "query_id", "vec_id", "score"],
                )

    schema = (
        "query_ids binary, queries binary, required binary, reach double, "
        "query_id array<long>, vec_id array<long>, score array<long>"
    )
    pair = ["query_ids", "queries", "required", "ids", "data"]
    top = blocks.select("part", "place").orderBy("part", "place").first()
    if top is None:
        return asked.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    is_top = (F.col("part") == top["part"]) & (F.col("place") == top["place"])
    started = asked.select("query_ids", "queries", F.lit(None).cast("binary").alias("required"), F.lit(top["part"]).alias("part"))
    first = stored(started.join(blocks.where(is_top), "part").select(*pair).mapInArrow(compare, schema), "first")
    # Blocks meet blocks as they are stored: copies of the queries for every partition could outgrow the memory.
    others = first.select(*pair[:3], "reach").join(blocks.where(~is_top), F.col("longest") >= F.col("reach"))
    results = first.union(others.select(*pair).mapInArrow(compare, schema))
    rows = results.select(F.inline(F.arrays_zip("query_id", "vec_id", "score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)
