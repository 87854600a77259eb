"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint summarises the word shingles of a text in 64 bits; similar texts
differ in few bits. All pairs within the permitted distance are found without
comparing all fingerprints. The anchors are the words of a Hamming code over
63 bits, with the last bit free: every 64-bit value lies within one bit of an
anchor. Two fingerprints that differ in t bits have a value halfway between
them, at most ceil(t / 2) bits from both, so both lie within
``1 + ceil(t / 2)`` bits of the anchor nearest to that value. Each fingerprint
is therefore copied to every anchor within that radius and compared there. An
anchor can hold only the values around it, however many documents there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.llm.storage import stored

SEED = 42
#: Shingles hashed at once, so that a very long text does not fill a worker.
STEP = 1 << 18

BYTE_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased. A text with fewer words than ``shingle`` is one
    shingle; a text without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    n = len(words) - width + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    set_bits = np.zeros(64, np.int64)
    for begin in range(0, n, STEP):
        end = min(n, begin + STEP)
        runs = zip(*(words[begin + k : end + k] for k in range(width)), strict=True)
        hashes = np.fromiter((digest(join(run), SEED) for run in runs), "<u8", end - begin)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            set_bits[8 * k : 8 * k + 8] += np.bincount(octets[:, k], minlength=256) @ BYTE_BITS
    return sum(1 << bit for bit in np.flatnonzero(2 * set_bits > n).tolist())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def syndromes(values: np.ndarray) -> np.ndarray:
    """The position (1 to 63) of the bit that separates each value from its nearest anchor, 0 for none."""
    result = np.zeros(len(values), np.int64)
    for check in range(6):
        members = sum(1 << bit for bit in range(63) if (bit + 1) >> check & 1)
        result |= (np.bitwise_count(values & np.uint64(members)) & 1).astype(np.int64) << check
    return result


def changes_to_anchors(radius: int) -> list[np.ndarray]:
    """For each syndrome, the bit changes of at most ``radius`` bits that lead from such a value to an anchor."""
    found = defaultdict(list)
    for size in range(radius + 1):
        for bits in combinations(range(64), size):
            syndrome = 0
            for bit in bits:
                syndrome ^= (bit + 1) % 64
            found[syndrome].append(sum(1 << bit for bit in bits))
    return [np.array(found[s], np.uint64) for s in range(64)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between rows (fingerprint, id) that connect all fingerprints at most ``max_bits`` apart.

    Fingerprints must be distinct. Within an anchor, each connected set is
    linked as a tree instead of by all its pairs.
    """
    changes = changes_to_anchors(1 + (max_bits + 1) // 2)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                part = batch.slice(begin, 4096)
                values = part.column(0).to_numpy().view(np.uint64)
                groups = syndromes(values)
                rows = np.repeat(np.arange(len(values)), [len(changes[s]) for s in groups])
                anchors = np.concatenate([value ^ changes[s] for value, s in zip(values, groups, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows))],
                    ["anchor", "fingerprint", "id"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for members in batch.column(0).to_pylist() for pair in _tree(members, max_bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    members = F.collect_list(F.struct("fingerprint", "id")).alias("members")
    return (
        prints.select("fingerprint", "id")
        .mapInArrow(spread, "anchor long, fingerprint long, id long")
        .groupBy("anchor")
        .agg(members)
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def _tree(members: list[dict], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the members reachable from each other over steps of at most ``max_bits`` bits."""
    values = np.array([m["fingerprint"] for m in members], np.int64).view(np.uint64)
    ids = np.array([m["id"] for m in members], np.int64)
    waiting = np.arange(len(values))
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            here = front.pop()
            near = np.bitwise_count(values[waiting] ^ values[here]) <= max_bits
            for other in waiting[near]:
                yield tuple(sorted((int(ids[here]), int(ids[other]))))
            front.extend(waiting[near])
            waiting = waiting[~near]


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document of ``docs`` (doc_id, text, ...).

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id reachable over links of at most ``max_bits`` differing bits. Equal
    texts share a fingerprint and so a component; documents without words all
    have fingerprint 0 and are linked like any others. Rows without a doc_id
    are left out, since nothing could refer to them. Other columns are ignored.
    """
    prints = stored(fingerprints(docs.where("doc_id is not null"), shingle), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "groups")
    components = connected_components(near_links(groups, max_bits))
    labels = groups.join(components, groups.id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(stored(labels, "labels"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
