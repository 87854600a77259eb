"""Fingerprints computed term by term, and the search for close ones against all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderstar.llm.fingerprints import BITS, PARTS, fingerprint, fingerprint_texts, first_near, likeness, near_documents
from orderstar.llm.words import column_words
from tests.llm.samples import documents, words


def changed(rng, text, n):
    parts = text.split(" ")
    for _ in range(n):
        parts[rng.randrange(len(parts))] = "new"
    return " ".join(parts)


def test_terms_vote_by_weight():
    text = "One two two three two two"
    base, (group,) = 2**64, column_words(pa.array([text]))

    def mixed(v):
        v = (v ^ (v >> 30)) * 0xBF58476D1CE4E5B9 % base
        v = (v ^ (v >> 27)) * 0x94D049BB133111EB % base
        return v ^ (v >> 31)

    step = 0x9E3779B97F4A7C15
    single = [int(h) for h in group.hashes(lower=True)]
    counts = Counter(single + [mixed((a * step + b) % base) for a, b in zip(single, single[1:])])
    expected = []
    for part in range(PARTS):
        votes = [0.0] * 64
        for term, n in counts.items():
            value = mixed((term + (part + 1) * step) % base)
            for bit in range(64):
                votes[bit] += (1 + math.log(n)) * (1 if value >> bit & 1 else -1)
        expected.append(sum(1 << bit for bit in range(64) if votes[bit] > 1e-6))
    assert fingerprint_texts(pa.array([text]))[0].tolist() == expected


def test_likeness_follows_common_text(spark):
    rng = random.Random(3)
    text, other = words(rng, 400), words(rng, 400)
    half = " ".join(text.split()[:200] + other.split()[:200])
    docs = spark.createDataFrame([(text, b) for b in (text.upper(), changed(rng, text, 4), half, other)], "a string, b string")
    found = [r[0] for r in docs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert found[0] == 1 and found == sorted(found, reverse=True)
    assert found[1] > 0.9 and 0.6 < found[2] < 0.8 and 0.4 < found[3] < 0.6


@pytest.mark.parametrize("task_fingerprints", [200_000, 7])
def test_first_near_equals_all_pairs(spark, task_fingerprints):
    rng = random.Random(4)
    values = [rng.getrandbits(BITS) for _ in range(8)]
    for _ in range(150):
        value = rng.choice(values)
        for bit in rng.sample(range(BITS), rng.randint(0, 6)):
            value ^= 1 << bit
        values.append(value)
    rng.shuffle(values)
    rows = [(i, np.frombuffer(v.to_bytes(BITS // 8, "little"), "<i8").tolist()) for i, v in enumerate(values)]
    prints = spark.createDataFrame([*rows, (None, rows[0][1]), (999, None)], "doc_id long, fingerprint array<bigint>")
    found = first_near(prints.repartition(3), 7, task_fingerprints).collect()
    expected = {i: next(j for j, w in enumerate(values) if (v ^ w).bit_count() <= 7) for i, v in enumerate(values)}
    assert {r.doc_id: r.near_id for r in found} == expected and len(found) == len(values)


@pytest.mark.parametrize("task_fingerprints", [200_000, 3])
def test_groups_follow_every_link(spark, task_fingerprints):
    rng = random.Random(5)
    values = []
    for _ in range(12):
        # Steps of 5 bits away from a start: only neighbours are close, and their ids come in any order.
        value = rng.getrandbits(BITS)
        for bits in np.array_split(rng.sample(range(BITS), 50), 10):
            values.append(value)
            for bit in bits.tolist():
                value ^= 1 << bit
    order = rng.sample(range(120), 120)
    rows = [(i, np.frombuffer(v.to_bytes(BITS // 8, "little"), "<i8").tolist()) for i, v in zip(order, values, strict=True)]
    found = first_near(spark.createDataFrame(rows, "doc_id long, fingerprint array<bigint>"), 7, task_fingerprints).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: min(order[k // 10 * 10 : k // 10 * 10 + 10]) for k, i in enumerate(order)}


def test_odd_documents(spark):
    rng = random.Random(6)
    long = words(rng, 300_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "A"), (6, long), (7, changed(rng, long, 5)), (7, long), (None, "a")]
    found = near_documents(documents(spark, rows).withColumn("near_id", F.lit("x")).withColumn("fingerprint", F.lit("y"))).collect()
    assert sorted((r.doc_id, r.near_id) for r in found) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 6), (7, 6)]
    assert near_documents(documents(spark, [])).count() == 0
