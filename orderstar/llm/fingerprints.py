"""SimHash fingerprints of whole texts, and a search for all that lie close together.

The terms of a text are its words and its pairs of neighbouring words, with
A-Z in lower case. Each distinct term has a hash of 256 bits and a weight that
grows with the logarithm of its count. The hashes vote: a bit of the
fingerprint is set if the terms that have it set outweigh the others. The more
two texts have in common, the fewer bits differ.

The search cuts fingerprints into one block more than the bits that may
differ, so two close fingerprints agree in a whole block. There is a table for
each block, in which that block comes first and serves as the key. Only
fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.llm.storage import stored
from orderstar.llm.words import BASE, column_words, mix

#: A fingerprint is an array of this many 64-bit integers.
PARTS = 4
BITS = 64 * PARTS
#: Make PARTS hashes out of one.
SALTS = np.arange(1, PARTS + 1, dtype=np.uint64) * BASE
#: Fingerprints that share a key are compared by several tasks if there are more than this.
TASK_FINGERPRINTS = 200_000

BYTE_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)], float)


def weighted_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of texts its first row, its number of texts, and the text, hash and weight of each distinct term."""
    for words in column_words(texts):
        counts = np.diff(words.offsets)
        single, text = words.hashes(lower=True), np.repeat(np.arange(len(counts)), counts)
        inside = text[1:] == text[:-1]
        pairs = mix(single[:-1] * BASE + single[1:])[inside]
        terms, owners = np.concatenate([single, pairs]), np.concatenate([text, text[1:][inside]])
        order = np.lexsort((terms, owners))
        terms, owners = terms[order], owners[order]
        first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1]))[: len(terms)])
        yield words.rows.start, len(counts), owners[first], terms[first], 1 + np.log(np.diff(np.append(first, len(terms))))


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """The fingerprints of a column of texts, as rows of PARTS unsigned integers. Texts without words, and NULL, have 0."""
    result = np.zeros((len(texts), PARTS * 8), np.uint8)
    for start, n, owners, terms, weights in weighted_terms(texts):
        total = np.bincount(owners, weights, n)
        for part in range(PARTS):
            octets = mix(terms + SALTS[part]).astype("<u8").view(np.uint8).reshape(-1, 8)
            for k in range(8):
                votes = np.bincount(owners * 256 + octets[:, k], weights, n * 256).reshape(n, 256) @ BYTE_BITS
                # The margin keeps the order in which equal votes were added up from deciding a bit.
                won = 2 * votes > total[:, None] * (1 + 1e-9)
                result[start : start + n, part * 8 + k] = np.packbits(won, axis=1, bitorder="little")[:, 0]
    return result.view("<u8")


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text of a column, as an array of 64-bit integers."""

    def run(texts: pa.Array) -> pa.Array:
        values = pa.array(fingerprint_texts(texts).view("<i8").ravel())
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * PARTS, values)

    return F.arrow_udf(run, "array<bigint>")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of bits in which two fingerprints agree: about 0.5 for unrelated texts, 1 for equal ones."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    differing = sum(F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(PARTS))
    return 1 - differing / BITS


def as_text(value: Column | str) -> Column:
    """A fingerprint as hexadecimal digits."""
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(*(F.lpad(F.lower(F.hex(value[k])), 16, "0") for k in range(PARTS)))


def block_keys(values: np.ndarray, blocks: int) -> np.ndarray:
    """A 64-bit key for each fingerprint and each of its ``blocks``."""
    bits = np.unpackbits(values.view(np.uint8), axis=1, bitorder="little")
    keys = np.empty((len(values), blocks), np.uint64)
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    for k in range(blocks):
        octets = np.packbits(bits[:, edges[k] : edges[k + 1]], axis=1)
        key = np.full(len(values), k, np.uint64)
        for column in octets.T:
            key = mix(key * BASE + column)
        keys[:, k] = key
    return keys


class KeyGroup:
    """The fingerprints under one key that one task answers for.

    They arrive first, then those that other tasks answer for, both by
    ascending id. The first close one is therefore the smallest, and whatever
    has found it needs no further comparison. Besides, ``links`` joins all that
    hang together as trees, with few links where many lie close together.
    """

    def __init__(self, max_bits: int):
        self.max_bits, self.own, self.near, self.links = max_bits, [], None, []

    def add(self, own: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        if own.any():
            self.own.append((ids[own], values[own]))
        if not own.all():
            self.compare_own()
            self.compare(ids[~own], values[~own])
            self.join_others(ids[~own], values[~own])

    def compare_own(self) -> None:
        if self.near is None and self.own:
            self.ids, self.values = (np.concatenate(parts) for parts in zip(*self.own, strict=True))
            self.near, self.waiting = self.ids.copy(), np.arange(len(self.ids))
            self.compare(self.ids, self.values)
            self.waiting = np.arange(len(self.ids))
            self.join_own()

    def close(self, members: np.ndarray | slice, value: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[members] ^ value).sum(1) <= self.max_bits

    def join_own(self) -> None:
        self.tree, apart = np.arange(len(self.ids)), np.arange(len(self.ids))
        while len(apart):
            root, apart = apart[0], apart[1:]
            front = [root]
            while front and len(apart):
                here = front.pop()
                close = self.close(apart, self.values[here])
                found, apart = apart[close], apart[~close]
                self.tree[found] = root
                self.links.append((np.full(len(found), self.ids[here]), self.ids[found]))
                front.extend(found)

    def join_others(self, ids: np.ndarray, values: np.ndarray) -> None:
        """One link from each of the others to every tree that it is close to."""
        if self.near is None:
            return
        for other, value in zip(ids, values, strict=True):
            found = np.flatnonzero(self.close(slice(None), value))
            if len(found):
                found = found[np.unique(self.tree[found], return_index=True)[1]]
                self.links.append((np.full(len(found), other), self.ids[found]))

    def compare(self, ids: np.ndarray, values: np.ndarray) -> None:
        if self.near is None:
            return
        for other, value in zip(ids, values, strict=True):
            self.waiting = self.waiting[self.near[self.waiting] > other]
            if not len(self.waiting):
                return
            close = self.close(self.waiting, value)
            self.near[self.waiting[close]] = other

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an id and a smaller one close by: the smallest of each, and the links of the trees."""
        self.compare_own()
        if self.near is None:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        closer = self.near < self.ids
        a, b = (np.concatenate(ends) for ends in zip((self.ids[closer], self.near[closer]), *self.links, strict=True))
        return np.maximum(a, b), np.minimum(a, b)


def first_near(prints: DataFrame, max_bits: int = 7, task_fingerprints: int = TASK_FINGERPRINTS) -> DataFrame:
    """(doc_id, fingerprint, near_id, group_id) of ``prints`` (doc_id, fingerprint, ...).

    ``near_id`` is the smallest doc_id at most ``max_bits`` bits away,
    ``group_id`` the smallest that can be reached over any such links. Each document is near itself, so ``near_id`` is its own if no smaller one
    is close. Repeated doc_ids give a row each; rows without doc_id or
    fingerprint are left out. Every fingerprint is compared with all others
    that could be close. If many share a key, several tasks answer for a part
    of them each, and all are sent to every one of these tasks.
    """
    prints = prints.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL").select(F.col("doc_id").cast("long"), "fingerprint")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, PARTS)
            keys = block_keys(np.ascontiguousarray(values), max_bits + 1)
            rows = pa.array(np.repeat(np.arange(len(values)), keys.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64).ravel()), batch.column(1).take(rows), batch.column(0).take(rows)],
                ["key", "id", "fingerprint"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(groups: list[KeyGroup]) -> pa.RecordBatch:
            columns = zip(*(group.found() for group in groups), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in columns], ["id", "near"])

        last, group = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, task, own, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            values = batch.column(4).flatten().to_numpy().view(np.uint64).reshape(-1, PARTS)
            done = []
            edges = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (task[1:] != task[:-1])))
            for begin, end in zip(edges.tolist(), [*edges[1:].tolist(), len(key)], strict=True):
                here = (key[begin], task[begin])
                if here != last:
                    if group is not None:
                        done.append(group)
                    last, group = here, None
                    # Most fingerprints are alone under their key.
                    if end - begin == 1 and end < len(key):
                        continue
                    group = KeyGroup(max_bits)
                group.add(own[begin:end], ids[begin:end], values[begin:end])
            if done:
                yield rows(done)
        if group is not None:
            yield rows([group])

    entries = groups.mapInArrow(spread, "key long, id long, fingerprint array<bigint>")
    large = entries.groupBy("key").agg(F.ceil(F.count("*") / task_fingerprints).alias("tasks")).where("tasks > 1")
    shared = (
        entries.join(stored(large, "large_keys"), "key", "left")
        .withColumn("tasks", F.coalesce("tasks", F.lit(1)))
        .select("key", F.explode(F.expr("sequence(1, tasks)")).alias("task"), "id", "fingerprint", "tasks")
        .select("key", "task", (F.pmod(F.xxhash64("id"), "tasks") + 1 == F.col("task")).alias("own"), "id", "fingerprint")
    )
    links = stored(
        shared.repartition("key", "task")
        .sortWithinPartitions("key", "task", F.desc("own"), "id")
        .mapInArrow(compare, "id long, near long")
        .distinct(),
        "near_links",
    )
    near = links.groupBy("id").agg(F.min("near").alias("near"))
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "id")
    labels = groups.join(near, "id", "left").join(reached, "id", "left").select(
        "fingerprint", F.coalesce("near", "id").alias("near_id"), F.coalesce("component", "id").alias("group_id")
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "near_id", "group_id")


def near_documents(docs: DataFrame, max_bits: int = 7) -> DataFrame:
    """(doc_id, fingerprint, near_id, group_id) of every document of ``docs`` (doc_id, text, ...), as ``first_near`` finds them."""
    return first_near(stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "prints"), max_bits)
