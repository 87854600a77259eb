"""Tokens of two tokenizers that cover the same bytes, and how common each such pair is in a corpus.

Both tokenizers read a text after one added space. Neither joins a space to
the character before it, so texts are cut there into units, and each distinct
unit is tokenised only once per task.

Texts are aligned once, and the pairs of each are stored. The distinct pairs get
a minimal perfect hash: a function that gives n pairs the numbers 0 to n - 1. It
is built in blocks of pairs, one per task. Counts are then plain vectors, indexed
by that number, and the vectors of all tasks are added up as a tree. Last, the
counts of the stored pairs are looked up. A pair stored beside each count tells
known pairs from others.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.storage import sent, stored
from orderstar.llm.words import BASE, mix

#: How byte-level BPE cuts texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: From a space that follows no other white space up to the next such space.
UNIT = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
CUT = re.compile(r"(?<=\S) ")
#: Characters tokenised together, and units and links that a task remembers. They bound a worker's memory.
GROUP_CHARS, KNOWN_UNITS, KNOWN_LINKS = 1 << 18, 200_000, 2_000_000
#: Pairs that a task counts before it passes them on.
COUNTED_PAIRS = 4_000_000
#: Blocks of pairs that get a hash function of their own.
BLOCKS = 128
#: Vectors added up by one task.
FAN_IN = 16
#: Links of whole texts that are counted or looked up together.
GROUP_LINKS = 1 << 18
#: Pairs whose counts one pass over the stored pairs looks up. More take further passes.
LOOKUP_PAIRS = 1 << 24


class Aligner:
    """Cuts texts into units and keeps what is known about each."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.b = SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        octets = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(sorted(set(range(256)) - set(plain)))}
        description = json.loads(byte_level)
        special = {token["content"] for token in description["added_tokens"]}
        vocabulary = {bytes(octets[c] for c in token): k for token, k in description["model"]["vocab"].items() if token not in special}
        # Merges are numbered in their order, so the numbers do as ranks. Special tokens are left out: in texts they are plain.
        self.a = Encoding("a", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.b.get_piece_size())
        ]
        self.size_b = len(self.bytes_b)
        self.lengths_a, self.lengths_b = np.zeros(max(vocabulary.values()) + 1, np.int64), np.array([len(t) for t in self.bytes_b])
        self.lengths_a[list(vocabulary.values())] = [len(token) for token in vocabulary]
        digits = np.array([str(k).encode() for k in range(max(len(self.lengths_a), self.size_b))])
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)
        #: The smallest type that holds every pair.
        self.pair_type = np.min_scalar_type(len(self.lengths_a) * self.size_b)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[bytes] = []
        #: Per unit: whether a token stands for other bytes than the text has, tokens of either side, groups, links.
        self.values = np.empty((0, 5), np.int64)
        self.pairs, self.edges = np.empty(0, self.pair_type), np.zeros(1, np.int64)

    def learn(self, units: list[str]) -> None:
        """Adds units that are not known yet."""
        a = [self.a.encode_ordinary(unit) for unit in units]
        # It adds a space to every text but an empty one.
        lone = [self.b.piece_to_id("▁")]
        b = [ids or lone for ids in self.b.encode([unit[1:] for unit in units], num_threads=1)]
        wrong = np.zeros(len(units), bool)
        # Byte-level tokens always give back the text. The others mostly do, so all are compared at once first.
        if b"".join(map(self.bytes_b.__getitem__, chain.from_iterable(b))) != "".join(units).encode():
            for k, unit in enumerate(units):
                if b"".join([self.bytes_b[t] for t in b[k]]) != unit.encode():
                    wrong[k], a[k], b[k] = True, [], []
        (ids_a, edge_a), (ids_b, edge_b) = _flat(a), _flat(b)
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        unit_ends = np.append(0, ends_a)[edge_a]
        # Two tokens overlap in exactly one stretch between neighbouring token ends.
        ends = distinct(np.concatenate([ends_a, ends_b]))
        pairs = ids_a[np.searchsorted(ends_a, ends)] * self.size_b + ids_b[np.searchsorted(ends_b, ends)]
        common = ends_a[_is_in(ends_a, ends_b)]
        groups = np.searchsorted(common, unit_ends, side="right")
        text, text_edges = self._group_text(ids_a, ids_b, ends_a, ends_b, common)
        cuts = text_edges[edge_a + edge_b].tolist()
        self.texts += [text[begin:end] for begin, end in zip(cuts, cuts[1:])]
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units)), strict=True))
        edges = np.searchsorted(ends, unit_ends, side="right")
        values = [wrong, np.diff(edge_a), np.diff(edge_b), np.diff(groups), np.diff(edges)]
        self.values = np.vstack([self.values, np.column_stack(values)])
        self.edges = np.append(self.edges, self.edges[-1] + edges[1:])
        self.pairs = np.append(self.pairs, pairs.astype(self.pair_type))

    def _group_text(self, ids_a, ids_b, ends_a, ends_b, common) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;``, and where each token's part of it ends."""
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")
        letters = np.zeros((len(ids_a) + len(ids_b), self.digits.shape[1] + 1), np.uint8)
        for ids, ends, place, last in ((ids_a, ends_a, place_a, "|"), (ids_b, ends_b, place_b, ";")):
            letters[place, :-1] = self.digits[ids]
            letters[place, -1] = np.where(_is_in(ends, common), ord(last), ord(","))
        used = letters != 0
        return letters[used].tobytes(), np.append(0, np.cumsum(used.sum(1)))

    def numbers(self, lists: list[list[str]]) -> list[np.ndarray]:
        """The numbers of the units in each list."""
        new = set(chain.from_iterable(lists)) - self.known.keys()
        if new:
            self.learn(sorted(new))
        return [np.fromiter(map(self.known.__getitem__, units), np.int64, len(units)) for units in lists]

    def read(self, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """The units of each text, for groups of whole texts, with the place of the first. NULL counts as empty."""
        group: list[list[str]] = []
        size = 0
        for row, text in enumerate(chain(texts, [None])):
            text = (text.as_py() if text is not None else None) or ""
            if group and (size + len(text) > GROUP_CHARS or row == len(texts)):
                yield row - len(group), self.numbers(group)
                group, size = [], 0
            if not group and (len(self.known) > KNOWN_UNITS or len(self.pairs) > KNOWN_LINKS):
                self.forget()
            if len(text) > GROUP_CHARS:
                yield row, [np.concatenate([self.numbers([UNIT.findall(part)])[0] for part in _parts(" " + text)])]
            elif row < len(texts):
                group.append(UNIT.findall(" " + text) if text else [])
                size += len(text)

    def digest(self, units: np.ndarray) -> str:
        """The hash of the document's groups, separated by semicolons."""
        result = sha256()
        for begin in range(0, len(units), GROUP_CHARS):
            text = b"".join(map(self.texts.__getitem__, units[begin : begin + GROUP_CHARS].tolist()))
            result.update(text if begin + GROUP_CHARS < len(units) else text[:-1])
        return result.hexdigest()

    def links(self, units: np.ndarray) -> bytes:
        """The pairs of all links of a document."""
        parts = []
        for begin in range(0, len(units), GROUP_CHARS):
            part = units[begin : begin + GROUP_CHARS]
            first, sizes = self.edges[part], self.edges[part + 1] - self.edges[part]
            ends = np.cumsum(sizes)
            parts.append(self.pairs[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)].tobytes())
        return b"".join(parts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _is_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each value is among the ``others``, which must be sorted."""
    if not len(others):
        return np.zeros(len(values), bool)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    edges = np.append(0, np.cumsum([len(part) for part in lists], dtype=np.int64))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(edges[-1])), edges


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that begin where a unit does."""
    begin = 0
    while begin < len(text):
        cut = CUT.search(text, begin + GROUP_CHARS)
        end = cut.start() if cut else len(text)
        yield text[begin:end]
        begin = end


def block_of(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(BLOCKS)).astype(np.int64)


def _place(pairs: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    salt = np.array([level + 1], np.uint64) * BASE
    return (mix(pairs.astype(np.uint64) + salt) % np.asarray(size, np.uint64)).astype(np.int64)


def hash_levels(pairs: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash of distinct pairs, as the sizes of its levels and their bits.

    Pairs that have a place of a level to themselves set its bit. The others
    go on to the next level. A pair's number is the count of bits before its own.
    """
    sizes, levels = [], []
    while len(pairs):
        sizes.append(2 * len(pairs))
        places = _place(pairs, len(sizes) - 1, sizes[-1])
        alone = np.bincount(places, minlength=sizes[-1]) == 1
        levels.append(alone)
        pairs = pairs[~alone[places]]
    return sizes, np.concatenate(levels) if levels else np.empty(0, bool)


class PairIndex:
    """The hash functions of some blocks, joined into one. The pairs of a block have consecutive numbers."""

    def __init__(self, blocks: list[tuple[int, list[int], bytes]]):
        blocks = sorted(blocks)
        depth = max((len(sizes) for _, sizes, _ in blocks), default=0)
        self.sizes, self.starts = np.zeros((depth, BLOCKS), np.int64), np.zeros((depth, BLOCKS), np.int64)
        self.first, bits, place = np.zeros(BLOCKS + 1, np.int64), [np.empty(0, bool)], 0
        for block, sizes, packed in blocks:
            self.sizes[: len(sizes), block] = sizes
            self.starts[: len(sizes), block] = place + np.cumsum(sizes) - sizes
            bits.append(np.unpackbits(np.frombuffer(packed, np.uint8), count=sum(sizes)).astype(bool))
            self.first[block + 1] = bits[-1].sum()
            place += sum(sizes)
        self.first = np.cumsum(self.first)
        self.bits = np.concatenate(bits)
        self.ranks = np.cumsum(self.bits, dtype=np.int32) - 1

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair. One that was not hashed gets any number, or -1."""
        result, left, blocks = np.full(len(pairs), -1, np.int64), np.arange(len(pairs)), block_of(pairs)
        for level in range(len(self.sizes)):
            left = left[self.sizes[level, blocks[left]] > 0]
            places = self.starts[level, blocks[left]] + _place(pairs[left], level, self.sizes[level, blocks[left]])
            hit = self.bits[places]
            result[left[hit]] = self.ranks[places[hit]]
            left = left[~hit]
        return result


def linked_pairs(column: pa.Array, pair_type: np.dtype) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The pairs of whole texts, in groups: the place of the first text, where each text's pairs begin and end, and the pairs."""
    column = column.cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // pair_type.itemsize
    pairs = np.frombuffer(column.buffers()[2] or b"", pair_type)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + GROUP_LINKS, side="right")) - 1)
        yield begin, edges[begin : end + 1] - edges[begin], pairs[edges[begin] : edges[end]].astype(np.int64)
        begin = end


def pair_counts(aligned: DataFrame, pair_type: np.dtype) -> DataFrame:
    """Per block of pairs its hash function, and its pairs and their numbers of documents in the order of that hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() // FAN_IN
        pairs, counts, new, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            fresh = np.sort(np.concatenate([pairs[:0], *new]))
            first = np.flatnonzero(np.append(True, fresh[1:] != fresh[:-1])[: len(fresh)])
            every = distinct(np.concatenate([pairs, fresh[first]]))
            total = np.zeros(len(every), np.int64)
            total[np.searchsorted(every, pairs)] += counts
            total[np.searchsorted(every, fresh[first])] += np.diff(np.append(first, len(fresh)))
            return every, total

        def rows() -> pa.RecordBatch:
            columns = [block_of(pairs), np.full(len(pairs), part), pairs, counts]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "part", "pair", "n_docs"])

        for batch in batches:
            for _, edges, links in linked_pairs(batch.column(0), pair_type):
                owners = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                new.append(distinct((owners << 42) | links) & ((1 << 42) - 1))
                size += len(new[-1])
                if size > COUNTED_PAIRS:
                    (pairs, counts), new, size = merged(), [], 0
                    if len(pairs) > COUNTED_PAIRS:
                        yield rows()
                        pairs, counts = pairs[:0], counts[:0]
        pairs, counts = merged()
        yield rows()

    def build(table: pa.Table) -> pa.Table:
        pairs = table.column("pair").to_numpy()
        sizes, bits = hash_levels(pairs)
        block, packed = table.column("block")[0].as_py(), np.packbits(bits).tobytes()
        ordered = np.empty_like(pairs)
        index = PairIndex([(block, sizes, packed)])
        ordered[index.find(pairs)] = pairs
        return pa.table({"block": [block], "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": [packed], "pairs": [ordered.tobytes()]})

    def vector(table: pa.Table) -> pa.Table:
        index, block = pickle.loads(shared.value), table.column("block")[0].as_py()
        total = np.zeros(index.first[block + 1] - index.first[block], np.int64)
        np.add.at(total, index.find(table.column("pair").to_numpy()) - index.first[block], table.column("n_docs").to_numpy())
        return _vector_row(block, table.column("part")[0].as_py(), total)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in table.column("counts"))
        return _vector_row(table.column("block")[0].as_py(), table.column("part")[0].as_py(), total)

    found = stored(aligned.select("links").mapInArrow(count, "block long, part long, pair long, n_docs long"), "pairs")
    functions = found.select("block", "pair").distinct().groupBy("block")
    functions = stored(functions.applyInArrow(build, "block long, sizes array<long>, bits binary, pairs binary"), "pair_hashes")
    shared = sent(aligned, PairIndex([tuple(row) for row in functions.select("block", "sizes", "bits").collect()]))
    schema, parts = "block long, part long, counts binary", (found.agg(F.max("part")).first()[0] or 0) + 1
    vectors = found.groupBy("block", "part").applyInArrow(vector, schema)
    while parts > 1:
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("block", "part").applyInArrow(add, schema)
        parts = -(-parts // FAN_IN)
    return stored(functions.join(vectors.drop("part"), "block"), "pair_counts")


def _vector_row(block: int, part: int, counts: np.ndarray) -> pa.Table:
    return pa.table({"block": pa.array([block], pa.int64()), "part": pa.array([part], pa.int64()), "counts": pa.array([counts.tobytes()], pa.binary())})


class PairTable:
    """Counts of pairs, and which of them are the highest of their first token."""

    def __init__(self, rows: list, size_b: int, highest: np.ndarray):
        rows = sorted(rows, key=lambda row: row.block)
        self.index = PairIndex([(row.block, row.sizes, row.bits) for row in rows])
        self.pairs, self.counts = (np.frombuffer(b"".join(row[name] for row in rows), np.int64) for name in ("pairs", "counts"))
        self.best = self.counts == highest[self.pairs // size_b]

    def sums(self, pairs: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Of each text, its links that are the best of their first token, and the sum of all counts."""
        if not len(self.pairs):
            return np.zeros((len(edges) - 1, 2), np.int64)
        place = self.index.find(pairs)
        known = (place >= 0) & (self.pairs[place] == pairs)
        return sums_between(np.column_stack([self.best[place] & known, np.where(known, self.counts[place], 0)]), edges)


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sums of the rows between neighbouring edges."""
    return np.diff(np.vstack([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])[edges], axis=0)


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, lookup_pairs: int = LOOKUP_PAIRS) -> DataFrame:
    """How the tokens of a byte-level BPE file (A) and a SentencePiece file (B) line up in each text of ``docs`` (doc_id, text, ...).

    Texts are cut wherever an A token and a B token end together. Returns per
    document its tokens ``n_a`` and ``n_b``, ``n_groups`` between the cuts,
    ``n_links`` (an A and a B token that overlap), the hash of all groups,
    ``n_best`` (links found in as many documents as any other of their A
    token), and ``count_sum``, the number of documents holding each link, added
    up. NULL and empty texts, and texts that a tokenizer cannot give back
    unchanged, have zeros and an empty hash. Repeated rows give a row and count
    as a document each. Other columns are ignored.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()
    tokenizers, aligner = sent(docs, files), Aligner(*files)
    size_b, pair_type = aligner.size_b, aligner.pair_type

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*pickle.loads(tokenizers.value))
        for batch in batches:
            for first, texts in aligner.read(batch.column(1)):
                yield _document_rows(aligner, batch.column(0).slice(first, len(texts)), texts)

    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"{SCHEMA}, links binary"), "aligned")
    counts = pair_counts(aligned, pair_type)

    def most(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, numbers in zip(batch.column(0), batch.column(1), strict=True):
                tokens, place = np.unique(np.frombuffer(pairs.as_py(), np.int64) // size_b, return_inverse=True)
                highest = np.zeros(len(tokens), np.int64)
                np.maximum.at(highest, place, np.frombuffer(numbers.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(highest)], ["token", "most"])

    tops = counts.select("pairs", "counts").mapInArrow(most, "token long, most long").groupBy("token").agg(F.max("most")).collect()
    highest = np.zeros(max((token for token, _ in tops), default=0) + 1, np.int64)
    for token, n in tops:
        highest[token] = n

    def looked_up(blocks: list[int]) -> DataFrame:
        rows = counts.where(F.col("block").isin(blocks)).collect()
        table = sent(docs, PairTable(rows, size_b, highest))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = pickle.loads(table.value)
            for batch in batches:
                for first, edges, links in linked_pairs(batch.column(6), pair_type):
                    told = batch.slice(first, len(edges) - 1).columns[:6]
                    yield pa.RecordBatch.from_arrays([*told, *(pa.array(total) for total in pairs.sums(links, edges).T)], COLUMNS)

        return aligned.mapInArrow(run, f"{SCHEMA}, n_best long, count_sum long")

    passes, size = [[]], 0
    for block, n in counts.select("block", F.length("counts") / 8).collect():
        if passes[-1] and size + n > lookup_pairs:
            passes.append([])
            size = 0
        passes[-1].append(block)
        size += n
    result = reduce(DataFrame.union, map(looked_up, passes))
    if len(passes) == 1:
        return result
    # Each pass gives a row per document, with the sums over its own pairs.
    same = result.groupBy(COLUMNS[:6]).agg((F.count("*") / len(passes)).cast("int").alias("copies"), *(F.sum(c).alias(c) for c in COLUMNS[6:]))
    each = [F.expr(f"{name} div copies").alias(name) for name in COLUMNS[6:]]
    return same.select(*COLUMNS[:6], *each, F.explode(F.expr("sequence(1, copies)"))).select(COLUMNS)


def _document_rows(aligner: Aligner, ids: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
    edges = np.append(0, np.cumsum([len(units) for units in texts], dtype=np.int64))
    total = sums_between(aligner.values[np.concatenate(texts)], edges)
    total[total[:, 0] > 0] = 0
    filled = [units if n else units[:0] for units, n in zip(texts, total[:, 1].tolist(), strict=True)]
    hashes = pa.array([aligner.digest(units) if len(units) else "" for units in filled], pa.string())
    links = pa.array([aligner.links(units) for units in filled], pa.binary())
    return pa.RecordBatch.from_arrays([ids, *(pa.array(column) for column in total.T[1:]), hashes, links], [*COLUMNS[:6], "links"])


def run_align_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligns all documents. The tokenizer files lie in ``tokenizer_dir``, or where TOKENIZER_DIR says."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
