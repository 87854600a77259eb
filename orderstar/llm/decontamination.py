"""Documents that leak benchmark items, found by latent semantic retrieval.

Benchmark items are cut into passages, weighted by TF-IDF with the document
frequencies of the whole corpus. A randomised singular value decomposition
gives the latent space of these passages. Every stretch of every document is
projected into it and compared with the passages by cosine. Where that is high
enough, the longest common subsequence of words decides: most of the passage
must stand there in order, or a good part of it together with the answer, as in
a paraphrase. Items of a few words have too little to compare; they are searched
for word by word, together with their answer.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.llm.storage import sent
from orderstar.llm.words import IS_MARK, Words, column_words, window_hashes

#: Words of a benchmark passage; longer items are several passages.
PASSAGE = 48
#: Items with fewer words must stand in a document exactly.
LEAST_WORDS = 8
#: Characters of scripts that put no spaces between words. Each counts as a word, but says about half as much.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: The punctuation of these scripts.
WIDE_MARKS = r"[\x{3001}-\x{3003}\x{3008}-\x{3011}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
#: Documents are compared in stretches that begin at every such number of words.
STRIDE = 16
#: Dimensions of the latent space.
RANK = 256
#: Cosine with a document from which a passage is looked at, as a share of the passage's cosine with itself in the latent space.
LEAST_COSINE = 0.3
#: Share of a passage's words that must stand in a document in order: by themselves, and together with the answer.
VERBATIM = 0.8
PARAPHRASE = 0.65
#: Where an item has no answer of its own, so many of its words stand for it: the closing ones or the rarest ones.
KEY_WORDS = 5
#: From this share on, the words around are looked at too: repeated lines or insertions may stretch the passage.
PARTIAL = 0.5
#: Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 4 << 20


@dataclass
class Passage:
    """Part of a benchmark item as word hashes; any of ``answers`` confirms a paraphrase."""

    item_id: int
    words: list[int]
    answers: list[list[int]]


@dataclass
class ShortItem:
    """A benchmark item of a few words; ``answer`` is the hash of its answer, which has ``answer_words`` words, if any."""

    item_id: int
    answer: int
    answer_words: int


@dataclass
class LeakModel:
    """``short`` items by their number of words and hash, and the latent space: ``vocabulary`` (sorted word hashes), their ``weights``, ``basis`` (word, dimension), and the passages in it."""

    short: dict[int, dict[int, list[ShortItem]]]
    passages: list[Passage]
    vocabulary: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    latent: np.ndarray

    def placed(self, words: list[int]) -> list[int]:
        return np.searchsorted(self.vocabulary, np.array(words, np.uint64)).tolist()


def read_words(texts: pa.Array) -> Iterator[Words]:
    """The lower-case words of each text, without punctuation; in scripts without spaces, the characters."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), UNSPACED, r" \1 ")
    return column_words(pc.replace_substring_regex(spaced, WIDE_MARKS, " "), IS_MARK)


def word_places(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the vocabulary, or its length for other words."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == hashes, at, len(vocabulary)) if len(vocabulary) else at


def sequence_hash(words: list[int]) -> int:
    return int(window_hashes(np.array(words, np.uint64), len(words))[0]) if words else 0


def item_passages(items: pa.Table) -> tuple[dict[int, dict[int, list[ShortItem]]], list[Passage]]:
    """The short items and the passages of all others, from (item_id, text, answer).

    In passages without an answer, the last sentence counts as such. A last sentence that is most of the item says no more than the item itself,
    so such passages get no answers here.
    """
    texts = items.column("text").to_pylist()
    answers = [a or re.split(r"(?<=[.!?:])\s+|(?<=[。！？])(?=.)", (t or "").strip())[-1] for a, t in zip(items.column("answer").to_pylist(), texts)]
    hashes = []
    for column in (texts, answers):
        found = [(words.hashes(), words.offsets) for words in read_words(pa.array(column, pa.string()))]
        hashes.append([h[a:b].tolist() for h, offsets in found for a, b in zip(offsets, offsets[1:])])
    short: dict[int, dict[int, list[ShortItem]]] = {}
    passages = []
    given = items.column("answer").to_pylist()
    characters = pc.count_substring_regex(pa.array(texts, pa.string()), UNSPACED).to_pylist()
    for item_id, words, answer, own, unspaced in zip(items.column("item_id").to_pylist(), *hashes, given, characters):
        if words and len(words) - unspaced / 2 < LEAST_WORDS:
            answer = answer if own else []
            item = ShortItem(item_id, sequence_hash(answer), len(answer))
            short.setdefault(len(words), {}).setdefault(sequence_hash(words), []).append(item)
        elif words:
            starts = [*range(0, len(words) - PASSAGE, PASSAGE), max(0, len(words) - PASSAGE)]
            answers = [answer] if answer and (own or 2 * len(answer) <= len(words)) else []
            passages += [Passage(item_id, words[a : a + PASSAGE], answers) for a in starts]
    return short, passages


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many of them each word of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary) + 1
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in read_words(batch.column(0)):
                n = len(words.offsets) - 1
                places = word_places(words.hashes(), vocabulary)
                pairs = np.unique(np.repeat(np.arange(n), np.diff(words.offsets)) * size + places)
                total += np.bincount(pairs % size, minlength=size)
                total[-1] += n - np.count_nonzero(pairs % size == size - 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "n"])

    # The last place counts every document.
    counts = np.zeros(len(vocabulary) + 1)
    for row in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] = row["n"]
    return int(counts[-1]), counts[:-1]


def latent_basis(spark: SparkSession, rows: list[list[int]], weights: np.ndarray, rank: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors (word, dimension) of the TF-IDF matrix whose rows list word places.

    Randomised subspace iteration: tasks multiply a few directions by their
    rows and back, and the sums are made orthogonal for the next round.
    """
    rank = min(rank, len(rows), len(weights))
    # An Arrow table needs no Python workers besides those that the tasks use anyway.
    table = spark.createDataFrame(pa.table({"places": pa.array(rows, pa.list_(pa.int32()))})).repartition(max(1, len(rows) // 2048)).persist()
    directions = np.random.Generator(np.random.PCG64(7)).standard_normal((len(weights), rank))
    for _ in range(rounds):
        shared = sent(table, (directions * weights[:, None]).astype(np.float32))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ahead = pickle.loads(shared.value)
            total = np.zeros(ahead.shape, np.float32)
            for batch in batches:
                for row in batch.column(0):
                    places = row.values.to_numpy()
                    np.add.at(total, places, ahead[places].sum(0))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        totals = table.mapInArrow(run, "total binary").toLocalIterator()
        back = sum(np.frombuffer(row["total"], np.float32).reshape(directions.shape) for row in totals)
        directions = np.linalg.qr(back * weights[:, None])[0]
    table.unpersist()
    return directions


def learn_leaks(docs: DataFrame, items: pa.Table) -> LeakModel | None:
    """The latent space of ``items`` (item_id, text, answer); None if none of them has words."""
    short, passages = item_passages(items)
    if not passages:
        nothing = np.empty(0)
        return LeakModel(short, [], nothing.astype(np.uint64), nothing, nothing, nothing) if short else None
    vocabulary = np.unique(np.array([word for p in passages for part in (p.words, *p.answers) for word in part], np.uint64))
    n, found = document_frequencies(docs, vocabulary)
    weights = np.log((n + 2) / (found + 1))
    rows = [np.searchsorted(vocabulary, np.array(p.words, np.uint64)).tolist() for p in passages]
    for passage, row in zip(passages, rows, strict=True):
        if not passage.answers:
            rarest = np.sort(np.argsort(-weights[row], kind="stable")[:KEY_WORDS])
            passage.answers = [passage.words[-KEY_WORDS:], [passage.words[k] for k in rarest]]
    basis = latent_basis(docs.sparkSession, rows, weights, RANK) * weights[:, None]
    latent = np.stack([basis[row].sum(0) / np.sqrt((weights[row] ** 2).sum()) for row in rows])
    # A place after the last one stands for all words that no item has.
    basis = np.concatenate([basis, np.zeros((1, basis.shape[1]))]).astype(np.float32)
    return LeakModel(short, passages, vocabulary, np.append(weights, np.median(weights)), basis, latent.astype(np.float32))


def near_passages(words: Words, places: np.ndarray, model: LeakModel) -> Iterator[tuple[int, int, int, int]]:
    """(text, first word, end, passage) of the stretches whose cosine with a passage is high enough.

    ``places`` are the places of the words in the vocabulary.
    """
    lengths = np.array([-(-(len(p.words) - 1) // STRIDE) + 1 for p in model.passages])
    longest = int(lengths.max())
    sizes = np.diff(words.offsets)
    blocks = -(-sizes // STRIDE)
    if not blocks.sum():
        return
    text = np.repeat(np.arange(len(sizes)), blocks)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * STRIDE + words.offsets[text]
    # Empty blocks after each text keep the stretches of different texts apart.
    row = np.arange(len(text)) + text * (longest - 1)
    sums = np.zeros((len(text) + len(sizes) * (longest - 1), model.basis.shape[1]), np.float32)
    squares = np.zeros(len(sums))
    squares[row] = np.add.reduceat(model.weights[places] ** 2, first)
    edges = np.append(first, len(places))
    known = places < len(model.vocabulary)
    before = np.concatenate([[0], np.cumsum(known)])
    places = places[known]
    edges = before[edges]
    counts = np.diff(edges)
    for begin in range(0, len(counts), 2048):
        part = slice(begin, begin + 2048)
        total = np.zeros((len(counts[part]), sums.shape[1]), np.float32)
        # The k-th known word of every block at once; far faster than one sum per block.
        for k in range(int(counts[part].max())):
            more = np.flatnonzero(counts[part] > k)
            total[more] += model.basis[places[edges[:-1][part][more] + k]]
        sums[row[part]] = total
    least = LEAST_COSINE * (model.latent**2).sum(1)
    stretch, square = sums, squares
    for length in range(2, longest + 1):
        stretch, square = stretch[:-1] + sums[length - 1 :], square[:-1] + squares[length - 1 :]
        asked = np.flatnonzero(lengths == length)
        if not len(asked):
            continue
        # Cauchy-Schwarz: stretches that hardly lie in the latent space cannot come near any passage.
        bound = LEAST_COSINE * least[asked].min()
        live = np.flatnonzero(np.einsum("ij,ij->i", stretch, stretch) >= bound * np.maximum(square, 1e-9))
        for begin in range(0, len(live), 8192):
            part = live[begin : begin + 8192]
            near = stretch[part] @ model.latent[asked].T >= least[asked] * np.sqrt(square[part])[:, None]
            at, passage = np.nonzero(near)
            block = np.minimum(np.searchsorted(row, part[at]), len(row) - 1)
            filled = row[block] == part[at]
            block, passage = block[filled], asked[passage[filled]]
            ends = np.minimum(first[block] + length * STRIDE, words.offsets[text[block] + 1])
            yield from zip(text[block].tolist(), first[block].tolist(), ends.tolist(), passage.tolist(), strict=True)


def common_length(masks: dict[int, int], words: list[int]) -> int:
    """The length of the longest common subsequence of ``words`` and the sequence whose places ``masks`` gives as bits."""
    row = 0
    for word in words:
        here = masks.get(word)
        if here:
            # Each set bit of `row` is a place where the subsequence grows by one (bit-parallel dynamic programming).
            joined = row | here
            row = joined & ~(joined - ((row << 1) | 1))
    return row.bit_count()


def places_as_bits(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def short_leaks(words: Words, hashes: np.ndarray, model: LeakModel) -> Iterator[tuple[int, int, int, int]]:
    """(text, first word, end, item_id) of the short items that stand in a text, with their answer near by."""
    for length, items in model.short.items():
        windows = window_hashes(hashes, length)
        hits = np.flatnonzero(np.isin(windows, np.array(list(items), np.uint64)))
        texts = np.searchsorted(words.offsets, hits, side="right") - 1
        inside = hits + length <= words.offsets[texts + 1]
        for text, start in zip(texts[inside].tolist(), hits[inside].tolist(), strict=True):
            for item in items[int(windows[start])]:
                first, end = start, start + length
                if item.answer_words:
                    reach = PASSAGE + item.answer_words
                    low, high = max(start - reach, int(words.offsets[text])), min(end + reach, int(words.offsets[text + 1]))
                    at = np.flatnonzero(window_hashes(hashes[low:high], item.answer_words) == np.uint64(item.answer))
                    if not len(at):
                        continue
                    first, end = min(first, low + int(at[0])), max(end, low + int(at[0]) + item.answer_words)
                yield text, first, end, item.item_id


def text_leaks(words: Words, model: LeakModel, masks: list[list[dict[int, int]]]) -> list[dict[int, tuple]]:
    """Per text, the best leak of each item: (item_id, share, first word, end)."""
    hashes = words.hashes()
    found: list[dict[int, tuple]] = [{} for _ in range(len(words.offsets) - 1)]
    for text, start, end, item_id in short_leaks(words, hashes, model):
        base = int(words.offsets[text])
        found[text].setdefault(item_id, (item_id, 1.0, start - base, end - base))
    if not model.passages:
        return found
    places = word_places(hashes, model.vocabulary)
    # Only words of the vocabulary can be part of a passage or an answer.
    known = np.flatnonzero(places < len(model.vocabulary))
    before = np.searchsorted(known, np.arange(0, len(places) + 1))
    tokens = places[known]
    for text, start, end, place in near_passages(words, places, model):
        passage = model.passages[place]
        stretch = tokens[before[start] : before[end]].tolist()
        bits = masks[place][0]
        if sum(bits[word].bit_count() for word in bits.keys() & set(stretch)) < PARTIAL * len(passage.words):
            continue  # too few words in common, in whatever order
        share = common_length(bits, stretch) / len(passage.words)
        if PARTIAL <= share < VERBATIM:
            size = end - start
            start, end = max(start - size, int(words.offsets[text])), min(end + size, int(words.offsets[text + 1]))
            stretch = tokens[before[start] : before[end]].tolist()
            share = common_length(bits, stretch) / len(passage.words)
        if share < PARAPHRASE:
            continue
        answers = zip(masks[place][1:], passage.answers, strict=True)
        if share < VERBATIM and not any(common_length(mask, stretch) >= VERBATIM * len(answer) for mask, answer in answers):
            continue
        if share > found[text].get(passage.item_id, (0, 0.0))[1]:
            base = int(words.offsets[text])
            found[text][passage.item_id] = (passage.item_id, share, start - base, end - base)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with the column ``leaks``, an array that is empty for clean documents.

    Each leak names the ``item_id`` of ``benchmark`` (item_id, text, and
    optionally answer), the ``share`` of its passage found, and the stretch of
    words (``first_word`` to ``end_word``) that holds it. Characters of scripts
    without spaces count as words. Every item that has words is searched for,
    even a single word: a benchmark should hold nothing shorter than what must
    not be in a document. NULL texts are clean. A large benchmark takes several passes over the documents.
    """
    kept = [c for c in docs.columns if c != "leaks"]
    docs = docs.select(*kept)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    leak = pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())])
    added = T.StructType.fromDDL("leaks array<struct<item_id:long,share:double,first_word:int,end_word:int>>")
    searched = docs.withColumn("leaks", F.array().cast(added["leaks"].dataType))
    at = kept.index("text")
    for k in range(passes):
        model = learn_leaks(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow())
        if model is None:
            continue
        shared = sent(docs, model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model = pickle.loads(shared.value)
            masks = [[places_as_bits(model.placed(part)) for part in (p.words, *p.answers)] for p in model.passages]
            for batch in batches:
                found = [list(x.values()) for words in read_words(batch.column(at)) for x in text_leaks(words, model, masks)]
                before = batch.column(len(kept)).to_pylist()
                leaks = [[*map(lambda x: tuple(x.values()), old), *new] for old, new in zip(before, found)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, pa.list_(leak))], batch.schema.names)

        searched = searched.mapInArrow(run, T.StructType(docs.schema.fields + added.fields))
    return searched


def run_find_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document leaks, among all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return leaks.select("doc_id", F.inline("leaks"))
