"""Language-model scores of documents from a class-based bigram model.

Every word of the training texts belongs to a class. The probability of a text
multiplies, for each word, the probability of its class after the class before
(transition) and of the word within its class (emission). Exchange clustering
chooses the classes: words move to the class that raises the likelihood of the
training texts most. It starts with the most frequent words, which move one by
one, and with all others grouped by their endings. Then, in rounds over all
texts, each word of the corpus moves on its own, by the classes around it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.language_id import in_training
from orderstar.llm.storage import sent, stored
from orderstar.llm.words import LOWER, Words, column_words

CLASSES = 48
#: Rounds in which every word of the corpus may move.
ROUNDS = 2
#: How many occurrences of its own outweigh what is known of a word's ending.
ENDING_WEIGHT = 2.0
#: Words that move one by one at the start.
SINGLE_WORDS = 384
#: Groups of the other words at the start, by their last two bytes; unseen words keep to them.
ENDINGS = 128
ITEMS = SINGLE_WORDS + ENDINGS + 1
#: The end of a text is an item and has a class of its own; both also stand before its first word.
END = ITEMS - 1
END_CLASS = CLASSES - 1
#: Stands for the class before or after a word where a row tells only of its other side.
UNTOLD = CLASSES
SIDES = CLASSES + 1
#: Counts and classes of this many frequent words travel to every executor; those of all others are joined. Scores don't depend on it.
SHARED_COUNTS = 1 << 19
#: The hash that stands for the end of a text.
END_HASH = np.uint64(1)


def word_items(words: Words, hashes: np.ndarray, singles: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The clustering item of each word; ``singles`` are the sorted hashes of the single words, ``places`` their items."""
    last = LOWER[words.data[words.ends - 1]].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, LOWER[words.data[words.ends - 2]].astype(np.int64), 0)
    items = SINGLE_WORDS + (last * 31 + before * 7 + (last ^ before) * 3) % ENDINGS
    if len(singles):
        at = np.minimum(np.searchsorted(singles, hashes), len(singles) - 1)
        items = np.where(singles[at] == hashes, places[at], items)
    return items


def with_ends(values: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """``values`` with ``end`` after the last word of each text."""
    return np.insert(values, offsets[1:], np.array(end, values.dtype))


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct key stands, and how often the key occurs."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    return order[first], np.diff(np.append(first, len(keys)))


def token_counts(docs: DataFrame) -> DataFrame:
    """(word hash, its count, item of its ending) over ``docs``; the end of each text is a token too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column(0)):
                hashes = words.hashes(lower=True)
                items = word_items(words, hashes, np.empty(0, np.uint64), np.empty(0, np.int64))
                hashes = with_ends(hashes, words.offsets, END_HASH)
                first, n = tally(hashes)
                endings = with_ends(items, words.offsets, END)[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(n), pa.array(endings.astype(np.int32))], ["word", "n", "item"]
                )

    return (
        docs.select("text")
        .mapInArrow(count, "word long, n long, item int")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.min("item").alias("item"))
    )


def follower_counts(docs: DataFrame, singles: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often each item follows each other one in ``docs``: (before, after)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ITEMS * ITEMS, np.int64)
        for batch in batches:
            for words in column_words(batch.column(0)):
                after = with_ends(word_items(words, words.hashes(lower=True), singles, places), words.offsets, END)
                before = np.concatenate([[END], after[:-1]])
                total += np.bincount(before * ITEMS + after, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(ITEMS * ITEMS)
    table[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return table.reshape(ITEMS, ITEMS)


def exchange_clusters(follows: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """A class for each item, chosen to raise the likelihood of the class bigrams.

    The most frequent items start in classes of their own. Then each item in
    turn moves to the class that gains most, until nothing moves or ``rounds``
    are over. The end of a text keeps the last class to itself.
    """
    n = len(follows)
    totals = follows.sum(0) + follows.sum(1)
    order = [int(w) for w in np.argsort(-totals, kind="stable") if w != n - 1 and totals[w] > 0]
    member = np.arange(n) % (classes - 1)
    member[order] = np.arange(len(order)) % (classes - 1)
    member[n - 1] = classes - 1
    belongs = np.eye(classes)[member]
    pairs = belongs.T @ follows @ belongs

    def entropy(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(rounds):
        moved = 0
        for word in order:
            own = member[word]
            itself = follows[word, word]
            ahead = follows[word] @ belongs
            back = follows[:, word] @ belongs
            ahead[own] -= itself
            back[own] -= itself
            pairs[own] -= ahead
            pairs[:, own] -= back
            pairs[own, own] -= itself
            # The change of sum(n log n) over class pairs, less that over classes, for each class to join.
            rows = (entropy(pairs + ahead) - entropy(pairs)).sum(1)
            columns = (entropy(pairs + back[:, None]) - entropy(pairs)).sum(0)
            corner = np.diag(pairs)
            both = entropy(corner + ahead + back + itself) - entropy(corner + ahead) - entropy(corner + back) + entropy(corner)
            left, right = pairs.sum(1), pairs.sum(0)
            gain = rows + columns + both
            gain -= entropy(left + back + ahead.sum() + itself) - entropy(left + back)
            gain -= entropy(right + ahead + back.sum() + itself) - entropy(right + ahead)
            gain[classes - 1] = -np.inf
            best = int(gain.argmax())
            best = own if gain[best] <= gain[own] + 1e-9 else best
            pairs[best] += ahead
            pairs[:, best] += back
            pairs[best, best] += itself
            belongs[word] = np.arange(classes) == best
            member[word] = best
            moved += best != own
        if not moved:
            break
    return member


@dataclass
class ClassModel:
    """What scoring needs on every executor; its size does not grow with the corpus."""

    words: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray
    classes: np.ndarray  # of each frequent word
    contexts: np.ndarray  # the class that each frequent word has for the word after it
    ending_classes: np.ndarray  # both again, for other words by their endings
    ending_contexts: np.ndarray
    moves: np.ndarray  # log10 probability of (class before, class after), less that of a class's words: tokens + distinct words + 1
    tokens: int = 0
    distinct: int = 0

    def look_up(self, words: Words) -> tuple[np.ndarray, ...]:
        """Hash, ending, count, class and class before of each token; the end of each text is a token too."""
        plain = words.hashes(lower=True)
        endings = word_items(words, plain, np.empty(0, np.uint64), np.empty(0, np.int64)) - SINGLE_WORDS
        hashes, endings = with_ends(plain, words.offsets, END_HASH), with_ends(endings, words.offsets, ENDINGS)
        counts = np.zeros(len(hashes), np.int64)
        classes, contexts = self.ending_classes[endings], self.ending_contexts[endings]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            counts = np.where(known, self.counts[at], 0)
            classes = np.where(known, self.classes[at], classes)
            contexts = np.where(known, self.contexts[at], contexts)
        return hashes, endings, counts, classes, np.concatenate([[END_CLASS], contexts])


def word_surroundings(docs: DataFrame, model: ClassModel, fixed: np.ndarray, joined: DataFrame | None) -> DataFrame:
    """(word, code, n): how often each word of ``docs`` stands between which classes, in any number of rows a word.

    ``joined`` has the (word, class) of the words that ``model`` does not carry;
    without it, the model tells the class of every word. Words in ``fixed``,
    which no longer move, only tell the class before.
    """
    shared = sent(docs, (model, fixed, joined is not None))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, fixed, some_joined = pickle.loads(shared.value)
        settled, fixed_endings = np.zeros(len(fixed) * SIDES, np.int64), np.zeros(len(fixed), np.int64)

        def rows(hashes: np.ndarray, endings: np.ndarray, sides: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            codes = (endings * SIDES**2 + sides).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(codes), pa.array(n)], ["word", "code", "n"])

        for batch in batches:
            for words in column_words(batch.column(0)):
                hashes, endings, counts, _, contexts = model.look_up(words)
                if some_joined:
                    contexts[1:][is_open(hashes, counts)] = UNTOLD
                before, after = contexts[:-1], np.append(contexts[2:], END_CLASS)
                at = np.minimum(np.searchsorted(fixed, hashes), len(fixed) - 1)
                stays = fixed[at] == hashes
                settled += np.bincount(at[stays] * SIDES + before[stays], minlength=len(settled))
                fixed_endings[at[stays]] = endings[stays]
                hashes, endings, sides = hashes[~stays], endings[~stays], (before * SIDES + after)[~stays]
                first, n = tally(hashes ^ (sides.astype(np.uint64) << np.uint64(40)))
                yield rows(hashes[first], endings[first], sides[first], n)
        cells = np.flatnonzero(settled)
        at, before = np.divmod(cells, SIDES)
        yield rows(fixed[at], fixed_endings[at], before * SIDES + UNTOLD, settled[cells])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, fixed, _ = pickle.loads(shared.value)
        for batch in batches:
            for words in column_words(batch.column(0)):
                hashes, _, counts, _, _ = model.look_up(words)
                places = np.flatnonzero(is_open(hashes, counts))
                # The end of a text is never open, so a word follows within the array, and what stands before the first is one.
                earlier = places[places > 0]
                earlier = earlier[~np.isin(hashes[earlier - 1], fixed)]
                beside = np.concatenate([hashes[places + 1], hashes[earlier - 1]])
                columns = [hashes[np.concatenate([places, earlier])].view(np.int64), beside.view(np.int64), np.arange(len(beside)) < len(places)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "beside", "follows"])

    texts = docs.select("text")
    found = texts.mapInArrow(count, "word long, code int, n long")
    if joined is None:
        return found
    sides = F.when(F.col("follows"), F.col("class") * SIDES + UNTOLD).otherwise(F.col("class") + UNTOLD * SIDES)
    others = texts.mapInArrow(neighbours, "word long, beside long, follows boolean").join(joined, "word")
    # Summed first, so that no task gathers all rows of a frequent word.
    others = others.groupBy(F.col("beside").alias("word"), sides.cast("int").alias("code")).agg(F.count("*").alias("n"))
    return found.union(others)


def is_open(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which tokens are words that the model does not carry."""
    return (counts == 0) & (hashes != END_HASH)


def move_words(around: DataFrame, pairs: np.ndarray, leanings: np.ndarray, fixed: np.ndarray, places: np.ndarray) -> DataFrame:
    """The class in which each word of ``around`` adds most to the likelihood: (word, n, ending, class).

    ``pairs`` counts (class before, class after) so far, ``leanings`` is what
    each ending adds to each class, and the words ``fixed`` stay in the classes
    ``places``. Rows without a word hold the new pair counts: n times, a word
    of ``class`` followed the class in ``ending``.
    """
    weights = np.zeros((2 * SIDES, CLASSES))
    weights[:CLASSES], weights[SIDES : SIDES + CLASSES] = class_gains(pairs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "n", "ending", "class"]
        total = np.zeros((CLASSES, CLASSES))
        # The last word so far, which may go on in the next batch: how often which classes stand before and after it.
        words, endings, sides = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 2 * SIDES))
        for batch in chain(batches, [None]):
            done = len(words)
            if batch is not None:
                if not batch.num_rows:
                    continue
                codes, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
                every = np.append(words, batch.column(0).to_numpy())
                first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
                owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(every))))[len(words) :] * 2 * SIDES
                cells = np.concatenate([owner + codes // SIDES % SIDES, owner + SIDES + codes % SIDES])
                counted = np.bincount(cells, weights=np.tile(n, 2), minlength=len(first) * 2 * SIDES).reshape(-1, 2 * SIDES)
                counted[: len(words)] += sides
                endings = np.maximum.reduceat(np.append(endings, codes // SIDES**2), first)
                words, sides, done = every[first], counted, len(first) - 1
            gains = sides[:done] @ weights + leanings[endings[:done]]
            gains[:, END_CLASS] = -np.inf
            hashes = words[:done].view(np.uint64)
            at = np.minimum(np.searchsorted(fixed, hashes), len(fixed) - 1)
            classes = np.where(fixed[at] == hashes, places[at], gains.argmax(1))
            before = sides[:done, :CLASSES]
            total += before.T @ np.eye(CLASSES)[classes]
            columns = [words[:done], before.sum(1).astype(np.int64), endings[:done].astype(np.int32), classes.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
            words, endings, sides = words[done:], endings[done:], sides[done:]
        before, after = np.nonzero(total)
        columns = [pa.array(total[before, after].astype(np.int64)), pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(before), pa.int64()), *columns], names)

    return around.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, n long, ending int, class int")


def class_gains(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a word adds to the log-likelihood per occurrence, by (class before it, own class) and (class after it, own class)."""
    smooth = pairs + 0.1
    return np.log(smooth) - np.log(smooth.sum(0)), np.log(smooth.T) - np.log(smooth.sum(1))


def learn_classes(docs: DataFrame, rounds: int = ROUNDS) -> tuple[ClassModel, DataFrame]:
    """The model of ``docs`` (text), and the (word, n, class, context) of the words it does not carry."""
    counts = stored(token_counts(docs), "counts")
    totals = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()

    single_rows = counts.where(F.col("word") != int(END_HASH)).orderBy(F.desc("n"), "word").limit(SINGLE_WORDS)
    singles = single_rows.toArrow().column("word").to_numpy()

    # The frequent words are the single ones, and those from the lowest step of counts on that keeps them within SHARED_COUNTS.
    step = F.floor(F.log2("n") * 8)
    least, rows = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        rows += row["count"]
        if rows > SHARED_COUNTS:
            least = row["step"] + 1
            break
    carried = (step >= least) | F.col("word").isin([int(END_HASH), *singles.tolist()])
    frequent = counts.where(carried).toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    sort = np.argsort(words)
    words, n, items = words[sort], frequent.column("n").to_numpy()[sort], frequent.column("item").to_numpy()[sort].astype(np.int64)

    # The start: exchange of single words and endings.
    chosen = np.searchsorted(words, np.sort(singles.view(np.uint64)))
    items[chosen] = np.arange(len(chosen))
    follows = follower_counts(docs, words[chosen], np.arange(len(chosen)))
    members = exchange_clusters(follows)
    belongs = np.eye(CLASSES)[members]
    pairs = belongs.T @ follows @ belongs
    before, after = class_gains(pairs)
    gains = (follows.T @ belongs @ before + follows @ belongs @ after)[SINGLE_WORDS:]
    leanings = ENDING_WEIGHT * gains / np.maximum(follows.sum(0)[SINGLE_WORDS:, None], 1)
    fixed = np.append(END_HASH, words[chosen])
    places = np.append(END_CLASS, members[: len(chosen)])
    order = np.argsort(fixed)
    fixed, places = fixed[order], places[order]

    endings = members[SINGLE_WORDS:]
    model = ClassModel(
        words, n, members[items], members[items], endings, endings, np.zeros((CLASSES, CLASSES)), totals["tokens"] or 0, totals["distinct"]
    )
    joined, contexts = None, None
    for _ in range(rounds):
        # The classes of the round before are those that later words follow.
        model.contexts, model.ending_contexts, contexts = model.classes, model.ending_classes, joined
        moved = stored(move_words(word_surroundings(docs, model, fixed, contexts), pairs, leanings, fixed, places), "classes")
        pairs = np.zeros((CLASSES, CLASSES))
        for row in moved.where("word is null").groupBy("ending", "class").agg(F.sum("n").alias("n")).collect():
            pairs[row["ending"], row["class"]] = row["n"]
        moved = moved.where("word is not null")
        found = moved.where(carried).select("word", "class").toArrow()
        model.classes = np.zeros(len(words), np.int64)
        model.classes[np.searchsorted(words, found.column("word").to_numpy().view(np.uint64))] = found.column("class").to_numpy()
        distinct = np.zeros((ENDINGS + 1, CLASSES))
        for row in moved.groupBy("ending", "class").count().collect():
            distinct[row["ending"], row["class"]] = row["count"]
        model.ending_classes = np.where(distinct.any(1), distinct.argmax(1), endings)
        joined = moved.where(~carried).select("word", "class")
    moves = (pairs + 0.1) / (pairs.sum(1, keepdims=True) + 0.1 * CLASSES)
    model.moves = np.log10(moves) - np.log10(pairs.sum(0) + distinct.sum(0) + 1)
    rare = moved.where(~carried)
    if contexts is None:
        context = F.get(F.lit(model.ending_contexts), F.col("ending"))
        return model, rare.select("word", "n", "class", context.cast("int").alias("context"))
    return model, stored(rare.select("word", "n", "class").join(contexts.withColumnRenamed("class", "context"), "word"), "rare_words")


def score_documents(docs: DataFrame, model: ClassModel, rare_words: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the text under the class model,
    ``base_score`` that under single-word counts. NULL counts as an empty
    text, which still has its end as a token.
    """
    shared = sent(docs, model)

    def known_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = pickle.loads(shared.value)
        for batch in batches:
            for words in column_words(batch.column(1)):
                n = len(words.offsets) - 1
                hashes, _, count, classes, contexts = m.look_up(words)
                sizes = np.diff(words.offsets) + 1
                owner = np.repeat(np.arange(n), sizes)
                unknown = is_open(hashes, count)
                # Moves from and to words that the model doesn't carry are added when their classes are known.
                told = ~(unknown | np.append(False, unknown[:-1]))
                open_ = np.flatnonzero(unknown)
                edges = pa.array(np.searchsorted(owner[open_], np.arange(n + 1)).astype(np.int32))
                around = ((contexts[open_] * CLASSES + classes[open_]) * CLASSES + contexts[open_ + 1]) * CLASSES + classes[open_ + 1]
                lists = [hashes[open_].view(np.int64), open_.astype(np.int32), around.astype(np.int32)]
                ids = batch.column(0).slice(words.rows.start, n)
                total = lambda values: pa.array(np.bincount(owner, weights=values, minlength=n))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(np.bincount(owner, weights=count > 0, minlength=n).astype(np.int64)),
                     total(np.log10(count + 1)), total(np.where(told, m.moves[contexts[:-1], classes], 0)),
                     *(pa.ListArray.from_arrays(edges, pa.array(values)) for values in lists)],
                    ["doc_id", "n_tokens", "n_known", "log_counts", "log_classes", "rare", "places", "around"],
                )

    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, rare array<long>, places array<int>, around array<int>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(known_part, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # Words that no training text has keep to the classes of their ending.
    part = lambda place: F.floor(F.col("around") / CLASSES**place).cast("int") % CLASSES
    moves = F.lit(model.moves.ravel())
    move = lambda before, after: F.get(moves, before * CLASSES + after)
    in_text = Window.partitionBy("row").orderBy("place")
    after_open = F.lag("place").over(in_text) == F.col("place") - 1
    before_open = F.lead("place").over(in_text) == F.col("place") + 1
    found = (
        scored.select("row", F.inline(F.arrays_zip("rare", "places", "around")).alias("word", "place", "around"))
        .join(rare_words, "word", "left")
        .select("row", "place", "n", "around", F.coalesce("class", part(2)).alias("class"), F.coalesce("context", part(1)).alias("context"))
        .withColumn("before", F.when(after_open, F.lag("context").over(in_text)).otherwise(part(3)))
        .withColumn("last", ~F.coalesce(before_open, F.lit(False)))
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("more_counts"),
            F.sum(move(F.col("before"), F.col("class")) + F.when(F.col("last"), move(F.col("context"), part(0))).otherwise(0.0)).alias("more_classes"),
        )
    )
    logs = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    return scored.drop("rare", "places", "around").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (logs + F.col("log_classes") + F.coalesce("more_classes", F.lit(0.0))).alias("score"),
    )


def run_score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    training = in_training(F.col("doc_id"), 7, 2)
    model, rare_words = learn_classes(docs.where(training))
    return score_documents(docs, model, rare_words).select(
        "doc_id",
        (~training).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
