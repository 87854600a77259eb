"""Groups of spelling variants, found by sorting the rotations of all words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Each word gets an end mark and is rotated so that every letter
comes last once: ``worde$`` without its last letter ``e`` gives the prefix
``$word``, and for an ``r`` in the middle ``de$wo``. Words that differ in one
replaced letter share the prefix that skips it. A word that lacks the letter
altogether has that prefix as a whole rotation. Near words therefore meet in
the group of one prefix. Only the letter after a prefix differs within a
group, so no group holds more words than there are letters, plus one.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import stored

#: Letters of Western European languages.
WORD = r"[A-Za-zÀ-ÿ]+"

# How a rotation came about: the word as a whole, without a letter, or without a letter that repeats the one before.
# Skipping either letter of a pair like "ll" gives the same word, so only the first counts as a deletion.
ROTATIONS = """
    array(
        struct(concat(substring(word, at + 1), '$', left(word, at)) AS prefix, 0 AS skips),
        struct(concat(substring(word, at + 2), '$', left(word, at)) AS prefix,
               if(at > 0 AND substring(word, at + 1, 1) = substring(word, at, 1), 2, 1) AS skips)
    )"""
NEIGHBOURS = """
    transform(members, m -> struct(m.word AS word, filter(members, o ->
        m.word <> o.word AND (m.skips > 0 AND o.skips > 0 OR m.skips + o.skips = 1)) AS near))"""


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of all words of the texts, A-Z in lower case, with that many letters and occurrences at least."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    words = runs.where(F.length("run") >= min_length).select(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of each word of ``words`` (word, n) that has near words.

    ``best`` holds the most frequent near word as (rank, word), where rank is
    its count below zero; of equally frequent ones, the first in code-point order.
    """
    places = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("at"))
    rotations = places.select("word", "n", "at", F.inline(F.expr(ROTATIONS))).where("skips = 0 OR at < length(word)")
    groups = rotations.groupBy("prefix").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "skips"))).alias("members")
    )
    found = groups.where(F.size("members") > 1).select(F.inline(F.expr(NEIGHBOURS))).where(F.size("near") > 0)
    best = F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word")))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), best.alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms`` (word, form): where following the forms ends.

    Each pass doubles the steps taken, so a few passes do for long chains.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        moved = stored(roots.join(further, "root", "left"), "roots")
        if moved.where("last IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("last", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """The usual form of every word in ``docs`` (text, ...) that has at least ``min_length`` letters and ``min_count`` uses.

    Returns ``word``; ``form``, its most frequent near word, if that occurs at
    least ``dominance`` times as often; ``root``, where following the forms
    ends (the word itself without a form); the counts ``n``, ``n_near`` (near
    words) and ``form_n``. NULL and empty texts have no words. Repeated rows
    count each time. Other columns are ignored.
    """
    words = stored(word_counts(docs, min_length, min_count), "words")
    usual = F.when(-F.col("best.rank") >= dominance * F.col("n"), F.col("best"))
    found = words.join(near_words(words), "word", "left").withColumn("usual", usual)
    found = stored(
        found.select("word", F.col("usual.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     (-F.col("usual.rank")).alias("form_n")),
        "forms",
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
