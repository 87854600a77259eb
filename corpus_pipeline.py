"""Turns a table of documents into training sequences.

Each stage takes the session, the documents that the stage before left, and
the folder of the source tables. Between stages the documents are written as
Parquet, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.decontamination import find_leaks
from orderstar.llm.language_id import UNKNOWN, identify_languages, learn_languages
from orderstar.llm.packing import pack, word_lengths
from orderstar.llm.simhash import near_duplicates
from orderstar.llm.storage import set_aside, stored
from orderstar.llm.substring_dedup import remove_repeats

#: Documents that a Python worker gets at once. Texts are long, so Spark's usual 10,000 would fill much memory.
BATCH_ROWS = 2500


def bound_batches(spark: SparkSession) -> None:
    """Lets the session send at most BATCH_ROWS rows to a Python worker at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "10000")) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def keep_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents written in one or more of the languages that the table names; a missing ``lang`` becomes the main one.

    Texts that are NULL or have no letters go. If no document names its
    language, all others stay.
    """
    bound_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, given = set_aside(docs, ["lang_pred", "score", "spans"])
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(given)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-copies, once.

    Documents without a doc_id stay, and so do different texts that share one.
    """
    bound_batches(spark)
    groups = near_duplicates(docs, shingle=3, max_bits=2)
    first = stored(groups.where("doc_id = component_id").select("doc_id").distinct(), "first_copies")
    docs, given = set_aside(docs, ["text_key"])
    kept = docs.join(first, "doc_id", "left_semi").withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
    return kept.drop("text_key").unionByName(docs.where("doc_id is null")).select(given)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing is left go."""
    bound_batches(spark)
    docs, given = set_aside(docs, ["n_words", "n_removed"])
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(given)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    bound_batches(spark)
    docs, given = set_aside(docs, ["leaks"])
    found = find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(given)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences: which part of which document goes into which."""
    bound_batches(spark)
    return pack(word_lengths(docs))


STAGES = [
    ("language", keep_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
