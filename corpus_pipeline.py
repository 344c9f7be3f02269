"""Prepares a training corpus from the documents table, stage by stage.

Each stage takes what the one before kept, and stores its result as Parquet below
the session's ``spark.checkpoint.dir``, so a later stage never recomputes an earlier one.
Rows are judged one by one, so a NULL or repeated doc_id loses no text.  Columns besides
doc_id and text may have any name; they stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import decontamination, near_duplicates, packing, queries, repeated_text
from wxframe.llm.tokens import tokenizer_path
from wxframe.session import run_folder
from wxframe.sources.tables import read_input


def by_row(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole rows (doc) by a key that only equal texts of one doc_id share, and the texts with that key as doc_id."""
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    return rows, docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    whole_rows = docs.select(F.struct("*").alias("doc_id"), "text")      # the classifier hands back what it gets as doc_id
    return queries.graded_documents(spark, sf_dir, whole_rows).filter("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; different texts of one doc_id are different documents."""
    rows, texts = by_row(docs)
    kept = near_duplicates.group_near_duplicates(texts).filter("kept").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 200 bytes that repeat; n_chars follows, and emptied documents go."""
    cut = repeated_text.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).filter(
        F.col("text").rlike("[^\\x20\\x09-\\x0D]")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    rows, texts = by_row(docs)
    held = decontamination.find_passages(texts, read_input(spark, sf_dir, "benchmark")).select(
        F.col("doc_id").alias("key")).distinct()
    return rows.join(held, "key", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", select_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; returns the packed pieces."""
    docs, folder = read_input(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
