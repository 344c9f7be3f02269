"""The operators applied to the tables of a data folder, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import (
    decontamination,
    html_text,
    language_model,
    near_duplicates,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    repeated_lines,
    repeated_text,
    token_counts,
    url_filter,
)
from wxframe.llm.tokens import tokenizer_path
from wxframe.sources.tables import read_input

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict of every document, with cutoffs per language."""
    labels = read_input(spark, data_dir, "labels")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return quality_rules.judge_quality(read_input(spark, data_dir, "documents"), good)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page URL.

    The last number in a page's path names the document it shows; its label says
    whether the URL counts as blocked when rules are mined.
    """
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    labels = read_input(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    shown = F.expr("try_cast(regexp_extract(url, '://[^/?#]*[^?#]*/([0-9]+)', 1) as bigint)")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id")
    judged = url_filter.filter_urls(pages, labelled, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with those over 512 tokens marked."""
    return token_counts.count_tokens(read_input(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_input(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, comments and other extras."""
    return html_text.extract_text(read_input(spark, data_dir, "pages"))


def graded_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Expected grade of every document: toxic, poor or good; only good ones are kept."""
    documents = read_input(spark, data_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = read_input(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    model = quality_classifier.fit_model(documents.join(labels, "doc_id").select("text", "grade"))
    return quality_classifier.grade_documents(documents if docs is None else docs, model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and survivor of every document whose 4-word shingles overlap by 80 % or more."""
    return near_duplicates.group_near_duplicates(read_input(spark, data_dir, "documents"), size=4)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth is held out of training by its id's checksum."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return language_model.score_texts(read_input(spark, data_dir, "documents"), held_out)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere in strings of 200 bytes, and a hash of the rest."""
    return repeated_text.report_repeats(read_input(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its number of edits."""
    return decontamination.find_passages(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose parts occur together most above chance."""
    return phrases.find_phrases(read_input(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to an earlier one, and a hash of the rest."""
    return repeated_lines.report_shared_lines(read_input(spark, data_dir, "documents"))
