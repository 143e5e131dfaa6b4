"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.decontamination import find_passages
from lakeworks.llm.exact_duplicates import exact_duplicates
from lakeworks.llm.language import identify_languages
from lakeworks.llm.main_text import extract_main_text
from lakeworks.llm.packing import pack_documents
from lakeworks.llm.quality import quality_scores
from lakeworks.llm.repeats import remove_repeats
from lakeworks.llm.search import rank_documents
from lakeworks.llm.sharding import assign_shards, even_tree, with_new_shard
from lakeworks.llm.simhash import near_duplicates
from lakeworks.llm.toxicity import toxicity_scores
from lakeworks.llm.urls import UrlRule, filter_urls
from lakeworks.llm.vector_codes import compress_vectors
from lakeworks.sources.tables import read_table


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which one of each group stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, word_tokenizer(tokenizer_dir))


def hash_fold(column: str, folds: int) -> Column:
    """Fold number of an id: CRC-32 of its text modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fourth of the labels is held out to measure it."""
    fold = hash_fold("doc_id", 4)
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "labels"), learn_from=fold != 2)
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the labels is held out to measure it."""
    fold = hash_fold("doc_id", 3)
    found = identify_languages(read_table(spark, tables_dir, "documents"), learn_from=fold != 1)
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")


PAGE_RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"),
              UrlRule("block", "example.org", "/en/1"), UrlRule("allow", "com", "/fr/"),
              UrlRule("block", "com", "/de/")]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages to crawl text from, by their URL alone."""
    return filter_urls(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fourth of the labels is held out to measure it."""
    fold = hash_fold("doc_id", 4)
    scores = quality_scores(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "labels"), learn_from=fold != 2)
    return scores.withColumn("held_out", fold == 2)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, and which."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))  # a cut may split a character


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight entry numbers, with what that loses."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 24, and with one more."""
    tree = even_tree(24)
    return assign_shards(read_table(spark, tables_dir, "documents"), tree, with_new_shard(tree))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
