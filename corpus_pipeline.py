"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on the documents
that the stage before it kept.  All but the last return documents with
their columns unchanged; the last returns the documents' places in
sequences.  Ids may be missing or repeat: documents are told apart by id
and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.decontamination import find_passages
from lakeworks.llm.exact_duplicates import exact_duplicates
from lakeworks.llm.jobs import word_tokenizer
from lakeworks.llm.packing import pack_documents
from lakeworks.llm.simhash import near_duplicates
from lakeworks.llm.toxicity import toxicity_scores
from lakeworks.sources.tables import read_table


# Name of the added key column; documents may not have a column of this name.
KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key: id and digest of the text, ordered by id."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.withColumn(KEY, F.struct("doc_id", F.unhex(digest).alias("digest")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs``, which have keys, without the keys of ``rejected``, and without the key column."""
    return docs.join(rejected.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, taught by all labels, calls toxic."""
    docs = _keyed(docs)
    scores = toxicity_scores(docs, read_table(spark, tables_dir, "labels"), key_column=KEY)
    return _without(docs, scores.where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text.

    Copies under another id than the kept one's are left out by their keys.
    Where the kept document itself was loaded more than once, its rows are
    reduced to one; only those rows' texts are shuffled for it.
    """
    key = F.struct("doc_id", F.unhex("text_sha256").alias("digest"))
    copies = (exact_duplicates(docs).where("not kept")
              .select(key.alias(KEY), F.expr("doc_id <=> keep_id").alias("loaded_again")).distinct())
    copies = stored(copies, "copied-texts")
    docs = _keyed(docs)
    again = docs.join(copies.where("loaded_again"), KEY, "left_semi").dropDuplicates([KEY])
    return _without(docs, copies).unionByName(again.drop(KEY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    docs = _keyed(docs)
    groups = near_duplicates(docs, id_column=KEY, shingle_words=3, distance=2)
    return _without(docs, groups.where(F.col(KEY) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a passage of the benchmark."""
    docs = _keyed(docs)
    return _without(docs, find_passages(docs, read_table(spark, tables_dir, "benchmark"), id_column=KEY))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 2,048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
