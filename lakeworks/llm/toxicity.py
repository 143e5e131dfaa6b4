"""Toxicity scores learned from confirmed toxic texts and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.grams import GramTable, letters_only, row_groups
from lakeworks.llm.sampling import Adam, chosen, sigmoid, telling_grams

GRAM_BYTES = (5,)
PENALTY = 0.1
# Estimated share of toxic texts among those with an n-gram, for it to be a feature.
LEAST_SHARE = 0.3


def fit_positive_unlabelled(x: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            rounds: int = 600, rate: float = 0.02, penalty: float = PENALTY) -> np.ndarray:
    """Linear weights (intercept last) that minimise the non-negative PU risk.

    With class prior p the risk is ``p * loss(P, +) + max(0, loss(U, -) -
    p * loss(P, -))``: the toxic texts hidden in the unlabelled ones are
    taken off their loss as negatives.  That difference estimates a loss, so
    it cannot be negative; where it is, the model overfits, and the step
    goes up that term instead of down the whole.  Each step also shrinks the
    weights by a constant, which leaves few n-grams with a weight.
    """
    x = np.c_[x, np.ones(len(x))].astype(np.float32)
    p, u = x[positive], x[unlabelled]
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    if not len(p) or not len(u):
        return weights
    adam = Adam(len(weights), rate)
    for _ in range(rounds):
        w = weights.astype(np.float32)
        zp, zu = p @ w, u @ w
        # Slopes of log(1 + e^-z) and log(1 + e^z) in z are s - 1 and s.
        as_positive = prior * ((sigmoid(zp) - 1).astype(np.float32) @ p) / len(p)
        as_negative = (sigmoid(zu).astype(np.float32) @ u) / len(u) - prior * (sigmoid(zp).astype(np.float32) @ p) / len(p)
        rest = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gradient = as_positive + as_negative if rest >= 0 else -as_negative
        weights = adam.step(weights, gradient)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - rate * penalty, 0)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                    max_positive: int = 4_000, max_unlabelled: int = 8_000, features: int = 1_024,
                    threshold: float = 0.3, key_column: str | None = None) -> DataFrame:
    """``<id>, score, predicted``: how likely each text is toxic.

    ``labels`` holds 1 for confirmed toxic documents.  Only documents for
    which ``learn_from`` (a condition on the id) holds are learned from: all
    confirmed ones up to about ``max_positive``, and about
    ``max_unlabelled`` others drawn by a hash of the id, whatever their
    label.  The class prior is the labelled rows' share of toxic ones.  A
    text is described by which letter n-grams occur in it.

    Where ids may repeat, ``key_column`` names the column that stands for the
    id in the result.  Empty and null texts get the score of a text without any known n-gram.
    Without confirmed toxic rows every document scores near the prior.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    marked = labels.select(id_column, F.col(label_column).alias("_label")).where(
        learn_from & F.col("_label").isNotNull())
    n = marked.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("_label") == 1).alias("toxic")).first()
    prior = min(max((n["toxic"] + 0.5) / (n["all"] + 1.0), 0.001), 0.999)
    confirmed = (marked.where((F.col("_label") == 1) & chosen(id_column, max_positive / max(n["toxic"], 1), 1))
                       .select(id_column, F.lit(True).alias("positive")).distinct())
    total = docs.count()
    texts = docs.select(id_column, F.col(text_column).alias("text"))
    sample = stored(texts.where(learn_from)
                         .withColumn("unlabelled", chosen(id_column, max_unlabelled / max(total, 1), 2))
                         .join(F.broadcast(confirmed), id_column, "left")
                         .withColumn("positive", F.coalesce("positive", F.lit(False)))
                         .where("positive or unlabelled")
                         .dropDuplicates(["text", "positive", "unlabelled"]), "toxicity-sample")
    table = telling_grams(sample, "text", ("positive", "unlabelled"), GRAM_BYTES, features,
                          letters_only, least_ratio=LEAST_SHARE / prior)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = table.present(letters_only(batch.column(0)))
            parts = np.split(found, np.searchsorted(rows, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts[:batch.num_rows], pa.list_(pa.int64())), batch.column(1), batch.column(2)],
                ["found", "positive", "unlabelled"])

    described = (sample.select("text", "positive", "unlabelled")
                       .mapInArrow(describe, "found array<long>, positive boolean, unlabelled boolean").toPandas())
    x = np.zeros((len(described), table.count), np.float32)
    for row, found in zip(x, described["found"]):
        row[np.asarray(found, np.int64)] = 1
    weights = fit_positive_unlabelled(x, described["positive"].to_numpy(bool),
                                      described["unlabelled"].to_numpy(bool), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 1):
                rows, found = table.present(letters_only(batch.column(1)))
                z = np.bincount(rows, weights[:-1][found], batch.num_rows) + weights[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(z))], ["id", "score"])

    key = key_column or id_column
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text_column).mapInArrow(score, f"id {kind}, score double")
                .select(F.col("id").alias(key), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted")))
