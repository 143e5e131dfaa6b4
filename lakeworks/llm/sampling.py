"""Bounded training samples and the n-grams that tell two kinds of text apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.grams import GramTable, gram_hashes, row_groups

# Standard errors by which an n-gram's frequencies must differ to count as telling.
SURE = 4.0


def chosen(id_column: str, share: float, seed: int) -> Column:
    """Whether a row is in a sample of ``share`` of all rows, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1_000_000)) < F.lit(int(min(share, 1.0) * 1_000_000))


def telling_grams(sample: DataFrame, text_column: str, kinds: tuple[str, str], sizes: tuple[int, ...], count: int,
                  prepare: Callable[[pa.Array], pa.Array], least_ratio: float | None = None) -> GramTable:
    """The ``count`` n-grams whose document frequency differs most between two kinds.

    ``kinds`` names two boolean columns.  With ``least_ratio``, only n-grams
    that many times as frequent in the first kind count.  Frequencies are counted on the
    executors; the driver gets the chosen n-grams only.
    """
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << GramTable.BITS), np.int64)
        for batch in batches:
            for part in row_groups(batch, 0):
                flags = [part.column(k).to_numpy(zero_copy_only=False).astype(bool) for k in (1, 2)]
                pairs = [np.unique((rows << GramTable.BITS) | GramTable.buckets(hashes))
                         for rows, hashes in gram_hashes(prepare(part.column(0)), sizes)]
                if not pairs:
                    continue
                pairs = np.unique(np.concatenate(pairs))
                for total, flag in zip(totals, flags):
                    own = pairs[flag[pairs >> GramTable.BITS]] & ((1 << GramTable.BITS) - 1)
                    total += np.bincount(own, minlength=len(total))
        used = np.flatnonzero(totals.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)],
                                         ["bucket", "a", "b"])

    rows = sample.agg(*(F.coalesce(F.sum(F.col(k).cast("long")), F.lit(0)).alias(k) for k in kinds)).first()
    counts = (sample.select(text_column, *kinds)
                    .mapInArrow(count_documents, "bucket long, a long, b long")
                    .groupBy("bucket").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    rate_a = (F.col("a") + 0.5) / F.lit(rows[0] + 1.0)
    rate_b = (F.col("b") + 0.5) / F.lit(rows[1] + 1.0)
    gain = (rate_a - rate_b) * F.log(rate_a / rate_b)
    pooled = F.greatest(rate_a, rate_b) if least_ratio is None else rate_b
    error = F.sqrt(pooled * (1 - F.least(pooled, F.lit(0.999))) * F.lit(1 / (rows[0] + 1.0) + 1 / (rows[1] + 1.0)))
    counts = counts.where(F.abs(rate_a - rate_b) > SURE * error)
    if least_ratio is not None:
        counts = counts.where(rate_a >= least_ratio * rate_b)
    best = counts.orderBy(F.desc(gain), "bucket").limit(count).select("bucket").collect()
    return GramTable(np.array(sorted(r["bucket"] for r in best), np.int64), sizes)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(z, np.float64) / 2))


class Adam:
    """Gradient steps with running moments, for the small models fitted here."""

    def __init__(self, size: int, rate: float):
        self.rate, self.n = rate, 0
        self.mean, self.square = np.zeros(size), np.zeros(size)

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        self.n += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient ** 2
        return weights - self.rate * (self.mean / (1 - 0.9 ** self.n)) / (
            np.sqrt(self.square / (1 - 0.999 ** self.n)) + 1e-8)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3,
                 rounds: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression, the intercept last."""
    x = np.c_[x, np.ones(len(x))].astype(np.float32)
    weight = np.ones(len(x)) if weight is None else weight
    weights, adam = np.zeros(x.shape[1]), Adam(x.shape[1], rate)
    for _ in range(rounds if len(x) else 0):
        slope = weight * (sigmoid(x @ weights.astype(np.float32)) - y)
        gradient = slope.astype(np.float32) @ x / weight.sum()
        gradient[:-1] += penalty * weights[:-1]
        weights = adam.step(weights, gradient)
    return weights
