"""Text quality scores by co-training on a text's content and its page's metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.grams import row_groups
from lakeworks.llm.sampling import chosen, fit_logistic, sigmoid, telling_grams

GRAM_BYTES = (4,)
NAMES = 24
MEASURES = 7


def page_metadata(names: list[list[str | None]], texts: list[str]) -> np.ndarray:
    """One row per page: its names (source, language) by hash, size and layout.

    The layout measures are lengths of text, lines and words and the shares
    of capitals, digits, marks and distinct words.
    """
    out = np.zeros((len(texts), NAMES + MEASURES), np.float32)
    for k, column in enumerate(names):
        for i, name in enumerate(column):
            out[i, zlib.crc32(f"{k}={name}".encode()) % NAMES] = 1
    for i, text in enumerate(texts):
        words = text.split()
        letters = sum(map(len, words)) or 1
        data = np.frombuffer(text.encode(), np.uint8)
        capitals, digits = ((data >= a) & (data <= b) for a, b in ((65, 90), (48, 57)))
        marks = (data > 32) & (data < 127) & ~capitals & ~digits & ~((data >= 97) & (data <= 122))
        out[i, NAMES:] = (np.log1p(len(text)) / 10, np.log1p(len(text) / (text.count("\n") + 1)) / 10,
                          letters / max(len(words), 1) / 10, capitals.sum() / letters, digits.sum() / letters,
                          marks.sum() / letters, len(set(words)) / max(len(words), 1))
    # Squares let a linear model prefer a middle range.
    return np.c_[out, out[:, NAMES:] ** 2]


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = 4, share: float = 0.1,
             confident: float = 0.95) -> list[np.ndarray]:
    """One linear model per view, each taught by the other's confident guesses.

    ``labels`` holds 0, 1 or -1 for unlabelled rows.  In every round each
    view labels the unlabelled rows it is surest of, up to ``share`` of them
    and at least ``confident``, for the other view's training set.  A fifth
    of the labelled rows is kept from training to calibrate: a last
    two-parameter regression maps each view's output to a probability.
    """
    known = labels >= 0
    calibrate = known & (np.arange(len(labels)) % 5 == 0)
    own = [np.where(calibrate, -1, labels) for _ in views]
    models = []
    for n in range(rounds + 1):
        models = [fit_logistic(x[y >= 0], y[y >= 0]) for x, y in zip(views, own)]
        if n == rounds:
            break
        guesses = [sigmoid(x @ m[:-1] + m[-1]) for x, m in zip(views, models)]
        for k, guess in enumerate(guesses):
            taught = own[1 - k]
            open_rows = np.flatnonzero(~known & (taught < 0))
            for label, sure in ((1, guess[open_rows]), (0, 1 - guess[open_rows])):
                best = np.argsort(-sure, kind="stable")[:int(share * len(open_rows))]
                taught[open_rows[best[sure[best] >= confident]]] = label
    for x, m in zip(views, models):
        if len(np.unique(labels[calibrate])) == 2:
            z = x[calibrate] @ m[:-1] + m[-1]
            slope, shift = fit_logistic(z[:, None] / 10, labels[calibrate])
            if slope > 0:
                m[:] = m * slope / 10
                m[-1] += shift
    return models


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                   name_columns: tuple[str, ...] = ("source", "lang"), max_labelled: int = 4_000,
                   max_unlabelled: int = 4_000, features: int = 512, threshold: float = 0.5) -> DataFrame:
    """``<id>, score, text_score, metadata_score, predicted`` for every document.

    Models are fitted on up to about ``max_labelled`` labelled and
    ``max_unlabelled`` other documents, drawn by a hash of the id from those
    for which ``learn_from`` holds.  ``score`` averages the two calibrated
    views' log-odds.  Null and empty texts are scored like any text; null
    names are a name of their own.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    marked = labels.where(learn_from & F.col(label_column).isNotNull())
    marked = marked.where(chosen(id_column, max_labelled / max(marked.count(), 1), 3)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropDuplicates(["id"])
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       *(F.col(c).cast("string").alias(f"name_{k}") for k, c in enumerate(name_columns)))
    pool = docs.where(learn_from & chosen(id_column, max_unlabelled / max(docs.count(), 1), 4)).select(
        F.col(id_column).alias("id"), F.lit(True).alias("pool")).dropDuplicates(["id"])
    sample = stored(rows.join(F.broadcast(marked.join(pool, "id", "full")), "id")
                        .withColumn("label", F.coalesce("label", F.lit(-1)))
                        .withColumns({"good": F.col("label") == 1, "bad": F.col("label") == 0}), "quality-sample")
    plain = lambda texts: pc.fill_null(texts, "")
    table = telling_grams(sample, "text", ("good", "bad"), GRAM_BYTES, features, plain)

    def views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = plain(batch.column(1))
        content = np.zeros((len(texts), table.count), np.float32)
        content[table.present(texts)] = 1
        names = [batch.column(2 + k).to_pylist() for k in range(len(name_columns))]
        return content, page_metadata(names, texts.to_pylist())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 1):
                found = [pa.array(list(np.packbits(v > 0, axis=1)) if k == 0 else list(v), kind)
                         for k, (v, kind) in enumerate(zip(views(batch), (pa.list_(pa.uint8()), pa.list_(pa.float32()))))]
                yield pa.RecordBatch.from_arrays(
                    [found[0].cast(pa.list_(pa.int16())), found[1], batch.column(batch.num_columns - 1)],
                    ["content", "metadata", "label"])

    columns = ["id", "text", *(f"name_{k}" for k in range(len(name_columns)))]
    described = (sample.select(*columns, "label")
                       .mapInArrow(describe, "content array<short>, metadata array<float>, label int").toPandas())
    if len(described):
        content = np.unpackbits(np.stack(described["content"]).astype(np.uint8), axis=1)[:, :table.count]
        metadata = np.stack(described["metadata"])
    else:
        content, metadata = np.zeros((0, table.count)), np.zeros((0, NAMES + 2 * MEASURES))
    models = co_train([content.astype(np.float32), metadata], described["label"].to_numpy(int))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 1):
                odds = [x @ m[:-1] + m[-1] for x, m in zip(views(batch), models)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(sigmoid(z)) for z in (sum(odds) / 2, *odds))],
                    ["id", "score", "text_score", "metadata_score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (rows.select(*columns)
                .mapInArrow(score, f"id {kind}, score double, text_score double, metadata_score double")
                .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
                .withColumnRenamed("id", id_column))
