"""Language identification with one Bloom filter of language bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.grams import gram_hashes, letters_only, row_groups

GRAM_BYTES = (3, 4, 5)
UNKNOWN = "und"


class LanguageFilter:
    """A Bloom filter whose slots hold a bit for each language.

    Adding an n-gram of a language sets the language's bit in the n-gram's
    slots; the AND of an n-gram's slots is the set of all languages that
    contain it, up to false positives, whose rate is known for each language
    from the share of its bits that are set.  Each 64 languages take one
    array of masks.
    """

    def __init__(self, languages: list[str], slots_log2: int = 20, probes: int = 2):
        self.languages, self.log2, self.probes = languages, slots_log2, probes
        kind = np.uint64 if len(languages) > 8 else np.uint8
        self.masks = [np.zeros(1 << slots_log2, kind) for _ in range(0, max(len(languages), 1), 64)]
        self.rates: np.ndarray | None = None

    def _slots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for probe in range(self.probes):
            shift = np.uint64(64 - self.log2 * (probe + 1))
            yield (hashes >> shift) & np.uint64((1 << self.log2) - 1)

    def add(self, language: int, hashes: np.ndarray) -> None:
        masks = self.masks[language // 64]
        for slots in self._slots(hashes):
            masks[slots] |= masks.dtype.type(1 << language % 64)
        self.rates = None

    def contained(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The n-grams' masks, one array for each 64 languages."""
        found = None
        for slots in self._slots(hashes):
            own = [masks[slots] for masks in self.masks]
            found = own if found is None else [a & b for a, b in zip(found, own)]
        return found

    def _bits(self, masks: list[np.ndarray], language: int) -> np.ndarray:
        bit = masks[0].dtype.type
        return (masks[language // 64] >> bit(language % 64)) & bit(1)

    def false_positives(self) -> np.ndarray:
        if self.rates is None:
            self.rates = np.array([np.mean(self._bits(self.masks, k)) ** self.probes for k in range(len(self.languages))])
        return self.rates

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language contains, corrected
        for the n-grams that only seem to be contained."""
        counts = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for rows, hashes in gram_hashes(letters_only(texts), GRAM_BYTES):
            masks = self.contained(hashes)
            total += np.bincount(rows, minlength=len(texts))
            for k in range(len(self.languages)):
                counts[:, k] += np.bincount(rows, self._bits(masks, k), len(texts))
        rate = self.false_positives()
        expected = total[:, None] * rate
        return np.maximum(counts - expected, 0) / np.maximum(total[:, None] * (1 - rate), 1e-9)


def fit_language_filter(docs: DataFrame, learn_from: Column, id_column: str, text_column: str,
                        language_column: str, documents: int, grams: int) -> LanguageFilter:
    """Fill a filter with each language's most typical n-grams.

    About ``documents`` documents of each language are drawn by a hash of
    the id.  An n-gram is typical of the languages in which it is at least
    half as frequent as in the language that uses it most; each language
    adds its ``grams`` most frequent ones.
    """
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    labelled = (docs.where(learn_from & F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
                    .select(F.col(id_column).alias("id"), F.col(language_column).alias("language")))
    # Only hashes low enough to be drawn are ranked, about twice as many rows as a language needs.
    low = (2 * documents + 50) / F.col("rows")
    ids = (labelled.join(F.broadcast(labelled.groupBy("language").agg(F.count(F.lit(1)).alias("rows"))), "language")
                   .where(F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5 <= low).drop("rows")
                   .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= documents).drop("n"))
    ids = stored(ids, "language-sample")
    languages = sorted(r["language"] for r in ids.select("language").distinct().collect())
    found = LanguageFilter(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 1):
                own = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
                for rows, hashes in gram_hashes(letters_only(batch.column(1)), GRAM_BYTES):
                    for k in np.unique(own[rows]):
                        values, n = np.unique(hashes[own[rows] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(n), k)), pa.array(values.view(np.int64)), pa.array(n)],
                            ["language", "gram", "n"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = (texts.join(F.broadcast(ids), "id").select("language", "text")
                   .mapInArrow(count, "language long, gram long, n long")
                   .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("language"))
    typical = (stored(counts, "language-grams").withColumn("rate", rate)
               .withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
               .where(F.col("rate") * 2 >= F.col("most"))
               .withColumn("place", F.row_number().over(
                   Window.partitionBy("language").orderBy(F.desc("rate"), "gram")))
               .where(F.col("place") <= grams).select("language", "gram").toPandas())
    for language, own in typical.groupby("language"):
        found.add(int(language), own["gram"].to_numpy(np.int64).view(np.uint64))
    return found


def identify_languages(docs: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id",
                       text_column: str = "text", language_column: str = "lang",
                       documents: int = 2_000, grams: int = 20_000) -> DataFrame:
    """``<id>, lang_pred, score``: the language of every whole text.

    The filter is filled from rows for which ``learn_from`` (a condition on
    the id) holds and the language is known.  The language with the largest
    corrected share of a text's n-grams wins, the alphabetically first one
    of equals, and ``score`` is its part of all languages' shares.

    Null texts and texts without a letter are ``und`` with score 0, and so
    is everything when no labelled text exists.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    languages = fit_language_filter(docs, learn_from, id_column, text_column, language_column, documents, grams)
    names = np.array([*languages.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 1):
                texts = pc.fill_null(batch.column(1), "")
                letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
                shares = languages.shares(texts) if len(names) > 1 else np.zeros((len(texts), 1))
                best = np.where(letters & (len(names) > 1), shares.argmax(1), len(names) - 1)
                score = np.where(best < len(names) - 1, shares.max(1) / np.maximum(shares.sum(1), 1e-9), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, text_column)
                .mapInArrow(predict, f"id {kind}, lang_pred string, score double")
                .withColumnRenamed("id", id_column))
