"""Finding benchmark passages in training documents, edited copies included."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.grams import row_groups

SEED_WORDS = 3
# An n-gram this improbable (by its words' frequencies) is always a seed.
RARE = 1e-8
# Words of benchmark text searched for in one pass over the documents.
PASS_WORDS = 2_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
# An alignment as good as this many copied words is a quote, however long the item is.
QUOTE_WORDS = 13
# Below that, an alignment of fewer words than this may be chance, unless it has most of the item.
CHANCE_WORDS, MOST = 8, 0.6


def least_score(words: int, similarity: float) -> float:
    """The alignment score from which text counts as a copy of an item of so many words."""
    whole = MATCH * words
    return min(max(similarity * whole, min(MOST * whole, MATCH * CHANCE_WORDS)), MATCH * QUOTE_WORDS)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words (letters and digits) of all texts, and each text's first one."""
    clean = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    split = pc.ascii_split_whitespace(clean)
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    words = split.flatten()
    # Spaces at a text's ends give empty words.
    full = pc.not_equal(words, "")
    before = np.r_[0, np.cumsum(full.to_numpy(zero_copy_only=False))]
    return words.filter(full), before[offsets]


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of ``item`` in every row of ``windows``.

    One row of the score matrix is computed for all windows at once; gaps
    along a row come from a running maximum.
    """
    steps = np.arange(windows.shape[1] + 1) * -GAP
    above = np.zeros((len(windows), windows.shape[1] + 1), np.int64)
    best = np.zeros(len(windows), np.int64)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(windows == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        best = np.maximum(best, above.max(1))
    return best


class PassageIndex:
    """Numbered words and rare n-grams of a set of benchmark items."""

    def __init__(self, items: pd.DataFrame):
        """``items`` has ``item`` (any number) and ``text``."""
        words, starts = split_words(pa.array(items["text"], pa.string()))
        numbered = words.dictionary_encode()
        self.vocabulary = numbered.dictionary
        codes = numbered.indices.to_numpy().astype(np.int64) + 1
        self.items = {int(i): codes[a:b] for i, a, b in zip(items["item"], starts[:-1], starts[1:]) if b > a}
        self.seeds = self.places = None

    def codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, 0 for words that no item has."""
        words, starts = split_words(texts)
        found = pc.fill_null(pc.index_in(words, self.vocabulary), -1).to_numpy()
        return found.astype(np.int64) + 1, starts

    @staticmethod
    def grams(codes: np.ndarray, size: int) -> np.ndarray:
        """One number for every run of ``size`` words."""
        out = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
        for k in range(size):
            out = (out ^ codes[k:k + len(out)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        return out

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        """Keep each item's rare n-grams, and at least the rarer half of them.

        The rarest of all n-grams within QUOTE_WORDS words is kept as well,
        so every quote of that length has a seed.

        Rarity comes from how often the corpus uses the words, not from how
        often it has the n-gram: a passage that leaked into thousands of
        documents keeps its seeds.
        """
        chance = np.log((counts + 1.0) / (total + len(counts)))
        places = defaultdict(list)
        for item, codes in self.items.items():
            size = min(SEED_WORDS, len(codes))
            rarity = sum(chance[codes[k:len(codes) - size + 1 + k]] for k in range(size))
            runs = np.lib.stride_tricks.sliding_window_view(rarity, min(QUOTE_WORDS - size + 1, len(rarity)))
            kept = rarity <= max(np.log(RARE), np.median(rarity))
            kept[np.arange(len(runs)) + runs.argmin(1)] = True
            for at in np.flatnonzero(kept):
                places[size, int(self.grams(codes[at:at + size], size)[0])].append((item, int(at)))
        self.seeds = {size: np.array(sorted(g for s, g in places if s == size), np.uint64)
                      for size in {s for s, _ in places}}
        self.places = dict(places)

    def search(self, texts: pa.Array, similarity: float) -> Iterator[tuple[int, int, float]]:
        """``(row, item, similarity)`` for passages that reach ``least_score``."""
        codes, starts = self.codes(texts)
        windows = defaultdict(set)
        for size, seeds in self.seeds.items():
            grams = self.grams(codes, size)
            slot = np.minimum(np.searchsorted(seeds, grams), len(seeds) - 1)
            for at in np.flatnonzero(seeds[slot] == grams):
                row = int(np.searchsorted(starts, at, "right")) - 1
                if at + size > starts[row + 1]:
                    continue
                for item, place in self.places[size, int(grams[at])]:
                    # Seeds of one copy lie on nearly the same diagonal.
                    step = len(self.items[item]) // 4 + 1
                    windows[item].add((row, (int(at) - place - int(starts[row])) // step * step))
        for item, found in windows.items():
            own = self.items[item]
            rows, firsts = np.array(sorted(found)).T
            slack = len(own) // 4 + 1
            at = starts[rows, None] + firsts[:, None] + np.arange(-slack, len(own) + 2 * slack)
            inside = (at >= starts[rows, None]) & (at < starts[rows + 1, None])
            text = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], 0)
            score = np.concatenate([align(own, part) for part in np.array_split(text, -(-len(text) // 4096))])
            best = pd.Series(score).groupby(rows).max()
            best = best[best >= least_score(len(own), similarity)]
            yield from ((int(r), item, float(v)) for r, v in (best / (MATCH * len(own))).items())


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", similarity: float = 0.4,
                  pass_words: int = PASS_WORDS) -> DataFrame:
    """``<id>, <item>, similarity``: documents that contain a benchmark item or quote it.

    Documents that share a rare n-gram of words with an item are aligned
    with it around the shared place.  The similarity is the alignment's
    score over that of a perfect copy: a copy in which a fifth of the words
    were replaced scores 0.7, one with two fifths replaced 0.4.  Documents
    count from ``similarity`` on, where unrelated text does not come, and
    with less if the alignment is worth QUOTE_WORDS copied words.

    Items without words and null or empty documents match nothing.  The
    benchmark goes to every task, in passes of at most ``pass_words`` words
    each, so its size is bounded whatever the table's.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    words = F.greatest(F.length("text") / 4, F.lit(1))
    passes = int(items.agg(F.ceil(F.coalesce(F.sum(words), F.lit(0)) / pass_words)).first()[0] or 0) or 1
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == n).toPandas().drop_duplicates()
        names = part["item"].tolist()
        index = PassageIndex(part.assign(item=range(len(part))))

        def count(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(index.vocabulary) + 1, np.int64)
            for whole in batches:
                for batch in row_groups(whole, 0):
                    total += np.bincount(index.codes(batch.column(0))[0], minlength=len(total))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

        counts = (texts.select("text").mapInArrow(count, "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
        used = np.zeros(len(index.vocabulary) + 1)
        used[counts["word"].to_numpy(int)] = counts["n"]
        index.choose_seeds(used, int(used.sum()))

        def search(batches: Iterator[pa.RecordBatch], index=index, names=names) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in row_groups(whole, 1):
                    hits = list(index.search(batch.column(1), similarity))
                    if hits:
                        rows, items, scores = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(rows)), pa.array([names[i] for i in items]), pa.array(scores)],
                            ["id", "item", "similarity"])

        hits = texts.mapInArrow(search, f"id {kinds[0]}, item {kinds[1]}, similarity double")
        found = hits if found is None else found.unionByName(hits)
    best = found.groupBy("id", "item").agg(F.max("similarity").alias("similarity"))
    return stored(best, "benchmark-passages").withColumnsRenamed({"id": id_column, "item": item_column})
