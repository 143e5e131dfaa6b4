"""Ranked full-text search with an index grouped by document length."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import stored

# Bytes of terms: digits, letters and every byte of a character outside ASCII.
# All others become spaces; A-Z become lower case.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256))
SCALE = 10 ** 9
# Documents searched at a time in a task, and queries answered in one pass over the documents.
BLOCK, QUERIES = 50_000, 1000


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(FOLD).split()


def _count_terms(batches: Iterator[pa.RecordBatch], known: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document: its id, its number of terms, and which of the ``known`` terms it holds how often."""
    for batch in batches:
        sizes, cuts, terms, counts = [], [0], [], []
        for text in batch.column(1):
            found = text_terms(text.as_py())
            sizes.append(len(found))
            for term, n in Counter(found).items():
                if term in known:
                    terms.append(known[term])
                    counts.append(n)
            cuts.append(len(terms))
        cuts = pa.array(cuts, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(cuts, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Strata:
    """Postings of one block of documents, grouped by term, normaliser and frequency.

    Documents with the same normaliser form a stratum.  In it, a term adds
    the same to the score of all documents that hold it equally often, so
    this impact is computed once for each frequency; that of the greatest
    frequency bounds what the term adds anywhere in the stratum.
    """

    def __init__(self, normaliser: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, weights: np.ndarray):
        self.size = len(normaliser)
        values, stratum = np.unique(normaliser, return_inverse=True)
        self.strata = len(values)
        order = np.lexsort((count, stratum[doc], term))
        self.doc, term, count = doc[order], term[order], count[order]
        stratum = stratum[self.doc]
        new = lambda *keys: np.flatnonzero(np.logical_or.reduce([np.diff(k, prepend=-1) != 0 for k in keys]))
        runs = new(term, stratum, count)
        impact = weights[term[runs]] * (SCALE * count[runs] // (1000 * count[runs] + 20 * values[stratum[runs]]))
        self.impact = np.repeat(impact, np.diff(runs, append=len(order)))
        self.start = new(term, stratum)
        self.end = np.append(self.start[1:], len(order))
        self.stratum, self.bound = stratum[self.start], self.impact[self.end - 1]
        self.groups = np.searchsorted(term[self.start], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents among the ``k`` best for a query, with scores of ``least`` or more.

        Strata are visited in the order of their bounds, ever more at a
        time, until no other one can reach the ``k``-th best score.
        """
        groups = _ranges(self.groups[terms], self.groups[terms + 1])
        bounds = np.bincount(self.stratum[groups], self.bound[groups], self.strata)
        order = np.argsort(-bounds, kind="stable")
        docs, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
        while at < len(order) and bounds[order[at]] >= least:
            visit = np.zeros(self.strata, bool)
            visit[order[at:at + step]] = True
            at, step = at + step, step * 2
            chosen = groups[visit[self.stratum[groups]]]
            postings = _ranges(self.start[chosen], self.end[chosen])
            # Sums stay far below 2**53, so they are exact as doubles.
            total = np.bincount(self.doc[postings], self.impact[postings], self.size).astype(np.int64)
            found = np.flatnonzero(total >= least)
            docs, scores = np.append(docs, found), np.append(scores, total[found])
            if len(docs) > k:
                top = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[top], scores[top]
            if len(docs) == k:
                least = max(least, int(scores.min()))
        return docs, scores


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, k: int,
            block: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of the task for each query, from batches of ``id, m, terms, counts``."""
    least = np.ones(len(queries), np.int64)
    held: list[pa.RecordBatch] = []

    def answer() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        table = table.take(pc.sort_indices(table, [("id", "ascending")])).combine_chunks()  # ties go by id
        lists = table.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(table)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        strata = Strata(table.column("m").to_numpy(), doc, lists.flatten().to_numpy(),
                        table.column("counts").combine_chunks().flatten().to_numpy(), weights)
        for number, terms in enumerate(queries):
            docs, scores = strata.best(terms, k, int(least[number]))
            if len(docs) == k:
                least[number] = max(least[number], scores.min())
            if len(docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), number, np.int32)), table.column("id").combine_chunks().take(pa.array(docs)),
                     pa.array(scores)], ["query", "id", "score"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= block:
            yield from answer()
            held = []
    if held:
        yield from answer()


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(text_terms(text.as_py()))) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.binary()))], ["id", "terms"])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   query_id: str = "item_id", query_text: str = "text", per_pass: int = QUERIES,
                   block: int = BLOCK) -> DataFrame:
    """``<query id>, rank, <id>, score``: the ``k`` best documents for each query text.

    A term's weight falls with the number of documents that hold it, and its
    repeats count ever less, the less the longer the document is.  Equal
    scores rank by id (a missing id last); documents that share none of a
    query's telling terms are left out.  Null and empty texts hold no terms
    and find nothing.  Rows of ``queries`` with the same id are one query;
    document rows with the same id rank on their own.

    Queries are answered ``per_pass`` at a time: each pass counts their terms
    in the whole texts, groups the documents by length normaliser, and
    searches every group's postings.  Only the queries of one pass are sent
    to the tasks.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    asked_type = queries.schema[query_id].dataType.simpleString()
    asked = (queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
                    .mapInArrow(_terms_of, f"id {asked_type}, terms array<binary>")
                    .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))
    asked = stored(asked, "query-terms")
    passes = -(-asked.count() // per_pass)
    results = []
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).collect()
        known = {term: at for at, term in enumerate(sorted({bytes(t) for r in rows for t in r["terms"]}))}
        if not known:
            continue
        shared = spark.sparkContext.broadcast(known)
        found = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            lambda batches: _count_terms(batches, shared.value),
            f"id {id_type}, n long, terms array<int>, counts array<long>"), "term-counts")
        total = found.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * holding.get(at, 0) + 1)))
                            for at in range(len(known))], np.int64)
        wanted = [np.array(sorted(known[bytes(t)] for t in r["terms"]), np.int64) for r in rows]
        task = spark.sparkContext.broadcast((wanted, weights))
        normaliser = F.expr(f"50 + (50 * n * {total['docs']}L) div {max(total['terms'], 1)}L")
        index = (found.where(F.size("terms") > 0).select("id", normaliser.alias("m"), "terms", "counts")
                      .repartitionByRange("m", F.xxhash64("id")))
        best = index.mapInArrow(lambda batches: _search(batches, *task.value, k, block),
                                f"query int, id {id_type}, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        names = spark.createDataFrame([(at, r["id"]) for at, r in enumerate(rows)], f"query int, asked {asked_type}")
        results.append(stored(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                                  .join(F.broadcast(names), "query").select("asked", "rank", "id", "score"), "ranks"))
    if not results:
        results = [spark.createDataFrame([], f"asked {asked_type}, rank int, id {id_type}, score long")]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.select(F.col("asked").alias(query_id), "rank", F.col("id").alias(id_column), "score")
