"""Exact duplicate texts, with very frequent texts resolved before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import stored

COUNTERS = 1024


def _frequent(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of one partition's digests.

    Each batch is counted and merged into at most ``counters`` counters by
    subtracting the first count that does not fit, so any digest held by
    more than 1/``counters`` of the partition's rows is in the summary.
    """
    held: dict[bytes, int] = {}
    for batch in batches:
        for entry in batch.column(0).value_counts():
            digest = entry["values"].as_py()
            held[digest] = held.get(digest, 0) + entry["counts"].as_py()
        if len(held) > counters:
            floor = int(np.partition(np.fromiter(held.values(), np.int64), -counters - 1)[-counters - 1])
            held = {d: n - floor for d, n in held.items() if n > floor}
    if held:
        yield pa.RecordBatch.from_pydict({"digest": pa.array(list(held), pa.binary()),
                                          "n": pa.array(list(held.values()), pa.int64())})


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """``<id>, keep_id, group_size, kept, text_sha256``: one row per document.

    Documents with the same text (null counts as empty) form a group; the
    one with the largest id stays.  Exactly one row of each group is kept,
    also where rows share their id or have none.  An empty table gives an
    empty result.

    A text may be repeated in a large share of all rows.  Misra-Gries
    summaries of the partitions name at most ``counters`` frequent digests;
    their exact counts and winners are aggregated map-side and broadcast
    (a table of at most ``counters`` rows), so those rows never meet in one
    task.  Only the remaining, rarer digests are shuffled.
    """
    digests = stored(docs.select(
        F.col(id_column), F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "text-digests")
    # Rows are numbered, as ids may repeat; a missing id is the smallest.
    last = F.max(F.struct(id_column, "row"))
    summaries = digests.select("digest").mapInArrow(
        lambda batches: _frequent(batches, counters), "digest binary, n long")
    candidates = (summaries.groupBy("digest").agg(F.sum("n").alias("n"))
                           .orderBy(F.desc("n"), "digest").limit(counters).select("digest"))
    winners = (digests.join(F.broadcast(candidates), "digest")
                      .groupBy("digest")
                      .agg(last.alias("keep"), F.count(F.lit(1)).alias("group_size")))
    winners = stored(winners, "frequent-texts")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    same_text = Window.partitionBy("digest")
    rest = (marked.where(F.col("keep").isNull())
                  .withColumn("keep", last.over(same_text))
                  .withColumn("group_size", F.count(F.lit(1)).over(same_text)))
    return (marked.where(F.col("keep").isNotNull()).unionByName(rest)
                  .select(id_column, F.col("keep")[id_column].alias("keep_id"), "group_size",
                          (F.col("row") == F.col("keep")["row"]).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256")))
