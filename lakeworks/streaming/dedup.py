"""Streaming deduplication of entities within a time horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming.runtime import batch_slices, index_last_slice, start


def stream_dedup_entities(keyed: DataFrame, target: str, checkpoint: str, horizon: str = "1 hour",
                          key: str = "match_key", time_column: str = "timestamp",
                          trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Write each key's first record, then again only after ``horizon`` of
    broker time has passed since its last written record.

    A micro-batch contributes at most its earliest-offset record per key.
    Records may lag by any time; one that is older than its key's last
    output is dropped.  Each key's last output is held in an index beside
    the table, so a batch does not look through the earlier slices.
    """
    columns = keyed.columns
    span = F.expr(f"INTERVAL {horizon}")

    def last_outputs(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max(time_column).alias(time_column))

    def first_sightings(batch: DataFrame, batch_id: int) -> DataFrame:
        first = latest_per_key(batch, [key], [-F.col("offset")]).select(*columns)
        outputs = index_last_slice(target, "_last", batch_id, batch.sparkSession, last_outputs, last_outputs)
        oldest = batch.agg(F.min(F.col(time_column) - span).alias("from")).first()["from"]
        if outputs is None or oldest is None:
            return first
        recent = last_outputs(outputs.where(F.col(time_column) >= F.lit(oldest))).withColumnRenamed(time_column, "_last")
        return (first.join(recent, key, "left")
                     .where(F.col("_last").isNull() | (F.col(time_column) > F.col("_last") + span))
                     .select(*columns))

    return start(keyed.writeStream.foreachBatch(batch_slices(target, first_sightings)), checkpoint, trigger, wait)
