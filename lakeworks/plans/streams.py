"""Streaming jobs over the order change and event topics.

Each job replays its topic from the first landed record with an
``availableNow`` trigger into a fresh folder (or ``target``), then returns
the resulting table.  Run again on the same ``target``, a job takes up what
has landed since.  The stream functions of ``streaming.jobs`` also run
continuously, with a ``processingTime`` trigger and ``wait=False``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import cdc, events
from lakeworks.plans.common import DEFAULT_NOW, table
from lakeworks.session import job_folder
from lakeworks.sources.tables import stream_table
from lakeworks.streaming import jobs
from lakeworks.streaming.runtime import read_slices


def _folder(spark: SparkSession, name: str, target: str | None) -> str:
    return target or job_folder(spark, name)


def cdc_orders_sync(spark: SparkSession, tables_dir: str, target: str | None = None,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current orders table in step with the change topic: upserts by
    order id and soft deletes, resumable from its checkpoint."""
    work = _folder(spark, "cdc_orders_sync", target)
    stream = stream_table(spark, tables_dir, "order_changes", max_files_per_trigger)
    jobs.stream_apply_changes(stream, f"{work}/table", f"{work}/_checkpoint", trigger)
    return jobs.read_synced_orders(spark, f"{work}/table", "soft")


def cdc_orders_hard_delete_sync(spark: SparkSession, tables_dir: str, target: str | None = None,
                                trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Change-topic sync in which a delete removes the order row and its stored data."""
    work = _folder(spark, "cdc_orders_hard_delete_sync", target)
    stream = stream_table(spark, tables_dir, "order_changes", max_files_per_trigger)
    query = jobs.stream_apply_changes(stream, f"{work}/table", f"{work}/_checkpoint", trigger, deletes="hard")
    if query.lastProgress and query.lastProgress["batchId"] > 0:  # deletes may concern orders of earlier batches
        jobs.remove_deleted_orders(spark, f"{work}/table")
    return jobs.read_synced_orders(spark, f"{work}/table", "hard")


UPSERT_COLUMNS = ["offset", "order_id", "customer_id", "amount_cents", "status", "placed_at"]


def orders_stream_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order events into a table, merging each micro-batch by order id
    and stamping its ingestion time."""
    work = _folder(spark, "orders_stream_upsert", target)
    stream = events.parse_events(stream_table(spark, tables_dir, "order_events",
                                              max_files_per_trigger))
    rows = stream.where(F.col("order_id").isNotNull()).select(*UPSERT_COLUMNS)
    jobs.stream_upsert(rows, f"{work}/table", f"{work}/_checkpoint", ["order_id"], trigger=trigger)
    out = jobs.read_upserted(spark, f"{work}/table", ["order_id"])
    return out.select("order_id", "customer_id", "amount_cents", "status", "placed_at", "ingested_at")


def orders_stream_append(spark: SparkSession, tables_dir: str, target: str | None = None,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append parsed order events exactly once, with event time from the
    epoch-millisecond placement time and a watermark without slack.

    Late rows are appended too: no stateful step follows the watermark, and
    a record counts as repeated only if its offset is already stored.
    """
    work = _folder(spark, "orders_stream_append", target)
    raw = stream_table(spark, tables_dir, "order_events", max_files_per_trigger)
    timed = events.assign_event_time(events.parse_events(raw), "placed_at", "0 seconds")
    rows = timed.select("offset", "partition", "order_id", "customer_id", "amount_cents", "status",
                        "placed_at", "event_time")
    jobs.stream_append_once(rows, f"{work}/table", f"{work}/_checkpoint", trigger)
    return read_slices(spark, f"{work}/table").drop("batch_id")


def lambda_orders_serving(spark: SparkSession, tables_dir: str, view: str = "merged",
                          target: str | None = None, now=None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Batch layer from the full extract, speed layer from the event topic,
    served merged with batch rows winning."""
    work = _folder(spark, "lambda_orders", target)
    run_time = now or _dt.datetime.now(_dt.timezone.utc)
    jobs.lambda_batch_layer(table(spark, tables_dir, "order_extracts"), f"{work}/table", run_time)
    raw = stream_table(spark, tables_dir, "order_events", max_files_per_trigger)
    jobs.lambda_speed_layer(events.parse_events(raw), f"{work}/table",
                            f"{work}/_checkpoint", trigger)
    return jobs.lambda_serve(spark, f"{work}/table", view)


def online_order_features(spark: SparkSession, tables_dir: str, target: str | None = None,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest dollar amount per order under a serving key with a 24-hour
    expiry renewed on each write."""
    work = _folder(spark, "online_order_features", target)
    parsed = events.parse_events(stream_table(spark, tables_dir, "order_events",
                                              max_files_per_trigger))
    jobs.stream_online_features(parsed, f"{work}/table", f"{work}/_checkpoint", trigger=trigger)
    return jobs.read_online_features(spark, f"{work}/table")


WINDOW_DELAY = "10 minutes"


def customer_order_windows(spark: SparkSession, tables_dir: str, target: str | None = None,
                           duration: str = "1 hour", delay: str = WINDOW_DELAY,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Order count and amount per customer in tumbling event-time windows.

    Windows are emitted once, when the watermark passes their end.  When a
    bounded replay ends, the windows still open are closed from the same
    input, so the result holds every window.
    """
    work = _folder(spark, "customer_order_windows", target)
    raw = stream_table(spark, tables_dir, "order_events", max_files_per_trigger)
    rows = (events.parse_events(raw)
                  .where(F.col("customer_id").isNotNull() & F.col("placed_at").isNotNull())
                  .withWatermark("placed_at", delay)
                  .dropDuplicates(["offset", "placed_at"]))
    windows = jobs.stream_window_counts(rows, ["customer_id"], "placed_at", duration, None, None)
    query = jobs.stream_append(windows, f"{work}/windows", f"{work}/_checkpoint", trigger)
    closed = spark.read.parquet(f"{work}/windows")
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if mark:
        watermark = _dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
        spark.createDataFrame([(watermark,)], "watermark timestamp").write.mode("overwrite").parquet(f"{work}/watermark")
    else:  # a run without new records goes on from the last one's watermark
        stored = spark.read.schema("watermark timestamp").parquet(f"{work}/watermark")
        watermark = stored.select(F.max("watermark").cast("double").alias("t")).first()["t"]
        watermark = _dt.datetime.fromtimestamp(watermark, _dt.timezone.utc)
    batch_rows = (events.parse_events(cdc.dedupe_offsets(table(spark, tables_dir, "order_events")))
                        .where(F.col("customer_id").isNotNull() & F.col("placed_at").isNotNull()))
    all_windows = (batch_rows.groupBy(F.window("placed_at", duration), "customer_id")
                             .agg(F.count(F.lit(1)).alias("order_count"),
                                  F.sum("amount_cents").alias("amount_cents_sum"))
                             .select("customer_id", F.col("window.start").alias("window_start"),
                                     F.col("window.end").alias("window_end"), "order_count",
                                     "amount_cents_sum"))
    still_open = all_windows.where(F.col("window_end") > F.lit(watermark).cast("timestamp"))
    return closed.unionByName(still_open)
