"""Stream operators: change sync, upserts, appends, windows, lambda layers
and online features.

Jobs whose target is a keyed table add each micro-batch's reduced rows as a
slice; slices are merged by key in levels, and all of them when the table is
read.  Every reduction is "newest by offset", which is associative, so the
table is the same however the records were split into batches, and a
replayed batch overwrites its own slice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.columns import cents_to_usd
from lakeworks.operators import cdc, events
from lakeworks.operators.orders import clean_orders
from lakeworks.sources import files
from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming import slices
from lakeworks.streaming.runtime import BATCH_ID, batch_slices, merged_slices, new_offsets, start

# ---------------------------------------------------------------- change sync


def _merge_changes(deletes: str):
    """Fold change states; with ``hard`` deletes a deleted order keeps its id and offset only."""
    def merge(state: DataFrame) -> DataFrame:
        folded = cdc.fold_change_state(state)
        return folded if deletes == "soft" else folded.withColumn("up", F.when(~F.col("last.is_delete"), F.col("up")))
    return merge


def stream_apply_changes(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                         wait: bool = True, deletes: str = "soft") -> StreamingQuery:
    """Keep an orders table in step with a change topic.

    Each trigger parses its records, drops tombstones and null keys, and
    folds them per order id into the newest upsert and the newest delete
    offset; the folded rows are added to ``target``.  With ``hard`` deletes a
    deleted order's data leaves the disk as slices are merged, and at once
    with ``remove_deleted_orders``.
    """
    merge = _merge_changes(deletes)

    def reduce(batch: DataFrame, batch_id: int) -> DataFrame:
        changes = cdc.parse_changes(batch.where(F.col("value").isNotNull())).where(
            F.col("order_id").isNotNull())
        return merge(cdc.change_state(changes))

    writer = stream.writeStream.foreachBatch(merged_slices(target, reduce, merge))
    return start(writer, checkpoint, trigger, wait)


def read_synced_orders(spark: SparkSession, target: str, deletes: str = "soft") -> DataFrame:
    """The synced orders table.

    ``soft`` keeps deleted orders with status ``deleted``; ``hard`` drops
    orders whose newest record is a delete.
    """
    folded = slices.read_merged(spark, target, _merge_changes(deletes))
    return cdc.soft_deleted_rows(folded) if deletes == "soft" else cdc.hard_deleted_rows(folded)


def remove_deleted_orders(spark: SparkSession, target: str) -> None:
    """Rewrite a table synced with ``hard`` deletes without the data of deleted
    orders.  Only ids and offsets of deletes stay, so that a late copy of an
    older record does not bring an order back.  The stream must be stopped."""
    slices.rewrite(spark, target, _merge_changes("hard"))


# ------------------------------------------------------------ keyed upserts


def _newest(keys: list[str], order_by: str):
    """Merge of keyed rows: the greatest ``order_by`` wins, then the later batch."""
    return lambda rows: latest_per_key(rows, keys, [order_by, BATCH_ID]).select(*rows.columns)


def stream_upsert(stream: DataFrame, target: str, checkpoint: str, keys: list[str],
                  order_by: str = "offset", stamp: str | None = "ingested_at",
                  trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Merge each non-empty micro-batch into ``target`` by key.

    The batch is reduced to its row with the greatest ``order_by`` per key
    and stamped with the batch's processing time; the first batch creates
    the table.
    """
    merge = _newest(keys, order_by)

    def reduce(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        if stamp:
            rows = rows.withColumn(stamp, F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp"))
        return merge(rows)

    writer = stream.writeStream.foreachBatch(merged_slices(target, reduce, merge))
    return start(writer, checkpoint, trigger, wait)


def read_upserted(spark: SparkSession, target: str, keys: list[str], order_by: str = "offset") -> DataFrame:
    return slices.read_merged(spark, target, _newest(keys, order_by)).drop(BATCH_ID)


# ------------------------------------------------------------------ appends


def stream_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  partition_by: list[str] | tuple = (), wait: bool = True) -> StreamingQuery:
    """Exactly-once append to a Parquet dataset.

    The file sink commits each batch in its log together with the
    checkpoint, so rows become visible when a batch commits and a restart
    neither loses nor repeats them.
    """
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, checkpoint, trigger, wait)


def stream_append_once(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       wait: bool = True) -> StreamingQuery:
    """Append records with an ``offset`` once each, however often and late they arrive.

    Every micro-batch writes the offsets that no earlier one has stored to
    its own slice, which a replay overwrites; read them with ``read_slices``.
    """
    write = batch_slices(path, lambda batch, batch_id: new_offsets(batch, batch_id, path))
    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger, wait)


# ------------------------------------------------------------------ windows


def stream_window_counts(stream: DataFrame, keys: list[str], time_column: str,
                         duration: str = "1 hour", slide: str | None = None,
                         delay: str | None = "10 minutes", amount: str = "amount_cents") -> DataFrame:
    """Count and amount per key in event-time windows; late rows are dropped
    by the watermark and each window is emitted once, after it closes.

    ``delay=None`` uses a watermark the stream already carries.
    """
    timed = stream.withWatermark(time_column, delay) if delay else stream
    windowed = (timed
                      .groupBy(F.window(time_column, duration, slide) if slide
                               else F.window(time_column, duration), *keys)
                      .agg(F.count(F.lit(1)).alias("order_count"),
                           F.sum(amount).alias("amount_cents_sum")))
    return windowed.select(*keys, F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "order_count",
                           "amount_cents_sum")


# ------------------------------------------------------------ lambda layers

LAMBDA_COLUMNS = ["order_id", "customer_id", "status", "amount_cents", "placed_at", "amount_usd",
                  "processed_at"]


def lambda_batch_layer(df: DataFrame, target: str, now) -> int:
    """Clean the full order source, tag it ``batch`` and replace only the batch slice."""
    rows = clean_orders(df, now).select(*LAMBDA_COLUMNS)
    return files.replace_where(rows, target, {"path": "batch", "batch_id": -1})


def lambda_speed_layer(stream: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append parsed events to the ``streaming`` slice, one slice per
    micro-batch, so a replayed batch replaces its own rows.  The slices keep
    the records' offsets, by which repeated deliveries are left out."""
    def rows(batch: DataFrame, batch_id: int) -> DataFrame:
        return new_offsets(batch, batch_id, f"{target}/path=streaming").select(
            "offset", "order_id", "customer_id", "status", "amount_cents", "placed_at",
            F.lit(None).cast("double").alias("amount_usd"),
            F.lit(None).cast("timestamp").alias("processed_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        files.replace_where(rows(batch, batch_id), target,
                            {"path": "streaming", "batch_id": int(batch_id)})

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def lambda_serve(spark: SparkSession, target: str, view: str = "merged",
                 keys: list[str] = ["order_id"]) -> DataFrame:
    """Serve the ``batch`` or ``streaming`` slice, or both merged at query time:
    batch rows win, and streaming rows are added for keys the batch lacks."""
    from lakeworks.sources.schema import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
    table = spark.read.schema(schema(
        ("order_id", STRING), ("customer_id", STRING), ("status", STRING), ("amount_cents", LONG),
        ("placed_at", TIMESTAMP), ("amount_usd", DOUBLE), ("processed_at", TIMESTAMP),
        ("path", STRING), ("batch_id", INT))).option("basePath", target).parquet(target)
    cols = LAMBDA_COLUMNS + ["path"]
    batch = table.where(F.col("path") == "batch").select(*cols)
    speed = table.where(F.col("path") == "streaming").select(*cols)
    if view == "batch":
        return batch
    if view == "streaming":
        return speed
    return batch.unionByName(speed.join(batch.select(*keys).distinct(), keys, "left_anti"))


# --------------------------------------------------------- online features


def stream_online_features(stream: DataFrame, target: str, checkpoint: str,
                           ttl_seconds: int = 86400, view: str = "order_stats",
                           trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the newest dollar amount per order under ``feature:<view>:<id>``.

    Every write restarts the expiry: ``expires_at`` is the batch's processing
    time plus ``ttl_seconds``.  Repeated deliveries do not change the values,
    because the newest offset wins.
    """
    def reduce(batch: DataFrame, batch_id: int) -> DataFrame:
        now = _dt.datetime.now(_dt.timezone.utc)
        expires = F.lit(now + _dt.timedelta(seconds=ttl_seconds)).cast("timestamp")
        rows = batch.where(F.col("order_id").isNotNull()).select(
            "offset", "order_id", cents_to_usd("amount_cents").alias("amount_usd"))
        newest = latest_per_key(rows, ["order_id"], ["offset"])
        return newest.select(
            F.concat(F.lit(f"feature:{view}:"), F.col("order_id")).alias("feature_key"),
            "order_id", "amount_usd", expires.alias("expires_at"), "offset", F.lit(batch_id).cast("long").alias(BATCH_ID))

    writer = stream.writeStream.foreachBatch(merged_slices(target, reduce, _newest(["feature_key"], "offset")))
    return start(writer, checkpoint, trigger, wait)


def read_online_features(spark: SparkSession, target: str) -> DataFrame:
    return slices.read_merged(spark, target, _newest(["feature_key"], "offset")).select(
        "feature_key", "order_id", "amount_usd", "expires_at")

