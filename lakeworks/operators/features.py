"""Feature computation, point-in-time retrieval, materialization and lookup."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.columns import (MICROS_PER_DAY, cents_to_usd, to_instant, ts_lit, utc_date,
                                         utc_day_start)


def order_features(orders: DataFrame, now) -> DataFrame:
    """Per order: event time, creation time, dollars and item count (null
    for a null item list, repeats counted)."""
    return orders.select("order_id", F.col("placed_at").alias("event_timestamp"),
                         ts_lit(now).alias("created"), cents_to_usd("amount_cents").alias("amount_usd"),
                         F.size("items").cast("long").alias("item_count"))


def offline_order_features(orders: DataFrame, now) -> DataFrame:
    """Training rows keyed by order and customer."""
    return orders.select("order_id", "customer_id", F.col("placed_at").alias("event_timestamp"),
                         ts_lit(now).alias("created"), cents_to_usd("amount_cents").alias("amount_usd"))


def _customer_aggregates(rows: DataFrame, keys: list) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count_30d"),
        cents_to_usd(F.sum("amount_cents")).alias("total_spend_usd_30d"),
        (F.avg("amount_cents") / F.lit(100.0)).alias("avg_order_value_usd"),
        F.min_by("status", F.struct("placed_at", "order_id")).alias("preferred_status"))


def customer_features(orders: DataFrame, now, days: int = 30) -> DataFrame:
    """Per customer over the window from midnight UTC ``days`` before now's
    date up to ``now`` (both inclusive): count, spend, average order value
    and the status of the earliest order.  Aggregates are partial per map
    task, so a customer with a large share of orders is no hot spot."""
    end = to_instant(now)
    start = _dt.datetime(end.year, end.month, end.day, tzinfo=_dt.timezone.utc) - _dt.timedelta(days=days)
    window = orders.where(F.col("customer_id").isNotNull()
                          & (F.col("placed_at") >= ts_lit(start)) & (F.col("placed_at") <= ts_lit(end)))
    return _customer_aggregates(window, ["customer_id"]).select(
        "customer_id", "order_count_30d", "total_spend_usd_30d", "avg_order_value_usd",
        "preferred_status", ts_lit(end).alias("event_timestamp"), ts_lit(end).alias("created"))


def customer_feature_backfill(orders: DataFrame, first_day, last_day, days: int = 30) -> DataFrame:
    """Daily snapshots of the trailing-window customer features.

    The snapshot of day D is taken at midnight UTC of D and covers orders
    placed from midnight of D minus ``days`` up to that midnight, both
    inclusive, so no snapshot sees a later order.  Orders are first reduced
    to one row per customer and day, and a customer's days are gathered in
    one row, from which each snapshot sums up the days that its window holds
    (one more for an order placed exactly at midnight).  So the snapshots,
    many times the daily rows, are not shuffled to be formed.
    """
    first = to_instant(first_day).date()
    last = to_instant(last_day).date()
    rows = orders.where(F.col("customer_id").isNotNull())
    day = utc_date("placed_at")
    at_midnight = F.col("placed_at") == utc_day_start("placed_at")
    daily = rows.groupBy("customer_id", day.alias("day"), at_midnight.alias("at_midnight")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents"),
        F.count("amount_cents").alias("n_cents"),
        F.min(F.struct("placed_at", "order_id", "status")).alias("earliest"))
    starts = F.when(F.col("at_midnight"), F.col("day")).otherwise(F.date_add("day", 1))
    history = daily.groupBy("customer_id").agg(F.collect_list(F.struct(
        starts.alias("starts"), F.date_add("day", days).alias("ends"), "n", "cents", "n_cents", "earliest")).alias("history"))
    as_of = F.col("as_of_day")
    spread = history.withColumn("as_of_day", F.explode(F.sequence(F.lit(first), F.lit(last)))).select(
        "customer_id", "as_of_day",
        F.filter("history", lambda h: (h["starts"] <= as_of) & (h["ends"] >= as_of)).alias("held")).where(F.size("held") > 0)

    def total(name: str):
        return F.aggregate("held", F.lit(0).cast("long"), lambda acc, h: acc + F.coalesce(h[name], F.lit(0)))

    snap = spread.select("customer_id", "as_of_day", total("n").alias("order_count_30d"), total("cents").alias("cents"),
                         F.nullif(total("n_cents"), F.lit(0)).alias("n_cents"),
                         F.array_min(F.transform("held", lambda h: h["earliest"])).alias("earliest"))
    return snap.select(
        "customer_id",
        F.timestamp_micros((F.unix_date("as_of_day").cast("long") * F.lit(MICROS_PER_DAY))).alias("as_of"),
        "order_count_30d",
        F.when(F.col("n_cents").isNotNull(), cents_to_usd("cents")).alias("total_spend_usd_30d"),
        (F.col("cents").cast("double") / F.col("n_cents") / F.lit(100.0)).alias("avg_order_value_usd"),
        F.col("earliest.status").alias("preferred_status"))


def point_in_time_join(entities: DataFrame, view: DataFrame, key: str, entity_time: str,
                       view_time: str, ttl: _dt.timedelta, features: list[str],
                       tiebreak: list[str] = (), prefix: str = "",
                       bucket: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """As-of join: each entity row gets the newest view row of its key with
    ``entity_time - ttl <= view_time <= entity_time`` (ties by greater
    ``tiebreak``), or nulls.  All features, which must be of sortable types,
    come from the same view row.

    Both sides are cut into time buckets.  Within a (key, bucket) a window
    over the union of both sides carries the newest view row forward to
    each entity row; what a bucket ends with is carried on to the key's
    later buckets as one small row for each bucket.  No window spans a key's
    whole history, so a key with a large share of the rows is spread over
    its buckets, no pairs of rows are formed, and both steps read the one
    shuffle that brings the two sides together.
    """
    width = int(bucket.total_seconds() * 1_000_000)
    ttl_us = int(ttl.total_seconds() * 1_000_000)
    # Time, then tiebreak, then the other features: the newest view row is the greatest.
    payload = F.struct("_t", *tiebreak, *[c for c in features if c not in tiebreak])
    # A struct is never null, even around a missing key.  So the join below filters no nulls
    # from one of the two uses of the shuffle, which would make it a second shuffle.
    key_value = F.struct(key).alias("_k")
    v = (view.where(F.col(key).isNotNull() & F.col(view_time).isNotNull())
             .select(key_value, F.col(view_time).alias("_t"), *features,
                     *[c for c in tiebreak if c not in features]))
    v = v.select("_k", "_t", payload.alias("_f"))
    ent_cols = entities.columns
    r = entities.select(key_value, F.col(entity_time).alias("_t"),
                        F.struct(*ent_cols).alias("_e"))
    bucket_of = F.floor(F.unix_micros("_t") / F.lit(width)).cast("long")
    side_v = v.select("_k", "_t", bucket_of.alias("_b"), F.lit(0).alias("_s"), "_f",
                      F.lit(None).cast(r.schema["_e"].dataType).alias("_e"))
    side_r = r.select("_k", "_t", bucket_of.alias("_b"), F.lit(1).alias("_s"),
                      F.lit(None).cast(v.schema["_f"].dataType).alias("_f"), "_e")
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_s", "_f")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = side_v.unionByName(side_r).withColumn("_in", F.last("_f", ignorenulls=True).over(w))
    within = rows.where(F.col("_s") == 1).select("_k", "_b", "_t", "_e", "_in")
    buckets = rows.groupBy("_k", "_b").agg(F.max("_in").alias("_tail"), F.count("_e").alias("_asked"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prev = (buckets.withColumn("_prev", F.last("_tail", ignorenulls=True).over(earlier))
                   .where((F.col("_asked") > 0) & F.col("_prev").isNotNull())
                   .select("_k", "_b", "_prev"))
    joined = within.join(prev, ["_k", "_b"], "left")
    chosen = F.coalesce("_in", "_prev")
    fresh = F.unix_micros(chosen.getField("_t")) >= F.unix_micros("_t") - F.lit(ttl_us)
    picked = F.when(fresh, chosen)
    return joined.select(*[F.col(f"_e.{c}").alias(c) for c in ent_cols],
                         *[picked.getField(f).alias(prefix + f) for f in features])


def lookup_features(entities: DataFrame, serving: DataFrame, key: str, features: list[str], now,
                    ttl: _dt.timedelta, time_column: str = "event_timestamp") -> DataFrame:
    """Current serving values for a table of keys; null when the key has no
    serving row or its row is older than ``now - ttl``."""
    end = to_instant(now)
    fresh = F.col(time_column) >= ts_lit(end - ttl)
    values = serving.select(key, *[F.when(fresh, F.col(f)).alias(f) for f in features])
    return entities.join(values, key, "left")


def materialize_features(view: DataFrame, target: str, start, end, key: str = "customer_id",
                         time_column: str = "event_timestamp", tiebreak: list[str] = ("order_id",),
                         step: _dt.timedelta = _dt.timedelta(days=1)) -> int:
    """Fold the newest view row of each time range into the serving table at ``target``.

    Ranges are ``[start + i * step, start + (i + 1) * step)`` up to ``end``.
    Each range's newest row per key is computed in one aggregation and
    stored as that range's version; reading the table (``read_serving``)
    keeps the row of the latest range per key, which is what consecutive
    upserts leave behind.  Re-running a range replaces only its version.
    """
    from lakeworks.sources import versions
    lo, hi = to_instant(start), to_instant(end)
    step_us = int(step.total_seconds() * 1_000_000)
    rows = view.where(F.col(key).isNotNull() & (F.col(time_column) >= F.lit(lo))
                      & (F.col(time_column) < F.lit(hi)))
    rng = (F.floor((F.unix_micros(time_column) - F.lit(int(lo.timestamp() * 1_000_000)))
                   / F.lit(step_us)) + 1).cast("int")
    keep = [c for c in view.columns if c != key]
    newest = versions.latest_per_key(rows.withColumn("version", rng), ["version", key],
                                     [time_column, *tiebreak], keep)
    return versions.write_versions(newest.select(key, *keep, "version"), target)


def read_serving(spark, target: str, schema, key: str = "customer_id") -> DataFrame:
    """The serving table: per key, the row of the latest range written."""
    from lakeworks.sources import versions
    return versions.read_as_of(spark, target, schema, [key])
