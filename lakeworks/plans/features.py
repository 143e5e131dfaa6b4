"""Feature jobs over current orders and feature requests."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import cents_to_usd, utc_date
from lakeworks.operators import features as feats
from lakeworks.operators.churn import churn_training_rows
from lakeworks.operators.orders import current_orders
from lakeworks.plans.common import DEFAULT_NOW, current_orders_of, table
from lakeworks.session import job_folder
from lakeworks.sources import files
from lakeworks.sources.schema import DOUBLE, STRING, TIMESTAMP, schema

log = logging.getLogger(__name__)


def order_features(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                   target: str | None = None) -> DataFrame:
    """Per-order features for the offline store; replaces the dataset."""
    work = target or job_folder(spark, "order_features")
    files.write_parquet(feats.order_features(current_orders_of(spark, tables_dir), now), work)
    return spark.read.parquet(work)


def offline_order_features(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                           target: str | None = None) -> DataFrame:
    """Offline training rows keyed by order and customer; replaces the dataset."""
    work = target or job_folder(spark, "offline_order_features")
    n = files.write_parquet(feats.offline_order_features(current_orders_of(spark, tables_dir), now), work)
    log.info("offline_order_features wrote %d rows", n)
    return spark.read.parquet(work)


def customer_features(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days: int = 30,
                      target: str | None = None) -> DataFrame:
    """Trailing-window customer features; replaces the dataset."""
    work = target or job_folder(spark, "customer_features")
    files.write_parquet(feats.customer_features(current_orders_of(spark, tables_dir), now, days), work)
    return spark.read.parquet(work)


def customer_feature_backfill(spark: SparkSession, tables_dir: str, first_day="2026-01-02",
                              last_day="2026-04-01", days: int = 30,
                              target: str | None = None) -> DataFrame:
    """Daily snapshots of customer features over the whole history, written
    one partition per snapshot day, never using later orders."""
    work = target or job_folder(spark, "customer_feature_snapshots")
    orders = current_orders(table(spark, tables_dir, "order_extracts").drop("note", "items"))
    snaps = feats.customer_feature_backfill(orders, first_day, last_day, days)
    files.write_parquet(snaps.withColumn("snapshot_day", utc_date("as_of")), work,
                        partition_by=["snapshot_day"])
    return spark.read.parquet(work).drop("snapshot_day")


def order_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_orders_of(spark, tables_dir)
    return cur.select("order_id", "customer_id", F.col("placed_at").alias("event_timestamp"),
                      cents_to_usd("amount_cents").alias("amount_usd"),
                      F.size("items").cast("long").alias("item_count"))


def historical_feature_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time join of feature requests to the order view (TTL 1 day)
    and the customer view (TTL 7 days), never using later values."""
    requests = table(spark, tables_dir, "feature_requests")
    view = order_view(spark, tables_dir)
    by_order = feats.point_in_time_join(
        requests, view.select("order_id", "event_timestamp", "amount_usd", "item_count"),
        "order_id", "event_timestamp", "event_timestamp", _dt.timedelta(days=1),
        ["amount_usd", "item_count"], ["order_id"], prefix="order_")
    cust_view = view.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "event_timestamp", F.col("order_id").alias("last_order_id"),
        F.col("amount_usd").alias("last_amount_usd"))
    both = feats.point_in_time_join(
        by_order, cust_view, "customer_id", "event_timestamp", "event_timestamp",
        _dt.timedelta(days=7), ["last_order_id", "last_amount_usd"], ["last_order_id"],
        prefix="customer_")
    return both.select("request_id", "customer_id", "order_id", "event_timestamp",
                       "order_amount_usd", F.col("order_item_count").cast("long").alias("order_item_count"),
                       "customer_last_order_id", "customer_last_amount_usd")


SERVING = schema(("customer_id", STRING), ("event_timestamp", TIMESTAMP), ("order_id", STRING),
                 ("amount_usd", DOUBLE))


def materialize_features(spark: SparkSession, tables_dir: str, start="2026-01-01", end="2026-04-01",
                         target: str | None = None) -> DataFrame:
    """Fold the newest customer feature row of each daily range into the
    serving table, one row per customer.

    Every range's newest rows are computed in one aggregation and stored as
    that range's version; reading the serving table keeps, per customer,
    the row of the latest range, which is what consecutive daily upserts
    leave behind.
    """
    work = target or job_folder(spark, "serving_customer_features")
    view = order_view(spark, tables_dir).select(*SERVING.fieldNames())
    feats.materialize_features(view, work, start, end)
    return feats.read_serving(spark, work, SERVING)


def lookup_features(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, ttl_days: int = 7) -> DataFrame:
    """Current serving values for the requested customers; null when absent or expired."""
    serving = materialize_features(spark, tables_dir)
    requests = table(spark, tables_dir, "feature_requests").select("request_id", "customer_id")
    return feats.lookup_features(requests, serving, "customer_id", ["amount_usd", "order_id"], now,
                                 _dt.timedelta(days=ttl_days)).select(
        "request_id", "customer_id", "amount_usd", "order_id")


def churn_training_set(spark: SparkSession, tables_dir: str, first_day="2026-01-31", last_day="2026-03-02",
                       days: int = 30, target: str | None = None) -> DataFrame:
    """Labelled rows for churn analysis, one per day and active customer,
    written by day; replaces the dataset."""
    work = target or job_folder(spark, "churn_training_set")
    rows = churn_training_rows(table(spark, tables_dir, "order_extracts"), table(spark, tables_dir, "crm_customers"),
                               table(spark, tables_dir, "source_records"), first_day, last_day, days)
    files.write_parquet(rows.withColumn("as_of_day", utc_date("as_of")), work, partition_by=["as_of_day"])
    return spark.read.parquet(work).drop("as_of_day")
