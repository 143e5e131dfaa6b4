"""Order cleaning, staging, marts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import (cents_to_usd, is_blank_id, round_half_up_cents,
                                         ts_lit, utc_date, utc_day_start, to_instant)
from lakeworks.sources.versions import latest_per_key

ALLOWED_STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled"]

# Order of preference between versions of one order: the newest update, then
# the larger amount, then the greater status text; nulls rank lowest.  The
# remaining columns only make the choice deterministic.
CURRENT_ORDER_PREFERENCE = ["updated_at", "amount_cents", "status", "dt", "customer_id",
                            "placed_at", "note", "items"]


def clean_orders(df: DataFrame, now) -> DataFrame:
    """Drop rows with a null ``order_id``; add ``amount_usd`` and ``processed_at``."""
    return (df.where(F.col("order_id").isNotNull())
              .withColumns({"amount_usd": cents_to_usd("amount_cents"),
                            "processed_at": ts_lit(now)}))


def stage_orders(df: DataFrame) -> DataFrame:
    """Staging model: fixed types with 64-bit amounts, ``amount_usd``, no null ids."""
    return (df.where(F.col("order_id").isNotNull())
              .select(F.col("order_id").cast("string").alias("order_id"),
                      F.col("customer_id").cast("string").alias("customer_id"),
                      F.col("status").cast("string").alias("status"),
                      F.col("amount_cents").cast("long").alias("amount_cents"),
                      cents_to_usd(F.col("amount_cents").cast("long")).alias("amount_usd"),
                      F.col("placed_at").cast("timestamp").alias("placed_at"),
                      F.col("updated_at").cast("timestamp").alias("updated_at")))


def flag_high_value(df: DataFrame, threshold: int = 10000) -> DataFrame:
    """Drop null or empty ids; add ``amount_usd`` and ``is_high_value``
    (``amount_cents > threshold``, null for a null amount)."""
    return (df.where(~is_blank_id("order_id"))
              .withColumns({"amount_usd": cents_to_usd("amount_cents"),
                            "is_high_value": F.col("amount_cents") > F.lit(threshold)}))


def valid_order_condition():
    return (~is_blank_id("order_id")) & F.coalesce(F.col("amount_cents") > 0, F.lit(False))


def keep_valid_orders(df: DataFrame) -> DataFrame:
    """Rows with a non-empty id and ``amount_cents > 0``, with ``amount_usd``."""
    return df.where(valid_order_condition()).withColumn("amount_usd", cents_to_usd("amount_cents"))


def recent_orders(df: DataFrame, today, days: int = 7, time_column: str = "processed_at") -> DataFrame:
    """Rows processed at or after midnight UTC ``days`` before ``today``,
    with ``order_date``, the start of the processing day."""
    start = to_instant(today)
    start = start.replace(hour=0, minute=0, second=0, microsecond=0)
    import datetime as _dt
    start = start - _dt.timedelta(days=days)
    return (df.where(F.col(time_column) >= ts_lit(start))
              .withColumn("order_date", utc_day_start(time_column)))


def current_orders(extracts: DataFrame) -> DataFrame:
    """One row per order id (neither null nor empty, compared as stored):
    the newest version by ``updated_at``, then amount, then status."""
    valid = extracts.where(~is_blank_id("order_id"))
    keep = [c for c in extracts.columns if c != "order_id"]
    order = [c for c in CURRENT_ORDER_PREFERENCE if c in extracts.columns]
    return latest_per_key(valid, ["order_id"], order, keep).select(*extracts.columns)


def daily_order_summary(df: DataFrame, time_column: str = "placed_at") -> DataFrame:
    """Per UTC order date and status: count, revenue, average order value,
    first and last order time; newest date first, then status."""
    cents = F.col("amount_cents")
    return (df.groupBy(utc_date(time_column).alias("order_date"), F.col("status"))
              .agg(F.count(F.lit(1)).alias("order_count"),
                   F.sum(cents).alias("_cents"),
                   F.count(cents).alias("_n"),
                   F.min(time_column).alias("first_order_at"),
                   F.max(time_column).alias("last_order_at"))
              .select("order_date", "status", "order_count",
                      cents_to_usd("_cents").alias("total_revenue_usd"),
                      (F.col("_cents").cast("double") / F.col("_n") / F.lit(100.0)).alias(
                          "avg_order_value_usd"),
                      "first_order_at", "last_order_at")
              .orderBy(F.col("order_date").desc_nulls_last(), F.col("status").asc_nulls_first()))


def revenue_summary(valid: DataFrame) -> DataFrame:
    """One row: order count, revenue and average order value, rounded half
    up to cents from the exact integer sums; zeros on empty input."""
    agg = valid.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents"))
    n1 = F.greatest(F.col("n"), F.lit(1))
    return agg.select(
        F.col("n").alias("order_count"),
        cents_to_usd(F.col("cents")).alias("total_revenue_usd"),
        cents_to_usd(round_half_up_cents(F.col("cents"), n1)).alias("avg_order_value"))


def customer_order_totals(orders: DataFrame, n: int = 20) -> DataFrame:
    """Per customer: order count and summed cents; the ``n`` with most orders,
    ties by customer id."""
    return (orders.groupBy("customer_id")
                  .agg(F.count("order_id").alias("order_count"),
                       F.sum("amount_cents").alias("total_cents"))
                  .orderBy(F.col("order_count").desc(), F.col("customer_id").asc())
                  .limit(n))


def top_orders(orders: DataFrame, min_cents: int = 5000, k: int = 20) -> DataFrame:
    """Id and status of the ``k`` largest orders strictly above ``min_cents``."""
    return (orders.where(F.col("amount_cents") > F.lit(min_cents))
                  .orderBy(F.col("amount_cents").desc(), F.col("order_id").asc())
                  .limit(k)
                  .select("order_id", "status", "amount_cents"))
