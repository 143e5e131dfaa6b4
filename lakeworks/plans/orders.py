"""Batch order jobs: loads, merges, marts, flows and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.functions.columns import cents_to_usd, is_blank_id, ts_lit
from lakeworks.operators import orders as ops
from lakeworks.operators import quality
from lakeworks.plans.common import DEFAULT_NOW, current_orders_of, table
from lakeworks.session import job_folder
from lakeworks.sources import files, versions
from lakeworks.sources.schema import BOOL, DOUBLE, TIMESTAMP, extend
from lakeworks.sources.tables import ORDER_EXTRACTS, table_path

log = logging.getLogger(__name__)

LOADED_ORDERS = extend(ORDER_EXTRACTS, ("amount_usd", DOUBLE), ("processed_at", TIMESTAMP))
FLAGGED_ORDERS = extend(ORDER_EXTRACTS, ("amount_usd", DOUBLE), ("is_high_value", BOOL))


def orders_batch_load(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                      target: str | None = None) -> DataFrame:
    """Load landed raw orders into a table: drop rows without an order id, add
    dollars and processing time, and replace the whole table."""
    target = target or job_folder(spark, "orders_batch_load")
    raw = table(spark, tables_dir, "order_extracts")
    written = files.replace_table(ops.clean_orders(raw, now), target)
    log.info("orders_batch_load wrote %d rows to %s", written, target)
    return spark.read.schema(LOADED_ORDERS).parquet(target)


LANDED_ORDERS = StructType([f for f in ORDER_EXTRACTS.fields if f.name != "items"])


def landed_orders_load(spark: SparkSession, landing_dir: str, now=DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Load a landing folder of raw order CSV files: drop rows without an order
    id, add dollars and processing time, and replace the whole table.

    Fields come back exactly as landed, and empty ones as null."""
    target = target or job_folder(spark, "landed_orders_load")
    landed = files.read_csv(spark, landing_dir, LANDED_ORDERS)
    written = files.replace_table(ops.clean_orders(landed, now), target)
    log.info("landed_orders_load wrote %d rows to %s", written, target)
    return spark.read.schema(extend(LANDED_ORDERS, ("amount_usd", DOUBLE), ("processed_at", TIMESTAMP))).parquet(target)


def merge_extract_days(spark: SparkSession, extracts: DataFrame, target: str, now=DEFAULT_NOW,
                       days: list[str] | None = None) -> int:
    """Merge extract days into the versioned orders table at ``target``.

    Each day becomes one version, stored under its date (``20260215``): its
    rows with an order id, reduced to the newest row per order id, with
    dollars and processing time.  Reading the table merges the versions by
    order id, so a later day's row replaces the stored one in full.  A daily
    schedule may pass only a day's own rows, in any order of days, or limit
    the run by ``days``; replaying a day rewrites only its own version.
    """
    rows = extracts if days is None else extracts.where(F.col("dt").isin(list(days)))
    rows = ops.clean_orders(rows, now).withColumn("version", F.replace("dt", F.lit("-"), F.lit("")).cast("int"))
    order = [c for c in ops.CURRENT_ORDER_PREFERENCE if c != "dt"]
    daily = versions.latest_per_key(rows, ["version", "order_id"], order).select(*LOADED_ORDERS.fieldNames(), "version")
    return versions.write_versions(daily.unionByName(_days_without_orders(extracts, days), allowMissingColumns=True), target)


def _days_without_orders(extracts: DataFrame, days: list[str] | None) -> DataFrame:
    """The versions of days without any order id, which have one row without an
    id, so that they count as loads."""
    rows = extracts if days is None else extracts.where(F.col("dt").isin(list(days)))
    version = F.replace("dt", F.lit("-"), F.lit("")).cast("int").alias("version")
    return rows.groupBy(version).agg(F.count("order_id").alias("ids")).where("ids = 0").select("version")


def merged_as_of(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The merged orders table after load ``version``, by default the newest."""
    return versions.read_as_of(spark, path, LOADED_ORDERS, ["order_id"], version).where("order_id is not null")


def merged_orders(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                  target: str | None = None) -> str:
    target = target or job_folder(spark, "orders_merged")
    merge_extract_days(spark, table(spark, tables_dir, "order_extracts"), target, now)
    return target


def orders_batch_merge(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                       target: str | None = None) -> DataFrame:
    """Merge each extract day, in ascending order, into the current orders
    table by order id; the table after the last day."""
    path = merged_orders(spark, tables_dir, now, target)
    return merged_as_of(spark, path)


def orders_count_as_of(spark: SparkSession, tables_dir: str, version: int = 1,
                       target: str | None = None) -> DataFrame:
    """Row count of the merged orders table as it stood after load ``version``."""
    path = merged_orders(spark, tables_dir, target=target)
    snapshot = merged_as_of(spark, path, version)
    return snapshot.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(int(version)).alias("version"), "row_count")


DIFF_COLUMNS = ["customer_id", "status", "amount_cents", "placed_at", "updated_at", "items",
                "note", "dt", "amount_usd"]


def orders_version_diff(spark: SparkSession, tables_dir: str, from_version: int = 1,
                        to_version: int | None = None, target: str | None = None) -> DataFrame:
    """Order ids inserted or changed between two versions of the merged table
    (``to_version`` defaults to the newest)."""
    path = merged_orders(spark, tables_dir, target=target)
    if to_version is None:
        to_version = len(versions.list_versions(spark, path, LOADED_ORDERS))
    if from_version >= to_version:
        raise ValueError("from_version must be lower than to_version")
    old = merged_as_of(spark, path, from_version)
    new = merged_as_of(spark, path, to_version)
    old = old.select("order_id", *[F.col(c).alias(f"old_{c}") for c in DIFF_COLUMNS],
                     F.lit(True).alias("_old"))
    joined = new.join(old, "order_id", "left")
    same = F.lit(True)
    for c in DIFF_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("_old").isNull(), F.lit("inserted")).when(~same, F.lit("updated"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
                  .select("order_id", "change", F.col("old_status").alias("from_status"),
                          F.col("status").alias("to_status"),
                          F.col("old_amount_cents").alias("from_amount_cents"),
                          F.col("amount_cents").alias("to_amount_cents")))


def warehouse_data_tests(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """The seven declared data tests as ``(check_name, failing)``."""
    return (quality.check_not_null(raw, ["order_id", "customer_id", "amount_cents"], "raw_")
            .unionByName(quality.check_unique(raw, ["order_id"], "raw_order_id_unique"))
            .unionByName(quality.check_not_null(mart, ["order_date", "order_count",
                                                       "total_revenue_usd"], "mart_")))


def orders_warehouse_build(spark: SparkSession, tables_dir: str, target: str | None = None,
                           fail_on_test: bool = False) -> DataFrame:
    """Stage raw orders as a view, publish the daily revenue mart as a table
    and run the declared data tests on both."""
    target = target or job_folder(spark, "orders_summary")
    raw = table(spark, tables_dir, "order_extracts")
    staged = files.materialize(ops.stage_orders(raw), "stg_orders", "view")
    mart = files.materialize(ops.daily_order_summary(staged), "orders_summary", "table", target)
    report = warehouse_data_tests(raw, mart).collect()
    failures = {r["check_name"]: r["failing"] for r in report if r["failing"]}
    if failures:
        log.warning("orders_warehouse_build data tests failing: %s", failures)
        if fail_on_test:
            raise AssertionError(f"data tests failed: {failures}")
    return mart.orderBy(F.col("order_date").desc_nulls_last(), F.col("status").asc_nulls_first())


def orders_warehouse_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse build's seven declared data tests as rows
    ``check_name, failing``: null ids, customers and amounts and repeated
    order ids in the raw orders, and null dates, counts and revenue in the
    daily mart, so a scheduler or a dashboard can act on each test."""
    raw = table(spark, tables_dir, "order_extracts")
    return warehouse_data_tests(raw, ops.daily_order_summary(ops.stage_orders(raw)))


def orders_asset_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep valid raw orders and summarise count, revenue and average order
    value, with the rows kept and dropped, in one pass over the input."""
    raw = table(spark, tables_dir, "order_extracts")
    valid = ops.valid_order_condition()
    agg = raw.agg(F.count_if(valid).alias("order_count"),
                  F.coalesce(F.sum(F.when(valid, F.col("amount_cents"))), F.lit(0)).alias("cents"),
                  F.count(F.lit(1)).alias("rows_in"))
    n1 = F.greatest(F.col("order_count"), F.lit(1))
    return agg.select(
        "order_count",
        cents_to_usd("cents").alias("total_revenue_usd"),
        cents_to_usd(ops.round_half_up_cents(F.col("cents"), n1)).alias("avg_order_value"),
        "rows_in",
        (F.col("rows_in") - F.col("order_count")).alias("rows_dropped"))


def high_value_orders_flow(spark: SparkSession, tables_dir: str, threshold: int = 10000,
                           target: str | None = None) -> DataFrame:
    """Drop orders without an id, add dollars and a high-value flag, and
    replace the output dataset."""
    target = target or job_folder(spark, "high_value_orders")
    raw = table(spark, tables_dir, "order_extracts")
    written = files.write_parquet(ops.flag_high_value(raw, threshold), target)
    log.info("high_value_orders_flow wrote %d rows", written)
    return spark.read.schema(FLAGGED_ORDERS).parquet(target)


def orders_partition_load(spark: SparkSession, tables_dir: str, ds: str = "2026-02-15",
                          target: str | None = None, threshold: int = 10000) -> DataFrame:
    """Load one extract day: check it has rows, transform it and replace only
    that day's slice of the target."""
    target = target or job_folder(spark, "orders_by_day")
    day = files.read_partition(spark, table_path(tables_dir, "order_extracts"), ds,
                               schema=ORDER_EXTRACTS)
    if day.limit(1).count() == 0:
        raise quality.EmptyPartitionError(f"extract day {ds} has no rows")
    written = files.replace_where(ops.flag_high_value(day, threshold), target, {"dt": ds})
    log.info("orders_partition_load replaced dt=%s with %d rows", ds, written)
    out = files.read_sliced_table(spark, target, FLAGGED_ORDERS)
    return out.where(F.col("dt") == F.lit(ds)).select(*FLAGGED_ORDERS.fieldNames())


def recent_orders(spark: SparkSession, tables_dir: str, today=DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Orders processed (``updated_at``) in the last ``days`` days, with the processing day."""
    raw = table(spark, tables_dir, "order_extracts").where(F.col("order_id").isNotNull())
    return (ops.recent_orders(raw, today, days, time_column="updated_at")
               .select("order_id", "customer_id", "status",
                       cents_to_usd("amount_cents").alias("amount_usd"), "order_date"))


def top_orders(spark: SparkSession, tables_dir: str, min_cents: int = 5000, k: int = 20) -> DataFrame:
    """The ``k`` largest current orders strictly above ``min_cents``."""
    return ops.top_orders(current_orders_of(spark, tables_dir), min_cents, k)


def extract_partition_counts(spark: SparkSession, tables_dir: str, first_day: str = "2026-01-01",
                             last_day: str = "2026-03-31", fail: bool = True) -> DataFrame:
    """Rows per expected extract day; the load fails when a day is empty."""
    raw = table(spark, tables_dir, "order_extracts")
    expected = quality.day_calendar(spark, first_day, last_day)
    return quality.check_partition_rows(raw, expected, "dt", fail=fail)


def orders_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality report over raw orders against the customer master."""
    return quality.orders_quality_report(table(spark, tables_dir, "order_extracts"),
                                         table(spark, tables_dir, "crm_customers"))
