"""Data quality checks.

Each check is an aggregation whose result has one row per check; several
checks over one table are computed in a single pass where they can be.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import is_blank_id, to_instant, utc_date
from lakeworks.operators.orders import ALLOWED_STATUSES


class EmptyPartitionError(RuntimeError):
    """An expected partition of a load holds no rows."""


def _report(agg: DataFrame, names: list[str], label: str = "check_name",
            value: str = "failing") -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


def check_not_null(df: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
    """Rows failing ``not null`` per column, in one pass: ``(check_name, failing)``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}_not_null") for c in columns])
    return _report(agg, [f"{prefix}{c}_not_null" for c in columns])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-null keys that occur more than once, with their counts."""
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return df.where(known).groupBy(*keys).count().where(F.col("count") > 1)


def check_unique(df: DataFrame, keys: list[str], name: str | None = None) -> DataFrame:
    """``(check_name, failing)``: the number of key values held by several rows."""
    label = name or f"{'_'.join(keys)}_unique"
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias(label)).transform(
        lambda a: _report(a, [label]))


def day_calendar(spark, first_day, last_day) -> DataFrame:
    """One row per calendar day, as ``YYYY-MM-DD`` text, from the parameters alone."""
    first = to_instant(first_day).date()
    last = to_instant(last_day).date()
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last),
                                                      F.expr("interval 1 day"))).alias("d")) \
        .select(F.date_format("d", "yyyy-MM-dd").alias("dt"))


def check_partition_rows(df: DataFrame, expected: DataFrame, column: str = "dt",
                         fail: bool = False) -> DataFrame:
    """Row count per expected partition value, with ``is_empty``.

    ``expected`` holds the values (one column named ``column``).  With
    ``fail`` the load is stopped by ``EmptyPartitionError`` when a value has
    no rows; the check reads only counts.
    """
    counts = (df.join(expected.select(column), column, "left_semi")
                .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
    report = (expected.join(counts, column, "left")
                      .select(column, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
                      .withColumn("is_empty", F.col("row_count") == 0))
    if fail:
        empty = [r[column] for r in report.where("is_empty").select(column).collect()]
        if empty:
            more = f" and {len(empty) - 20} more" if len(empty) > 20 else ""
            raise EmptyPartitionError(f"no rows for {column} in {empty[:20]}{more}")
    return report


def load_metrics(df: DataFrame, keep) -> DataFrame:
    """``row_count`` and ``rows_dropped`` of a cleaning step, in one pass.

    ``keep`` is the condition the cleaning step keeps rows by.
    """
    return df.agg(F.count(F.lit(1)).alias("rows_in"),
                  F.count_if(F.coalesce(keep, F.lit(False))).alias("row_count")) \
             .withColumn("rows_dropped", F.col("rows_in") - F.col("row_count"))


ORDER_CHECKS = ["order_id_null", "order_id_empty", "order_id_padded", "order_id_duplicate",
                "customer_id_null", "customer_id_unknown", "amount_null", "amount_not_positive",
                "amount_over_int32", "status_not_allowed", "items_null", "repeated_rows",
                "late_extract"]


def orders_quality_report(extracts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order check with its failing count.

    Row-level checks run in one aggregation.  Duplicate ids, repeated rows
    and unknown customers each aggregate first, so a customer holding a
    large share of the orders is reduced to one row before any join.
    """
    oid, cents = F.col("order_id"), F.col("amount_cents")
    row_checks = extracts.agg(
        F.count_if(oid.isNull()).alias("order_id_null"),
        F.count_if(oid == "").alias("order_id_empty"),
        F.count_if(oid != F.trim(oid)).alias("order_id_padded"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_id_null"),
        F.count_if(cents.isNull()).alias("amount_null"),
        F.count_if(cents <= 0).alias("amount_not_positive"),
        F.count_if(cents > 2147483647).alias("amount_over_int32"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES)).alias(
            "status_not_allowed"),
        F.count_if(F.col("items").isNull()).alias("items_null"),
        F.count_if(F.to_date("dt") > F.date_add(utc_date("updated_at"), 1)).alias("late_extract"),
        F.count(F.lit(1)).alias("_rows"))
    dup_ids = duplicate_keys(extracts, ["order_id"]).agg(
        F.count(F.lit(1)).alias("order_id_duplicate"))
    repeated = (extracts.groupBy(*extracts.columns).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows")))
    per_customer = extracts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    unknown = (per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
                           .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("customer_id_unknown")))
    parts = (_report(row_checks.drop("_rows"), [c for c in ORDER_CHECKS if c in row_checks.columns])
             .unionByName(_report(dup_ids, ["order_id_duplicate"]))
             .unionByName(_report(repeated, ["repeated_rows"]))
             .unionByName(_report(unknown, ["customer_id_unknown"])))
    order = F.array_position(F.array(*[F.lit(c) for c in ORDER_CHECKS]), F.col("check_name"))
    return parts.select("check_name", F.col("failing").cast("long")).orderBy(order)
