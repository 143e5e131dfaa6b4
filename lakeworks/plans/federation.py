"""Cross-source jobs: lake orders with operational customers and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import cents_to_usd, utc_date
from lakeworks.operators.federation import attach_dimension, federated_join
from lakeworks.plans.common import current_orders_of, table
from lakeworks.sources.files import read_jdbc


def operational_customers(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                          jdbc_table: str = "crm_customers", properties: dict | None = None) -> DataFrame:
    """The customer table of the operational database, read in place over
    JDBC when a URL is given; otherwise its landed copy in ``tables_dir``."""
    if jdbc_url:
        return read_jdbc(spark, jdbc_url, jdbc_table, properties)
    return table(spark, tables_dir, "crm_customers")


def orders_with_customer_details(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                                 properties: dict | None = None) -> DataFrame:
    """Current lake orders joined to their operational customer rows."""
    orders = current_orders_of(spark, tables_dir).select(
        "order_id", "customer_id", "status", cents_to_usd("amount_cents").alias("amount_usd"))
    customers = operational_customers(spark, tables_dir, jdbc_url, properties=properties).select(
        "customer_id", "name", "email", "nation_key")
    return federated_join(orders, customers, ["customer_id"]).select(
        "order_id", "customer_id", "status", "amount_usd", "name", "email", "nation_key")


def orders_with_fixed_nation(spark: SparkSession, tables_dir: str, nation_key: int = 1) -> DataFrame:
    """Every order row with the nation rows chosen by a condition on the nation alone."""
    orders = table(spark, tables_dir, "order_extracts").where(F.col("order_id").isNotNull())
    nation = table(spark, tables_dir, "nation")
    attached = attach_dimension(orders.select("order_id", cents_to_usd("amount_cents").alias("amount_usd")),
                                nation, F.col("n_nationkey") == F.lit(nation_key), ["n_name"])
    return attached.select("order_id", "amount_usd", F.col("n_name").alias("nation_name"))


def nation_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, revenue and distinct customers per nation.

    Orders are first reduced to one row per (customer, day), so the join to
    customers carries a customer's day once however many orders it placed.
    """
    per_day = (current_orders_of(spark, tables_dir).where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", utc_date("placed_at").alias("order_date"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents")))
    customers = table(spark, tables_dir, "crm_customers").select("customer_id", "nation_key")
    nation = table(spark, tables_dir, "nation").select(F.col("n_nationkey").alias("nation_key"),
                                                       F.col("n_name").alias("nation_name"))
    joined = per_day.join(customers, "customer_id").join(nation, "nation_key")
    return (joined.groupBy("nation_name", "order_date")
                  .agg(F.sum("n").alias("order_count"), cents_to_usd(F.sum("cents")).alias("revenue_usd"),
                       F.count_distinct("customer_id").alias("customers")))
