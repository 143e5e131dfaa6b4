"""Shared inputs of the named jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.orders import current_orders
from lakeworks.sources.tables import read_table

UTC = _dt.timezone.utc
# Clock used by the jobs unless a run passes its own: the end of the data's quarter.
DEFAULT_NOW = _dt.datetime(2026, 4, 1, tzinfo=UTC)
# Namespaces of the shop's knowledge graph as stored in its triple table.
SHOP_BASE_IRI = "https://company.example"
SHOP_ONTOLOGY = "https://company.example/ontology#"

# DuckDB form of the current-orders rule, shared by the reference SQL of the jobs.
CURRENT_ORDERS_CTE = """
cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, items DESC NULLS LAST) = 1
)"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def current_orders_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders: the newest extract row of every order id.

    The long ``note`` texts, which no job on current orders uses, are not read.
    """
    return current_orders(table(spark, tables_dir, "order_extracts").drop("note"))
