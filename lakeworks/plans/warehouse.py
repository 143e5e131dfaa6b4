"""Warehouse jobs: the star schema of orders, and current tables of all source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import is_blank_id
from lakeworks.operators import dimensions
from lakeworks.operators.entities import DEFAULT_BASE_IRI, DEFAULT_RULES, EntityRules
from lakeworks.plans.common import table
from lakeworks.session import job_folder
from lakeworks.sources.files import write_parquet
from lakeworks.sources.tables import stream_table
from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming.entity_tables import field_columns, read_entity_table, stream_entity_tables


def orders_star_schema_build(spark: SparkSession, tables_dir: str, topic: str = "postgres.public.customers",
                             target: str | None = None) -> DataFrame:
    """Write the customer dimension with all its versions, and the order facts
    with the version valid when each order was placed; returns the facts."""
    work = target or job_folder(spark, "orders_star_schema")
    records = table(spark, tables_dir, "source_records").where(F.col("topic") == topic)
    write_parquet(dimensions.customer_versions(records), f"{work}/customer_versions")
    orders = latest_per_key(table(spark, tables_dir, "order_extracts").where(~is_blank_id("order_id")), ["order_id"],
                            ["updated_at", "amount_cents", "status", "customer_id", "placed_at"],
                            ["customer_id", "placed_at", "status", "amount_cents"])
    write_parquet(dimensions.orders_with_versions(orders, table(spark, tables_dir, "crm_customers"),
                                                  spark.read.parquet(f"{work}/customer_versions")), f"{work}/orders")
    return spark.read.parquet(f"{work}/orders")


def silver_tables_sync(spark: SparkSession, tables_dir: str, rules: EntityRules = DEFAULT_RULES,
                       base_iri: str = DEFAULT_BASE_IRI, target: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current table per entity type in step with all source systems,
    resumable from its checkpoint; returns the live records of all of them."""
    work = target or job_folder(spark, "silver_tables")
    stream_entity_tables(stream_table(spark, tables_dir, "source_records", max_files_per_trigger), f"{work}/tables",
                         f"{work}/_checkpoint", rules, base_iri, trigger)
    live = None
    for entity_type in rules.entity_types:
        rows = read_entity_table(spark, f"{work}/tables", entity_type)
        pairs = [column for field, name in field_columns(rows.schema).items() for column in (F.lit(field), F.col(name))]
        fields = F.create_map(*pairs).cast("map<string, string>")
        rows = rows.select(F.lit(entity_type).alias("entity_type"), F.col("_topic").alias("topic"),
                           F.col("_key").alias("record_key"), F.col("_iri").alias("iri"),
                           F.col("_offset").alias("last_offset"), fields.alias("fields"))
        live = rows if live is None else live.unionByName(rows)
    return live
