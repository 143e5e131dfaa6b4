"""Declared schemas of the shop's raw tables and a reader for a folder of them.

Raw inputs are read with declared schemas rather than inferred ones, so a job
sees the same types on every run and Parquet readers can prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeworks.sources.schema import BOOL, INT, LONG, STRING, STRINGS, TIMESTAMP, schema

ORDER_EXTRACTS = schema(
    ("order_id", STRING), ("customer_id", STRING), ("status", STRING), ("amount_cents", LONG),
    ("placed_at", TIMESTAMP), ("updated_at", TIMESTAMP), ("items", STRINGS), ("note", STRING),
    ("dt", STRING))
CRM_CUSTOMERS = schema(
    ("customer_id", STRING), ("email", STRING), ("domain", STRING), ("name", STRING),
    ("status", STRING), ("nation_key", INT), ("signup_at", TIMESTAMP), ("updated_at", TIMESTAMP))
TOPIC_RECORDS = schema(
    ("offset", LONG), ("partition", INT), ("key", STRING), ("value", STRING), ("timestamp", TIMESTAMP))
SOURCE_RECORDS = schema(
    ("offset", LONG), ("topic", STRING), ("partition", INT), ("key", STRING), ("value", STRING),
    ("timestamp", TIMESTAMP))
KG_TRIPLES = schema(
    ("subject", STRING), ("predicate", STRING), ("object", STRING), ("object_is_iri", BOOL),
    ("source", STRING), ("ingested_at", TIMESTAMP))
EDGE_LINES = schema(("line", STRING))
FEATURE_REQUESTS = schema(
    ("request_id", LONG), ("customer_id", STRING), ("order_id", STRING),
    ("event_timestamp", TIMESTAMP))
NATION = schema(("n_nationkey", INT), ("n_name", STRING), ("n_regionkey", INT))

SCHEMAS: dict[str, StructType] = {
    "order_extracts": ORDER_EXTRACTS,
    "crm_customers": CRM_CUSTOMERS,
    "order_changes": TOPIC_RECORDS,
    "order_events": TOPIC_RECORDS,
    "source_records": SOURCE_RECORDS,
    "kg_triples": KG_TRIPLES,
    "edge_lines": EDGE_LINES,
    "feature_requests": FEATURE_REQUESTS,
    "nation": NATION,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream that picks up its new files.

    The table may be one file, several files whose names start with its
    name, or a folder of part files.  The stream replays the landed records
    from the beginning and then follows new ones.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
