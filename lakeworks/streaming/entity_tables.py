"""One current table for each entity type, fed by all source systems."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeworks.operators.cdc import keyed_changes
from lakeworks.operators.entities import (DEFAULT_BASE_IRI, DEFAULT_RULES, EntityRules, as_text_map, classify_topics,
                                          parse_after, record_iri)
from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming import slices
from lakeworks.streaming.runtime import start

# Columns that every table has, beside one for each field of its records.
RECORD_COLUMNS = ["_topic", "_key", "_offset", "_iri", "_deleted"]
# Entry of a column's metadata with the name of the field it holds.
FIELD = "field"


def field_columns(schema: StructType) -> dict[str, str]:
    """Column of each field of a stored table."""
    return {column.metadata[FIELD]: column.name for column in schema.fields if FIELD in column.metadata}


def with_new_fields(columns: dict[str, str], fields: list[str]) -> dict[str, str]:
    """Give each field that has no column yet one of its own.

    A column is called like its field, with ``_`` for signs that are no
    letters or digits; a number follows where only case or such signs tell
    two fields apart, as column names ignore case.
    """
    columns = dict(columns)
    taken = {name.lower() for name in [*RECORD_COLUMNS, *columns.values()]}
    for field in sorted(set(fields) - set(columns)):
        plain = re.sub(r"\W", "_", field) or "_"
        name, number = plain, 1
        while name.lower() in taken:
            number += 1
            name = f"{plain}_{number}"
        taken.add(name.lower())
        columns[field] = name
    return columns


def _newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["_topic", "_key"], ["_offset"]).select(*rows.columns)


def stream_entity_tables(stream: DataFrame, target: str, checkpoint: str, rules: EntityRules = DEFAULT_RULES,
                         base_iri: str = DEFAULT_BASE_IRI, trigger: dict | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Keep a table for each entity type in step with the change streams.

    A record's row is its newest image by offset, whenever that arrives; a
    delete removes it.  A field seen for the first time, also in an image
    that is already replaced, adds a column; stored rows are not rewritten
    and read as null there.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = keyed_changes(batch).withColumn("entity_type", classify_topics(F.col("topic"), rules))
        changes = changes.where("entity_type is not null")
        newest = latest_per_key(changes, ["topic", "key"], ["offset"],
                                ["entity_type", "offset", "value", "after", "is_delete"],
                                {"field_lists": F.collect_set(F.map_keys("after"))}).persist()
        seen = newest.select("entity_type", F.explode(F.flatten("field_lists")).alias("name")).groupBy("entity_type").agg(
            F.collect_set("name").alias("names"))
        fields = {row["entity_type"]: row["names"] for row in seen.collect()}
        for entity_type in rules.entity_types:
            table = f"{target}/{entity_type}"
            columns = with_new_fields(field_columns(slices.schema_before(spark, table, batch_id)), fields.get(entity_type, []))
            iri = record_iri(F.col("entity_type"), as_text_map(parse_after(F.col("value"))), rules, base_iri)
            rows = newest.where(F.col("entity_type") == entity_type).select(
                F.col("topic").alias("_topic"), F.col("key").alias("_key"), F.col("offset").alias("_offset"),
                F.when(~F.col("is_delete"), iri).alias("_iri"), F.col("is_delete").alias("_deleted"),
                *(F.try_element_at("after", F.lit(field)).alias(name, metadata={FIELD: field})
                  for field, name in columns.items()))
            slices.add_slice(rows, table, batch_id, _newest)
        newest.unpersist()

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def read_entity_table(spark: SparkSession, target: str, entity_type: str) -> DataFrame:
    """Live records of one entity type, with a column for every field they ever had."""
    return slices.read_merged(spark, f"{target}/{entity_type}", _newest, all_columns=True).where("not _deleted").drop("_deleted")
