"""Dimensions that keep every version of a row, and facts tied to the version of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.iri import normalize_text
from lakeworks.operators.cdc import dedupe_offsets, keyed_changes
from lakeworks.operators.sequence import number_within


def customer_versions(records: DataFrame) -> DataFrame:
    """Every version of each customer record, from the change stream of one topic.

    Columns: ``customer_key, version`` (the offset of its change), ``email,
    domain, name, status`` as stored, and the times between which it was
    valid.  ``valid_from`` is null for a key's first version, which counts as
    valid from always, and ``valid_to``, the time of the key's next change,
    is null for a version still valid.  Deletes end a version and start none.
    """
    changes = keyed_changes(dedupe_offsets(records)).select(
        "key", "offset", "timestamp", "is_delete", *(F.try_element_at("after", F.lit(name)).alias(name)
                                                     for name in ("email", "domain", "name", "status")))
    # Numbered backwards, the row before a change is the key's next change.
    changes = number_within(changes.withColumn("_back", -F.col("offset")), ["key"], ["_back"],
                            previous={"valid_to": "timestamp"})
    versions = changes.where("not is_delete")
    first = versions.groupBy("key").agg(F.min("offset").alias("_first"))
    return versions.join(first, "key").select(
        F.col("key").alias("customer_key"), F.col("offset").alias("version"), "email", "domain", "name", "status",
        F.when(F.col("offset") != F.col("_first"), F.col("timestamp")).alias("valid_from"), "valid_to")


def orders_with_versions(orders: DataFrame, customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders with the customer version valid when they were placed.

    An order's customer gives its e-mail, which names the versions; of
    several valid ones the newest counts.  Orders without one stay, with
    nulls.  ``order_id`` is unique in ``orders``.
    """
    order_columns = ["order_id", "customer_id", "placed_at", "status", "amount_cents"]
    emails = customers.select("customer_id", normalize_text(F.col("email")).alias("_email")).where("_email <> ''")
    dimension = versions.select(
        normalize_text(F.col("email")).alias("_email"), "valid_from", "valid_to",
        F.struct(F.col("version").alias("customer_version"), F.col("name").alias("customer_name"),
                 F.col("status").alias("customer_status")).alias("_version")).where("_email <> ''")
    placed = F.col("placed_at")
    valid = (placed.isNotNull() & (F.col("valid_from").isNull() | (placed >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (placed < F.col("valid_to"))))
    known = orders.select(*order_columns).join(emails, "customer_id", "left").alias("o")
    matched = known.join(dimension.alias("d"), (F.col("o._email") == F.col("d._email")) & valid, "left")
    return matched.groupBy(*order_columns).agg(F.max("_version").alias("_version")).select(*order_columns, "_version.*")
