"""Jobs on customers across all systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.iri import normalize_text
from lakeworks.operators import identity, interactions
from lakeworks.operators.sequence import number_within
from lakeworks.plans.common import table
from lakeworks.session import job_folder
from lakeworks.sources.tables import stream_table
from lakeworks.streaming.groups import read_groups, stream_groups


def customer_interaction_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order, invoice, payment and support ticket of each customer, by
    e-mail and in time order, with the time of the one before."""
    customers = table(spark, tables_dir, "crm_customers")
    rows = interactions.record_interactions(table(spark, tables_dir, "source_records")).unionByName(
        interactions.order_interactions(table(spark, tables_dir, "order_extracts"), customers))
    placed = number_within(rows.where("email <> ''"), ["email"], ["happened_at", "source", "reference"],
                           previous={"previous_at": "happened_at"})
    return placed.select("email", "position", "happened_at", "previous_at", "kind", "source", "reference", "amount_cents")


def identity_key_audit(spark: SparkSession, tables_dir: str,
                       keys: tuple[str, ...] = ("email+domain", "email", "name+domain")) -> DataFrame:
    """How far candidate key fields for customer IRIs agree with reviewed pairs."""
    records = identity.customer_records(table(spark, tables_dir, "source_records"), table(spark, tables_dir, "crm_customers"))
    return identity.audit_identity_keys(table(spark, tables_dir, "match_reviews"), records, list(keys))


def customer_members(images: DataFrame) -> DataFrame:
    """Images of customer records under their normalized e-mail; those without one are left out."""
    after = F.from_json("value", "struct<after: struct<email: string, name: string, domain: string, status: string>>")["after"]
    rows = images.withColumn("after", after).select(
        "topic", "key", "offset", "timestamp", normalize_text(F.col("after.email")).alias("email"),
        "after.name", "after.domain", "after.status")
    return rows.where("email <> ''")


def customer_masters(members: DataFrame) -> DataFrame:
    """One row for each e-mail; of several values the newest one survives."""
    survivors = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("offset"))).alias(name) for name in ("name", "domain", "status")]
    status = normalize_text(F.col("status"))
    return members.groupBy("email").agg(
        *survivors, F.array_sort(F.collect_set(F.substring_index("topic", ".", 1))).alias("systems"),
        F.count(F.lit(1)).alias("records"), F.coalesce(F.min(status) != F.max(status), F.lit(False)).alias("status_conflict"),
        F.max("timestamp").alias("last_changed_at"))


def customer_master_sync(spark: SparkSession, tables_dir: str, target: str | None = None, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one master record per customer in step with the change streams of
    all customer systems, resumable from its checkpoint."""
    work = target or job_folder(spark, "customer_master_sync")
    records = stream_table(spark, tables_dir, "source_records", max_files_per_trigger)
    stream_groups(records.where(F.col("topic").isin(*identity.CUSTOMER_TOPICS)), f"{work}/table", f"{work}/_checkpoint",
                  ["email"], customer_members, customer_masters, trigger)
    return read_groups(spark, f"{work}/table", ["email"]).select(
        "email", "name", "domain", "status", "systems", "records", "status_conflict", "last_changed_at")
