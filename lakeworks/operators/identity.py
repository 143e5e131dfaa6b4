"""How well a choice of key fields tells customers apart, by reviewed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.iri import map_key_text
from lakeworks.operators.interactions import after_images

# Customer topics: the name of the system in reviews, and the field with the record's id.
CUSTOMER_TOPICS = {"postgres.public.customers": ("postgres", "id"), "salesforce.accounts": ("salesforce", "account_id"),
                   "stripe.customers": ("stripe", "stripe_id")}


def customer_records(records: DataFrame, customers: DataFrame) -> DataFrame:
    """``system, id, record``: the newest image of every customer record as a map of texts."""
    def of_topic(at: int) -> F.Column:
        named = F.create_map(*(F.lit(x) for topic, names in CUSTOMER_TOPICS.items() for x in (topic, names[at])))
        return named[F.col("topic")]

    images = after_images(records.where(F.col("topic").isin(*CUSTOMER_TOPICS)))
    newest = (images.select(of_topic(0).alias("system"), F.try_element_at("after", of_topic(1)).alias("id"), "offset", "after")
                    .where("id is not null").groupBy("system", "id").agg(F.max_by("after", "offset").alias("record")))
    fields = [F.lit(x) if at == 0 else F.col(x) for x in ("email", "domain", "name", "status") for at in (0, 1)]
    return newest.unionByName(customers.select(F.lit("crm").alias("system"), F.col("customer_id").alias("id"),
                                               F.create_map(*fields).alias("record")))


def decided_pairs(reviews: DataFrame) -> DataFrame:
    """``a, b, same``: reviewed pairs of records, in one order, with the newest decision."""
    sides = [F.struct(F.col(f"{side}_system").alias("system"), F.col(f"{side}_id").alias("id")) for side in ("left", "right")]
    return (reviews.where(F.col("decision").isin("same", "different"))
                   .groupBy(F.least(*sides).alias("a"), F.greatest(*sides).alias("b"))
                   .agg(F.max_by(F.col("decision") == "same", F.struct("reviewed_at", "review_id")).alias("same")))


def audit_identity_keys(reviews: DataFrame, records: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key, such as ``email+domain``: how many reviewed pairs it
    joins or keeps apart, by decision, with precision and recall.

    ``records`` is the result of ``customer_records``; pairs with a record
    that it lacks do not count.
    """
    texts = [map_key_text(F.col("record"), F.array(*map(F.lit, key.split("+")))).alias(f"k{at}") for at, key in enumerate(keys)]
    texts = records.select(F.struct("system", "id").alias("who"), F.array(*texts).alias("keys"))
    pairs = (decided_pairs(reviews).join(texts.select(F.col("who").alias("a"), F.col("keys").alias("left")), "a")
                                   .join(texts.select(F.col("who").alias("b"), F.col("keys").alias("right")), "b"))

    def outcome(at: int, key: str) -> F.Column:
        joined = F.col("left")[at] == F.col("right")[at]
        return F.struct(F.lit(key).alias("key_fields"), F.count_if(joined & F.col("same")).alias("joined_same"),
                        F.count_if(joined & ~F.col("same")).alias("joined_different"),
                        F.count_if(~joined & F.col("same")).alias("apart_same"),
                        F.count_if(~joined & ~F.col("same")).alias("apart_different"))

    found = pairs.agg(F.array(*(outcome(at, key) for at, key in enumerate(keys))).alias("keys"))
    rows = found.select(F.explode("keys").alias("key")).select("key.*")
    share = lambda other: F.try_divide(F.col("joined_same").cast("double"), F.col("joined_same") + F.col(other))
    return rows.withColumns({"precision": share("joined_different"), "recall": share("apart_same")})
