"""What a customer did in any system, as rows of one form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import is_blank_id
from lakeworks.functions.iri import normalize_text
from lakeworks.functions.json import integer_text_to_long
from lakeworks.sources.versions import latest_per_key

# Topics of interactions: kind, and the fields with their reference, e-mail and amount in cents.
INTERACTION_TOPICS = {
    "stripe.invoices": ("invoice", "invoice_id", "customer_email", "amount"),
    "stripe.transactions": ("payment", "transaction_id", "customer_email", "amount"),
    "salesforce.cases": ("ticket", "case_id", "account_email", None),
    "postgres.public.orders": ("order", "order_id", "customer_email", "amount_cents"),
}


def after_images(records: DataFrame) -> DataFrame:
    """Change records that carry an after-image, with ``after`` as a map of texts."""
    after = F.from_json("value", "struct<after: map<string, string>>")["after"]
    return records.withColumn("after", after).where(F.size("after") > 0)


def record_interactions(records: DataFrame) -> DataFrame:
    """``email, happened_at, kind, source, reference, amount_cents`` from change
    records: the newest image of each reference, at the time of its first one."""
    images = after_images(records.where(F.col("topic").isin(*INTERACTION_TOPICS)))

    def field(at: int) -> F.Column:
        named = F.create_map(*(F.lit(x) for topic, names in INTERACTION_TOPICS.items() if names[at] for x in (topic, names[at])))
        return F.try_element_at("after", F.try_element_at(named, F.col("topic")))

    kinds = F.create_map(*(F.lit(x) for topic, names in INTERACTION_TOPICS.items() for x in (topic, names[0])))
    rows = images.select("offset", "topic", "timestamp", field(1).alias("reference"), normalize_text(field(2)).alias("email"),
                         integer_text_to_long(field(3)).alias("amount_cents")).where("reference is not null")
    return (rows.groupBy("topic", "reference")
                .agg(F.max_by(F.struct("email", "amount_cents"), "offset").alias("last"),
                     F.min_by("timestamp", "offset").alias("happened_at"))
                .select("last.email", "happened_at", kinds[F.col("topic")].alias("kind"), F.col("topic").alias("source"),
                        "reference", "last.amount_cents"))


def order_interactions(extracts: DataFrame, customers: DataFrame) -> DataFrame:
    """The same columns from order extracts, with e-mails from the customer table."""
    orders = latest_per_key(extracts.where(~is_blank_id("order_id")), ["order_id"],
                            ["updated_at", "amount_cents", "customer_id", "placed_at"],
                            ["customer_id", "amount_cents", "placed_at"])
    emails = customers.select("customer_id", normalize_text(F.col("email")).alias("email")).where("email <> ''")
    return orders.join(emails, "customer_id").select(
        "email", F.col("placed_at").alias("happened_at"), F.lit("order").alias("kind"),
        F.lit("order_extracts").alias("source"), F.col("order_id").alias("reference"), "amount_cents")
