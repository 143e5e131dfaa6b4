"""Labelled training rows for churn: what was known of a customer on a day, and what came after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.columns import MICROS_PER_DAY, is_blank_id, to_instant, utc_date, utc_day_start
from lakeworks.functions.iri import normalize_text
from lakeworks.operators.interactions import after_images


def first_midnight(ts: str) -> Column:
    """Day that starts at ``ts`` or next after it."""
    return F.when(F.col(ts) == utc_day_start(ts), utc_date(ts)).otherwise(F.date_add(utc_date(ts), 1))


def totals_over_days(facts: DataFrame, key: str, amounts: list[str], last: Column) -> DataFrame:
    """Sums of the facts that count on each day up to ``last``, as ranges of days with equal sums.

    A fact counts from its day ``_from`` to its day ``_to``.  Sums only change
    where a fact starts or has ended, so a key gives at most one row a day
    however many facts it has, and facts are not repeated for their days.
    """
    turns = facts.where("_from <= _to").select(key, *amounts, F.explode(F.create_map(
        "_from", F.lit(1), F.date_add("_to", 1), F.lit(-1))).alias("_day", "_sign")).where(F.col("_day") <= last)
    turns = turns.groupBy(key, "_day").agg(*(F.sum(F.col(c) * F.col("_sign")).alias(c) for c in amounts))
    days = Window.partitionBy(key).orderBy("_day")
    return turns.select(key, F.col("_day").alias("_from"),
                        F.coalesce(F.date_sub(F.lead("_day").over(days), 1), last).alias("_to"),
                        *(F.sum(c).over(days).alias(c) for c in amounts))


def churn_training_rows(extracts: DataFrame, customers: DataFrame, records: DataFrame, first_day, last_day,
                        days: int = 30) -> DataFrame:
    """One row per day and customer with orders in the ``days`` before it.

    The days are the midnights (UTC) from ``first_day`` to ``last_day``.
    Orders count in the state that the extracts had given by that midnight,
    so no later correction leaks into the features; ``churned`` alone looks
    ahead, for any order placed in the ``days`` after it.

    Every fact is first reduced to the range of days on which it counts.  A
    customer's orders are summed and joined as ranges, which are spread over
    their days last, so the daily rows are not shuffled to be formed.
    """
    first, last = F.lit(to_instant(first_day).date()), F.lit(to_instant(last_day).date())

    def within(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_from": F.greatest("_from", first), "_to": F.least("_to", last)}).where("_from <= _to")

    def per_day(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")

    orders = extracts.where(~is_blank_id("order_id"))

    states = orders.withColumn("_known", F.greatest(first_midnight("updated_at"), first)).where(F.col("_known") <= last)
    states = states.groupBy("order_id", "_known").agg(
        F.max(F.struct("updated_at", "amount_cents", "customer_id", "placed_at")).alias("_state"))
    states = states.select("order_id", "_known", "_state.customer_id", "_state.amount_cents",
                           first_midnight("_state.placed_at").alias("_from"),
                           F.date_add(utc_date("_state.placed_at"), days).alias("_to"))
    later = F.lead("_known").over(Window.partitionBy("order_id").orderBy("_known"))
    states = states.withColumn("_until", F.coalesce(F.date_sub(later, 1), last))
    bought = states.where("customer_id is not null and _from is not null").select(
        "customer_id", F.greatest("_known", "_from").alias("_from"), F.least("_until", "_to").alias("_to"),
        F.lit(1).alias("orders"), F.coalesce("amount_cents", F.lit(0)).alias("cents"),
        F.col("amount_cents").isNotNull().cast("int").alias("priced"), F.lit(0).alias("next_orders"))
    next_orders = within(orders.where("customer_id is not null and placed_at is not null").select(
        "customer_id", F.date_sub(first_midnight("placed_at"), days).alias("_from"),
        F.date_sub(first_midnight("placed_at"), 1).alias("_to"), F.lit(0).alias("orders"), F.lit(0).alias("cents"),
        F.lit(0).alias("priced"), F.lit(1).alias("next_orders")))
    active = totals_over_days(bought.unionByName(next_orders), "customer_id",
                              ["orders", "cents", "priced", "next_orders"], last).where("orders > 0")

    ticket = F.col("topic") == "salesforce.cases"
    failed = (F.col("topic") == "stripe.transactions") & (F.col("after")["status"] == "failed")
    troubles = after_images(records.where(F.col("topic").isin("salesforce.cases", "stripe.transactions"))).where(ticket | failed)
    troubles = troubles.select(
        ticket.alias("is_ticket"), normalize_text(F.when(ticket, F.col("after")["account_email"])
                                                   .otherwise(F.col("after")["customer_email"])).alias("email"),
        F.when(ticket, F.col("after")["case_id"]).otherwise(F.col("after")["transaction_id"]).alias("reference"),
        first_midnight("timestamp").alias("_from"), F.date_add(utc_date("timestamp"), days).alias("_to"))
    troubles = per_day(within(troubles.where("email <> '' and reference is not null")).distinct()).distinct()
    troubles = troubles.groupBy("email", "day").agg(F.count_if("is_ticket").alias("tickets"),
                                                    F.count_if(~F.col("is_ticket")).alias("failed"))
    troubles = troubles.groupBy("email").agg(F.map_from_entries(F.collect_list(
        F.struct("day", F.struct("tickets", "failed")))).alias("troubles"))

    emails = customers.select("customer_id", normalize_text(F.col("email")).alias("email"))
    known = emails.join(troubles, "email", "left").select("customer_id", "troubles")
    rows = per_day(active.join(known, "customer_id", "left")).withColumn("trouble", F.try_element_at("troubles", "day"))
    return rows.select(
        "customer_id", F.timestamp_micros(F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY)).alias("as_of"),
        F.col("orders").alias("orders_30d"), F.when(F.col("priced") > 0, F.col("cents")).alias("spend_cents_30d"),
        F.coalesce("trouble.tickets", F.lit(0)).cast("long").alias("tickets_30d"),
        F.coalesce("trouble.failed", F.lit(0)).cast("long").alias("failed_payments_30d"),
        (F.col("next_orders") == 0).alias("churned"))
