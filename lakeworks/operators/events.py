"""Order events: parsing, event time and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import ts_lit, utc_date
from lakeworks.functions.json import epoch_millis_to_ts, integer_text_to_long, json_fields

EVENT_FIELDS = ["order_id", "customer_id", "amount_cents", "status", "placed_at", "items"]
EVENT_COLUMNS = ["order_id", "customer_id", "amount_cents", "status", "placed_at"]


def parse_events(records: DataFrame, mode: str = "permissive", now=None) -> DataFrame:
    """Typed order events from JSON in ``value``.

    ``amount_cents`` may be a number or quoted number; ``placed_at`` is epoch
    milliseconds as a number or quoted number, anything else null.  Text that
    does not parse gives nulls (``permissive``); ``strict`` stops the job
    on it; ``defaults`` writes ``""`` and ``0``.  With ``now`` an
    ``ingested_at`` column is added.
    """
    parsed = records.withColumn("_j", json_fields("value", EVENT_FIELDS))

    def j(field: str) -> Column:
        return F.col(f"_j.{field}")

    cols = {
        "order_id": j("order_id"),
        "customer_id": j("customer_id"),
        "amount_cents": integer_text_to_long(j("amount_cents")),
        "status": j("status"),
        "placed_at": epoch_millis_to_ts(j("placed_at")),
        "items": F.from_json(j("items"), "array<string>"),
    }
    if mode == "defaults":
        for c in ("order_id", "customer_id", "status"):
            cols[c] = F.coalesce(cols[c], F.lit(""))
        cols["amount_cents"] = F.coalesce(cols["amount_cents"], F.lit(0).cast("long"))
    elif mode == "strict":
        bad = F.col("_j.order_id").isNull() | F.col("_j.placed_at").isNull()
        cols["order_id"] = F.when(bad, F.raise_error(F.lit("event without order_id or placed_at"))) \
            .otherwise(cols["order_id"])
    elif mode != "permissive":
        raise ValueError(f"unknown parse mode {mode!r}")
    out = parsed.withColumns(cols).drop("_j")
    if now is not None:
        out = out.withColumn("ingested_at", ts_lit(now))
    return out


def assign_event_time(df: DataFrame, column: str = "placed_at", delay: str = "0 seconds",
                      out: str = "event_time") -> DataFrame:
    """Event time from ``column``, falling back to the processing clock when it
    is null, with a watermark of ``delay`` on streams."""
    with_time = df.withColumn(out, F.coalesce(F.col(column), F.current_timestamp()))
    return with_time.withWatermark(out, delay) if df.isStreaming else with_time


def latest_events(parsed: DataFrame) -> DataFrame:
    """Per non-null order id, the parsed record with the greatest offset."""
    rows = parsed.where(F.col("order_id").isNotNull())
    keep = [c for c in rows.columns if c != "order_id"]
    return (rows.groupBy("order_id")
                .agg(F.max_by(F.struct(*keep), F.col("offset")).alias("_r"))
                .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in keep]))


def lateness_profile(parsed: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of placement: events, events later than ``late_seconds``,
    their share and the greatest lateness (broker time minus placement)."""
    rows = parsed.where(F.col("placed_at").isNotNull()).withColumn(
        "lateness_s",
        (F.unix_micros("timestamp") - F.unix_micros("placed_at")).cast("double") / F.lit(1e6))
    return (rows.groupBy(utc_date("placed_at").alias("event_date"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("lateness_s") > F.lit(late_seconds)).alias("late_1h"),
                     F.max("lateness_s").alias("max_lateness_s"))
                .select("event_date", "events", "late_1h",
                        (F.col("late_1h") / F.col("events")).alias("p_late"), "max_lateness_s"))
