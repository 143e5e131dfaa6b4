"""Change data capture: parsing change records and folding them into rows.

A change record is a flat JSON row image with the string flag ``__deleted``.
Folding keeps, per key, the newest upsert and the newest delete offset.  The
fold is associative, so applying it per micro-batch and again over the
stored batch results gives the same table as one pass over all records:
the result does not depend on batch boundaries, replays or restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.columns import hours_between
from lakeworks.functions.json import integer_text_to_long, iso_to_ts, json_fields

ORDER_COLUMNS = ["order_id", "customer_id", "status", "amount_cents", "placed_at", "updated_at"]
CHANGE_FIELDS = ORDER_COLUMNS + ["__deleted"]


def dedupe_offsets(records: DataFrame) -> DataFrame:
    """Records with the same offset are copies of one record; keep one."""
    return records.dropDuplicates(["offset"])


def keyed_changes(records: DataFrame) -> DataFrame:
    """Change envelopes with ``after``, the new image as texts, and ``is_delete``.

    Left out are records without a key, unreadable values, and those without
    an after-image that are not deletes.
    """
    change = F.from_json("value", "struct<op: string, after: map<string, string>>")
    rows = (records.withColumn("_change", change)
                   .withColumn("is_delete", F.coalesce(F.col("_change.op") == "d", F.lit(False)))
                   .withColumn("after", F.when(~F.col("is_delete"), F.col("_change.after"))))
    return rows.where(F.col("key").isNotNull() & (F.col("is_delete") | (F.size("after") > 0))).drop("_change")


def parse_changes(records: DataFrame, mode: str = "permissive") -> DataFrame:
    """Typed order columns and ``is_delete`` from flat change JSON in ``value``.

    Fields are read as text and converted with tolerant casts: a quoted
    amount is still a number, unreadable values become null, and text that
    is not JSON gives a row of nulls (``permissive``).  ``strict`` stops the
    job on such text; ``defaults`` writes ``""`` and ``0`` for missing text
    and numbers.
    """
    parsed = records.withColumn("_j", json_fields("value", CHANGE_FIELDS))

    def j(field: str) -> Column:
        return F.col(f"_j.{field}")

    cols = {
        "order_id": j("order_id"),
        "customer_id": j("customer_id"),
        "status": j("status"),
        "amount_cents": integer_text_to_long(j("amount_cents")),
        "placed_at": iso_to_ts(j("placed_at")),
        "updated_at": iso_to_ts(j("updated_at")),
        "__deleted": j("__deleted"),
    }
    if mode == "defaults":
        for c in ("order_id", "customer_id", "status", "__deleted"):
            cols[c] = F.coalesce(cols[c], F.lit(""))
        cols["amount_cents"] = F.coalesce(cols["amount_cents"], F.lit(0).cast("long"))
    elif mode == "strict":
        bad = F.col("value").isNotNull() & F.col("_j.order_id").isNull()
        cols["order_id"] = F.when(bad, F.raise_error(F.lit("unparseable change record"))).otherwise(
            cols["order_id"])
    elif mode != "permissive":
        raise ValueError(f"unknown parse mode {mode!r}")
    out = parsed.withColumns(cols).withColumn("is_delete", F.coalesce(
        F.col("__deleted") == F.lit("true"), F.lit(False)))
    return out.drop("_j")


def route_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed changes into upserts and deletes; a null flag is an upsert."""
    return changes.where(~F.col("is_delete")), changes.where(F.col("is_delete"))


def applicable_changes(records: DataFrame) -> DataFrame:
    """Deduplicated, parsed changes without tombstones or null keys."""
    return (parse_changes(dedupe_offsets(records.where(F.col("value").isNotNull())))
            .where(F.col("order_id").isNotNull()))


def change_state(changes: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Per-record state rows: the upsert image with its offset, or a delete offset."""
    image = F.struct(F.col("offset"), *[F.col(c) for c in columns if c != "order_id"])
    return changes.select(
        "order_id",
        F.when(~F.col("is_delete"), image).alias("up"),
        F.when(F.col("is_delete"), F.col("offset")).alias("del_offset"),
        F.struct("offset", "is_delete").alias("last"))


def fold_change_state(state: DataFrame) -> DataFrame:
    """Combine state rows per key: newest upsert, newest delete, newest record."""
    return state.groupBy("order_id").agg(
        F.max_by("up", F.col("up.offset")).alias("up"),
        F.max("del_offset").alias("del_offset"),
        F.max("last").alias("last"))


def soft_deleted_rows(folded: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Rows of the current table: the last upsert's columns, status ``deleted``
    when a delete came after it; keys without an upsert have no row."""
    rows = folded.where(F.col("up").isNotNull())
    deleted = F.coalesce(F.col("del_offset") > F.col("up.offset"), F.lit(False))
    return rows.select(*[
        F.when(deleted, F.lit("deleted")).otherwise(F.col("up.status")).alias(c) if c == "status"
        else (F.col(c) if c == "order_id" else F.col(f"up.{c}").alias(c))
        for c in columns])


def hard_deleted_rows(folded: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Rows whose newest record is an upsert, with that record's columns."""
    rows = folded.where(F.col("up").isNotNull() & ~F.col("last.is_delete"))
    return rows.select(*[F.col(c) if c == "order_id" else F.col(f"up.{c}").alias(c)
                         for c in columns])


def current_from_changes(records: DataFrame, deletes: str = "soft") -> DataFrame:
    """The order table after applying all change records (batch form)."""
    folded = fold_change_state(change_state(applicable_changes(records)))
    return soft_deleted_rows(folded) if deletes == "soft" else hard_deleted_rows(folded)


def change_history(changes: DataFrame, keys: list[str] = ["order_id"], order_by: str = "offset",
                   time_column: str = "timestamp") -> DataFrame:
    """Every version of each row with the range in which it was current.

    ``valid_to`` is the time of the key's next record; windows are per key,
    and a key's history is short, so no partition grows with the table.
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    return (changes
            .withColumn("valid_from", F.col(time_column))
            .withColumn("valid_to", F.lead(time_column).over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))


def order_lifecycle_durations(changes: DataFrame) -> DataFrame:
    """Per order with an upsert: first pending, shipped and delivered times and
    the hours between them; whether any delete was seen."""
    up = ~F.col("is_delete")

    def first(status: str) -> Column:
        return F.min(F.when(up & (F.col("status") == F.lit(status)), F.col("updated_at")))

    return (changes.groupBy("order_id")
                   .agg(F.count_if(up).alias("_ups"),
                        first("pending").alias("first_pending_at"),
                        first("shipped").alias("first_shipped_at"),
                        first("delivered").alias("first_delivered_at"),
                        F.max("is_delete").alias("was_deleted"))
                   .where(F.col("_ups") > 0)
                   .select("order_id", "first_pending_at", "first_shipped_at", "first_delivered_at",
                           hours_between("first_shipped_at", "first_pending_at").alias("hours_to_ship"),
                           hours_between("first_delivered_at", "first_pending_at").alias(
                               "hours_to_deliver"),
                           "was_deleted"))


ENVELOPE_SCHEMA = "struct<before: map<string,string>, after: map<string,string>, op: string>"


def unwrap_changes(records: DataFrame) -> DataFrame:
    """Flatten change envelopes into row images with a delete flag.

    A delete (``op = d``) carries its before-image and ``__deleted = "true"``;
    other operations carry the after-image and ``"false"``.  A tombstone
    passes through with nulls; ``{}`` or text that does not parse gives null
    ``op`` and image with ``"false"``.
    """
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA)
    op = env.getField("op")
    is_delete = F.coalesce(op == F.lit("d"), F.lit(False))
    image = F.when(is_delete, env.getField("before")).otherwise(env.getField("after"))
    flag = F.when(F.col("value").isNull(), F.lit(None).cast("string")).when(
        is_delete, F.lit("true")).otherwise(F.lit("false"))
    return records.select("offset", "topic", "key",
                          F.when(F.col("value").isNotNull(), op).alias("op"),
                          F.when(F.col("value").isNotNull() & op.isNotNull(), image).alias("image"),
                          flag.alias("__deleted"))


def quarantine_reason(value: Column, time_kind: str) -> Column:
    """Why a change or event record cannot be used, or null.

    Reasons, first that applies: ``unparseable`` (not a JSON object),
    ``missing_key`` (no order id), ``bad_amount`` (an amount that is not an
    integer or quoted integer), ``bad_time`` (a placement time that is not
    readable: ISO-8601 text for ``iso``, epoch milliseconds for ``millis``).
    """
    v = F.try_parse_json(value)

    def vtype(path: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")

    def vtext(path: str) -> Column:
        return F.expr(f"variant_get(_v, '{path}', 'string')")

    def is_int_type(t: Column) -> Column:
        return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")

    def present(t: Column) -> Column:
        return t.isNotNull() & (t != F.lit("VOID"))

    a_type, a_text = vtype("$.amount_cents"), vtext("$.amount_cents")
    t_type, t_text = vtype("$.placed_at"), vtext("$.placed_at")
    amount_ok = is_int_type(a_type) | ((a_type == "STRING") & a_text.rlike(r"^-?[0-9]+$"))
    if time_kind == "iso":
        time_ok = (t_type == "STRING") & iso_to_ts(t_text).isNotNull()
    else:
        time_ok = is_int_type(t_type) | ((t_type == "STRING") & t_text.rlike(r"^-?[0-9]+$"))
    reason = (F.when(value.isNull(), F.lit(None))
               .when(F.col("_v").isNull() | ~F.schema_of_variant(F.col("_v")).startswith("OBJECT"),
                     F.lit("unparseable"))
               .when(vtext("$.order_id").isNull(), F.lit("missing_key"))
               .when(present(a_type) & ~amount_ok, F.lit("bad_amount"))
               .when(present(t_type) & ~time_ok, F.lit("bad_time")))
    return v, reason


def quarantine(records: DataFrame, table_name: str, time_kind: str) -> DataFrame:
    """Records of one topic table that cannot be used, with the reason."""
    v, reason = quarantine_reason(F.col("value"), time_kind)
    return (dedupe_offsets(records)
            .withColumn("_v", v)
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(F.lit(table_name).alias("table"), "offset", "reason", "value"))

