"""Star schema, churn training rows and the current tables of all source systems."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.churn import churn_training_rows
from lakeworks.operators.dimensions import customer_versions, orders_with_versions
from lakeworks.plans import features, warehouse
from lakeworks.plans.reference_sql import reference_sql
from lakeworks.sources.tables import CRM_CUSTOMERS, ORDER_EXTRACTS, SOURCE_RECORDS, read_table, stream_table
from lakeworks.streaming.entity_tables import read_entity_table, stream_entity_tables
from tests.compare import check_against_sql, duck

JOBS = {"orders_star_schema_build": warehouse.orders_star_schema_build, "silver_tables_sync": warehouse.silver_tables_sync,
        "churn_training_set": features.churn_training_set}


def day(number, hour=0):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=number - 1, hours=hour)


def record(offset, topic, key, after, at=None, op="u"):
    return (offset, topic, 0, key, json.dumps({"before": None, "after": after, "op": op}), at or day(1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_results_equal_the_reference(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables in {folder}")
    check_against_sql(JOBS[name](spark, tables), duck(tables), reference_sql(name))


def test_orders_take_the_version_of_their_time(spark):
    # Made-up changes of one customer, who is deleted and comes back, and another with the same e-mail.
    topic = "postgres.public.customers"
    records = spark.createDataFrame([
        record(1, topic, "a", {"email": "Ann@shop.test", "name": "Ann"}, day(3)),
        record(2, topic, "a", {"email": "ann@shop.test ", "name": "Ann B"}, day(5)),
        record(2, topic, "a", {"email": "ann@shop.test ", "name": "Ann B"}, day(5)),
        record(3, topic, "a", None, day(7), "d"),
        record(4, topic, "a", {"email": "ann@shop.test", "name": "Ann C"}, day(9)),
        record(5, topic, "b", {"email": "ann@shop.test", "name": "Twin"}, day(10)),
        record(6, topic, "b", {"email": "moved@shop.test", "name": "Twin"}, day(11))], SOURCE_RECORDS)
    versions = customer_versions(records)
    assert [(r["version"], r["valid_from"] is None, r["valid_to"] is None) for r in versions.orderBy("version").collect()] == [
        (1, True, False), (2, False, False), (4, False, True), (5, True, False), (6, False, True)]
    orders = spark.createDataFrame([(f"o{n}", "c", day(n), None, None) for n in (1, 5, 8, 10, 12)] + [("x", None, day(1), None, None)],
                                   "order_id string, customer_id string, placed_at timestamp, status string, amount_cents long")
    customers = spark.createDataFrame([("c", " ANN@shop.test"), ("d", None)], "customer_id string, email string")
    rows = orders_with_versions(orders, customers, versions.where("customer_key = 'a'")).collect()
    assert {r["order_id"]: r["customer_name"] for r in rows} == {
        "o1": "Ann", "o5": "Ann B", "o8": None, "o10": "Ann C", "o12": "Ann C", "x": None}
    both = orders_with_versions(orders, customers, versions).collect()
    assert {r["order_id"]: r["customer_version"] for r in both} == {"o1": 5, "o5": 5, "o8": 5, "o10": 5, "o12": 4, "x": None}


def test_churn_rows_know_nothing_of_later_days(spark):
    def order(order_id, placed, updated, cents):
        return (order_id, "c", None, cents, placed, updated, None, None, "2026-01-01")

    # Made-up orders: one is corrected after the first day, and one is placed after both.
    extracts = spark.createDataFrame([
        order("o1", day(2), day(2, 1), 100), order("o1", day(2), day(40, 1), 900), order("o2", day(40), day(40), None),
        order("", day(3), day(3), 5), order("o3", day(60), day(60), 7)], ORDER_EXTRACTS)
    customers = spark.createDataFrame([("c", "A@shop.test", None, None, None, None, None, None)], CRM_CUSTOMERS)
    paid = {"transaction_id": "t", "customer_email": "a@shop.test", "status": "failed"}
    records = spark.createDataFrame([record(1, "stripe.transactions", "t", paid, day(10)),
                                     record(2, "stripe.transactions", "t", paid, day(11))], SOURCE_RECORDS)

    def rows(first, last):
        found = churn_training_rows(extracts, customers, records, first, last).orderBy("as_of").collect()
        return [((r["as_of"].replace(tzinfo=dt.timezone.utc) - day(1)).days + 1, *r[2:]) for r in found]

    assert rows(day(32), day(33)) == [(32, 1, 100, 0, 1, False)]
    assert rows(day(40), day(42)) == [(40, 1, None, 0, 1, False), (41, 1, None, 0, 1, False), (42, 1, None, 0, 0, False)]
    assert rows(day(60), day(60)) == [(60, 2, 7, 0, 0, True)]


def test_churn_days_are_formed_after_the_last_shuffle(spark):
    def order(order_id, customer_id, placed, cents):
        return (order_id, customer_id, None, cents, placed, placed, None, None, "2026-01-01")

    # Made-up orders and customers: a row that comes twice, orders without a customer, customers with two, blank or no e-mails.
    extracts = spark.createDataFrame([
        order("o1", "c", day(2), 100), order("o1", "c", day(2), 100), order("o2", "c", day(4, 1), None), order("o3", None, day(2), 9),
        order("o4", "", day(3), None), order("o5", "x", day(1), 5), order(None, "x", day(5), 5), order("o6", "x", day(6), 5)], ORDER_EXTRACTS)
    customers = spark.createDataFrame([(key, email, None, None, None, None, None, None) for key, email in [
        ("c", "A@shop.test"), ("c", "b@shop.test"), ("", " "), ("idle", "a@shop.test")]], CRM_CUSTOMERS)
    case = {"case_id": "t", "account_email": " a@shop.test"}
    records = spark.createDataFrame([
        record(1, "salesforce.cases", "t", case, day(3)), record(2, "salesforce.cases", "t", case, day(4)),
        record(3, "salesforce.cases", None, case | {"case_id": "u"}, day(4)), record(4, "salesforce.cases", "v", case | {"case_id": None}, day(4)),
        record(5, "salesforce.cases", "w", case | {"account_email": ""}, day(4))], SOURCE_RECORDS)
    rows = churn_training_rows(extracts, customers, records, day(3), day(5), days=2)
    found = sorted(((r["customer_id"], (r["as_of"].replace(tzinfo=dt.timezone.utc) - day(1)).days + 1, *r[2:]) for r in rows.collect()), key=str)
    assert found == sorted([
        ("c", 3, 1, 100, 1, 0, False), ("c", 3, 1, 100, 0, 0, False), ("c", 4, 1, 100, 2, 0, False), ("c", 4, 1, 100, 0, 0, False),
        ("c", 5, 1, None, 2, 0, True), ("c", 5, 1, None, 0, 0, True), ("", 3, 1, None, 0, 0, True), ("", 4, 1, None, 0, 0, True),
        ("", 5, 1, None, 0, 0, True), ("x", 3, 1, 5, 0, 0, True)], key=str)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan.split("Generate")[0]


def test_tables_gain_columns_and_follow_their_records(spark, scratch):
    topic = "stripe.customers"
    # Made-up changes: names that differ in case or signs, a number, a field only a replaced image has, a late image.
    steps = [[record(1, topic, "a", {"name": "Ann", "old": True}), record(2, topic, "a", {"name": "Ann", "Name": "ANN"}),
              record(3, topic, "b", {"name": "Bo"})],
             [record(9, topic, "b", None, op="d"), record(5, topic, "c", {"name": "Cy", "_key": 1.50, "na.me": "x"})],
             [record(8, topic, "b", {"name": "late", "extra": None}), record(4, "internal.heartbeat", "h", {"ok": True})]]
    for rows in steps:
        spark.createDataFrame(rows, SOURCE_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/source_records.parquet")
        live = warehouse.silver_tables_sync(spark, scratch, target=f"{scratch}/silver")
    absent = dict.fromkeys(["name", "Name", "old", "_key", "na.me", "extra"])
    assert {r["record_key"]: r["fields"] for r in live.collect()} == {
        "a": {**absent, "name": "Ann", "Name": "ANN"}, "c": {**absent, "name": "Cy", "_key": "1.5", "na.me": "x"}}
    stored = read_entity_table(spark, f"{scratch}/silver/tables", "customer")
    assert {"Name", "name_2", "old", "_key_2", "na_me", "extra"} < set(stored.columns)


def test_records_are_read_once_to_update_their_tables(spark, scratch):
    topic = "stripe.customers"
    # Made-up changes: one that comes twice, one without a key, unreadable and empty images, a record that only had a delete.
    rows = [record(1, topic, "a", {"name": "Ann", "old": 1}), record(1, topic, "a", {"name": "Ann", "old": 1}),
            record(2, topic, "a", {"name": None}), record(3, topic, None, {"lost": 1}), (4, topic, 0, "b", "{", day(1)),
            record(5, topic, "c", {}), record(6, topic, "d", {"gone": 1}, op="d"), record(7, topic, "", {"name": ""})]
    spark.createDataFrame(rows, SOURCE_RECORDS).coalesce(1).write.parquet(f"{scratch}/source_records.parquet")
    query = stream_entity_tables(stream_table(spark, scratch, "source_records"), f"{scratch}/tables", f"{scratch}/checkpoint")
    stored = read_entity_table(spark, f"{scratch}/tables", "customer")
    assert sorted(tuple(r) for r in stored.select("_key", "_offset", "name", "old").collect()) == [("", 7, "", None), ("a", 2, None, None)]
    assert not {"lost", "gone"} & set(stored.columns)
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(rows)


def test_batches_and_restarts_change_no_table(spark, tiny_dir, scratch):
    records = read_table(spark, tiny_dir, "source_records")
    part = F.pmod(F.xxhash64("offset"), F.lit(12))
    for some in (range(5), range(5, 12)):
        for k in some:
            records.where(part == k).coalesce(1).write.mode("append").parquet(f"{scratch}/source_records.parquet")
        result = warehouse.silver_tables_sync(spark, scratch, target=f"{scratch}/silver", max_files_per_trigger=1)
    columns = ["topic", "record_key", "iri", "last_offset", F.sort_array(F.map_entries("fields")).alias("fields")]
    whole = warehouse.silver_tables_sync(spark, tiny_dir)
    assert sorted(map(str, result.select(*columns).collect())) == sorted(map(str, whole.select(*columns).collect()))
