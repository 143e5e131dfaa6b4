"""Feature, cross-source and property-graph jobs."""

import datetime as dt

import pytest

from lakeworks.operators import features
from lakeworks.plans.reference_sql import reference_sql
from lakeworks.sources.versions import latest_per_key
from tests.compare import duck


def test_point_in_time_ties_and_ttl(spark):
    t0 = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    view = spark.createDataFrame([
        ("k", t0, "a", 1.0), ("k", t0, "b", 2.0),               # tie on time: greater id wins
        ("k", t0 + dt.timedelta(hours=5), "c", None),            # newest row has a null feature
        ("h", t0 - dt.timedelta(days=3), "z", 9.0),              # older than the TTL
        ("j", t0 + dt.timedelta(hours=1, minutes=30), "y", 7.0),  # in an earlier time bucket
    ], "key string, ts timestamp, id string, f double")
    ents = spark.createDataFrame([
        (1, "k", t0), (2, "k", t0 + dt.timedelta(hours=6)), (3, "k", t0 - dt.timedelta(seconds=1)),
        (4, "h", t0), (5, None, t0), (6, "k", t0), (7, "j", t0 + dt.timedelta(hours=4)),
    ], "rid long, key string, ts timestamp")
    out = features.point_in_time_join(ents, view, "key", "ts", "ts", dt.timedelta(days=1), ["id", "f"],
                                      ["id"])
    got = {r["rid"]: (r["id"], r["f"]) for r in out.collect()}
    assert got == {1: ("b", 2.0), 2: ("c", None), 3: (None, None), 4: (None, None), 5: (None, None),
                   6: ("b", 2.0), 7: ("y", 7.0)}


def test_point_in_time_join_brings_its_sides_together_once(spark):
    t0 = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    view = spark.createDataFrame([
        ("k", t0, "a", None), ("k", t0, "a", None), ("k", t0 + 3 * hour, "b", 2.0), ("", t0, "e", 3.0),
        (None, t0, "n", 4.0), ("k", None, "u", 5.0),
    ], "key string, ts timestamp, id string, f double")
    ents = spark.createDataFrame([
        (1, "k", t0 + hour), (1, "k", t0 + hour), (2, "k", t0 + 4 * hour), (3, "", t0 + 2 * hour), (4, None, t0 + hour),
        (5, "k", None), (6, "other", t0), (7, "k", t0 + 30 * hour), (8, "k", t0 + 3 * hour)], "rid long, key string, ts timestamp")
    out = features.point_in_time_join(ents, view, "key", "ts", "ts", dt.timedelta(days=1), ["id", "f"], ["id"])
    assert sorted(((r["rid"], r["id"], r["f"]) for r in out.collect()), key=str) == [
        (1, "a", None), (1, "a", None), (2, "b", 2.0), (3, "e", 3.0), (4, None, None), (5, None, None), (6, None, None),
        (7, None, None), (8, "b", 2.0)]
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1


def test_newest_rows_carry_no_column_twice(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("a", 2, "x"), ("b", None, "y"), ("b", None, None), (None, 1, "z"),
                                  (None, 1, "z")], "key string, at int, text string")
    newest = latest_per_key(rows, ["key"], ["at", "text"])
    assert sorted(map(tuple, newest.collect()), key=str) == [("a", 2, "x"), ("b", None, "y"), (None, 1, "z")]
    assert "max_by" not in newest._jdf.queryExecution().executedPlan().toString()
    assert {r["key"]: r["text"] for r in latest_per_key(rows, ["key"], ["at"]).where("key is null").collect()} == {None: "z"}


def test_snapshots_are_formed_after_the_last_shuffle(spark):
    at = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame([
        ("o1", "c", "new", 100, at), ("o2", "c", "paid", None, at + dt.timedelta(hours=1)),
    ], "order_id string, customer_id string, status string, amount_cents long, placed_at timestamp")
    snaps = features.customer_feature_backfill(orders, "2026-01-04", "2026-01-08", days=2)
    got = [(r["as_of"].day, *r[2:]) for r in snaps.orderBy("as_of").collect()]
    assert got == [(5, 1, 1.0, 1.0, "new"), (6, 2, 1.0, 1.0, "new"), (7, 2, 1.0, 1.0, "new")]
    plan = snaps._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan.split("Generate")[0]


def current_orders_by_hand(tables_dir):
    sql = reference_sql("top_orders").split("SELECT order_id, status, amount_cents FROM cur")[0]
    return duck(tables_dir).execute(sql + " SELECT order_id, customer_id, items FROM cur").fetchall()
