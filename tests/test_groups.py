"""Customer masters and graph facts do not depend on how their records arrive."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import customers, semantic
from lakeworks.sources.tables import SOURCE_RECORDS, read_table


def record(offset, key, email=None, op="u", topic="stripe.customers", **fields):
    after = None if op == "d" else {"email": email, **fields}
    return (offset, topic, 0, key, json.dumps({"before": None, "after": after, "op": op}), None)


# Made-up changes: a moved e-mail, a delete that arrives before an older update,
# a copy of an old record after its delete, and a customer who comes back.
CHANGES = [
    [record(1, "a", "X@shop.test ", name="Ann"), record(2, "b", "x@shop.test", name="Bo", status="active")],
    [record(5, "a", "y@shop.test", name="Ann"), record(9, "c", op="d")],
    [record(8, "c", "z@shop.test", name="Late"), record(2, "b", "x@shop.test", name="Bo", status="active")],
    [record(10, "b", op="d"), record(11, "d", "y@shop.test", topic="salesforce.accounts", status="Gone", name=None)],
    [record(2, "b", "x@shop.test", name="Bo", status="active"), record(12, "d", None, topic="salesforce.accounts")],
    [record(14, "b", "x@shop.test", name="Bo again"), record(15, None, "n@shop.test"), (16, "stripe.customers", 0, "e", "{", None)],
]


@pytest.fixture()
def landing(spark, scratch):
    """A function that lands more records as one file."""
    def land(rows):
        folder = os.path.join(scratch, "source_records.parquet")
        spark.createDataFrame(rows, SOURCE_RECORDS).coalesce(1).write.mode("append").parquet(folder)
        return scratch
    return land


def test_masters_follow_moves_deletes_and_late_records(spark, landing):
    seen = []
    for rows in CHANGES:
        folder = landing(rows)
        table = customers.customer_master_sync(spark, folder, target=f"{folder}/sync").orderBy("email")
        seen.append([(r["email"], r["name"], r["records"], r["systems"]) for r in table.collect()])
    stripe, both = ["stripe"], ["salesforce", "stripe"]
    assert seen == [
        [("x@shop.test", "Bo", 2, stripe)],
        [("x@shop.test", "Bo", 1, stripe), ("y@shop.test", "Ann", 1, stripe)],
        [("x@shop.test", "Bo", 1, stripe), ("y@shop.test", "Ann", 1, stripe)],
        [("y@shop.test", "Ann", 2, both)],
        [("y@shop.test", "Ann", 1, stripe)],
        [("x@shop.test", "Bo again", 1, stripe), ("y@shop.test", "Ann", 1, stripe)],
    ]


def test_graph_facts_are_withdrawn_with_their_last_record(spark, landing):
    fact = ("https://company.com/ontology#name", "Ann")
    same = dict(email="a@shop.test", domain="shop.test", name="Ann")
    steps = [[record(1, "a", **same), record(2, "b", topic="salesforce.accounts", **same)], [record(3, "a", op="d")],
             [record(4, "b", topic="salesforce.accounts", email="a@shop.test", domain="shop.test", name="Anna")], [record(5, "a", **same)]]
    held = []
    for rows in steps:
        folder = landing(rows)
        table = semantic.semantic_graph_sync(spark, folder, target=f"{folder}/sync")
        held.append([r["sources"] for r in table.where((F.col("predicate") == fact[0]) & (F.col("object") == fact[1])).collect()])
    assert held == [[["salesforce", "stripe"]], [["salesforce"]], [], [["stripe"]]]


@pytest.mark.parametrize("job", [customers.customer_master_sync, semantic.semantic_graph_sync])
def test_batches_and_restarts_change_nothing(spark, tiny_dir, landing, job):
    records = read_table(spark, tiny_dir, "source_records")
    part = F.pmod(F.xxhash64("offset"), F.lit(12))
    rows = [records.where(part == k).collect() for k in range(12)]
    for some in (rows[:5], rows[5:]):
        for few in some:
            folder = landing(few)
        result = job(spark, folder, target=f"{folder}/sync", max_files_per_trigger=1)
    assert sorted(map(str, result.collect())) == sorted(map(str, job(spark, tiny_dir).collect()))
