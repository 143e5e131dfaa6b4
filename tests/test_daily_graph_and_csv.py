"""Loading days into the stored order graph, and CSV files that come back exactly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import property_graph as pg
from lakeworks.plans.orders import landed_orders_load
from lakeworks.sources.files import write_csv
from lakeworks.sources.tables import ORDER_EXTRACTS

NOON = dt.datetime(2026, 1, 1, 12, 0, 0, 123456)


def order(order_id, customer_id, items, day, status="pending", hours=0, note=None, cents=100):
    return (order_id, customer_id, status, cents, NOON, NOON + dt.timedelta(hours=hours), items, note, day)


def test_a_reloaded_order_replaces_its_relationships(spark, scratch):
    days = {
        "2026-01-01": [order("o1", "c1", ["p1", "p2", None], "2026-01-01", hours=9), order("o2", "c1", ["p1"], "2026-01-01")],
        "2026-01-02": [order("o1", "c2", None, "2026-01-02", "shipped"), order("o1", "c3", ["p9"], "2026-01-02", hours=-1)],
    }
    load = lambda day: pg.load_order_days(spark.createDataFrame(days[day], ORDER_EXTRACTS), scratch)
    links = lambda: {(r["type"], r["src_id"], r["dst_id"]) for r in pg.stored_relationships(spark, scratch).collect()}
    load("2026-01-01")
    assert links() == {("PLACED_BY", "o1", "c1"), ("CONTAINS", "o1", "p1"), ("CONTAINS", "o1", "p2"),
                       ("PLACED_BY", "o2", "c1"), ("CONTAINS", "o2", "p1")}
    for _ in range(2):
        load("2026-01-02")
        assert links() == {("PLACED_BY", "o1", "c2"), ("PLACED_BY", "o2", "c1"), ("CONTAINS", "o2", "p1")}
        nodes = {r["node_id"]: tuple(r)[2:] for r in pg.stored_nodes(spark, scratch).collect()}
        assert nodes["o1"] == ("shipped", 100, "2026-01-01", "2026-01-02")
        assert nodes["p2"] == (None, None, "2026-01-01", "2026-01-01") and set(nodes) == {"o1", "o2", "c1", "c2", "c3", "p1", "p2", "p9"}


# Made-up notes with everything that could be misread in a CSV file.
NOTES = ['say "hi"', '"', '""', '"a","b"', "a,b", "back\\slash", '\\"', "\\", "two\nlines", "mac\rline", "dos\r\nline", "\n", " outer ",
         "\t", "# no comment", "0012", "2026-01-01", "NaN", "null", "é 漢字 😀", " ", "'", '",\n"', "x" * 70_000, None, "", "-", "\\N"]


@pytest.mark.parametrize("column", ["note", "order_id"])
def test_landed_values_come_back_exactly(spark, scratch, column):
    rows = [order(f"o{i}", " c ", None, f"2026-01-0{i % 3 + 1}", note=note, cents=[None, 0, -5, 2 ** 40][i % 4]) for i, note in enumerate(NOTES)]
    df = spark.createDataFrame(rows + rows[:2], ORDER_EXTRACTS).withColumn(column, F.col("note")).drop("items")
    assert write_csv(df, f"{scratch}/landing", folder_by="dt") == len(rows) + 2
    for _ in range(2):
        got = landed_orders_load(spark, f"{scratch}/landing", target=f"{scratch}/table").drop("amount_usd", "processed_at").collect()
    expected = [tuple(None if v == "" else v for v in r) for r in df.collect() if r["order_id"]]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
