"""Operators that jobs combine in other ways, on made-up rows."""

import pytest

from lakeworks.functions.iri import mint_iri
from lakeworks.operators import cdc, entities, graph, merge, orders
from lakeworks.sources import versions
from lakeworks.sources.schema import LONG, STRING, schema


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_deletes_mark_or_remove_rows(spark):
    table = spark.createDataFrame([(1, "new"), (2, "paid"), (3, None)], "id long, status string")
    gone = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    assert rows(merge.soft_delete(table, gone, ["id"]), "id", "status") == [(1, "new"), (2, "deleted"), (3, None)]
    assert rows(merge.hard_delete(table, gone, ["id"]), "id") == [(1,), (3,)]


def test_changes_are_routed_and_parsed_by_mode(spark):
    values = ['{"order_id":"a","__deleted":"true"}', '{"order_id":"b","amount_cents":"7"}', "{cut"]
    records = spark.createDataFrame([(at, v) for at, v in enumerate(values)], "offset long, value string")
    upserts, deletes = cdc.route_changes(cdc.parse_changes(records))
    assert rows(upserts, "offset") == [(1,), (2,)] and rows(deletes, "order_id") == [("a",)]
    assert rows(cdc.parse_changes(records, "defaults"), "order_id", "amount_cents") == [("", 0), ("a", 0), ("b", 7)]
    with pytest.raises(Exception, match="unparseable"):
        cdc.parse_changes(records, "strict").collect()


def test_valid_orders_have_an_id_and_an_amount(spark):
    df = spark.createDataFrame([("a", 250), ("", 5), (None, 5), ("b", 0), ("c", None)], "order_id string, amount_cents long")
    assert rows(orders.keep_valid_orders(df), "order_id", "amount_usd") == [("a", 2.5)]


def test_iris_default_to_all_columns_by_name(spark):
    df = spark.createDataFrame([("X ", "b")], "b string, a string")
    expected = df.select(mint_iri([df.a, df.b], "thing", "https://e.test").alias("iri"))
    assert rows(entities.mint_iris(df, "thing", base_iri="https://e.test"), "iri") == rows(expected, "iri")


def test_edge_files_and_versions(spark, scratch):
    spark.createDataFrame([("1, 2",), ("# x",), ("3,4,0.5",), ("5",)], "value string").write.text(f"{scratch}/edges")
    assert rows(graph.read_edge_list(spark, f"{scratch}/edges"), "src", "dst", "weight") == [(1, 2, 1.0), (3, 4, 0.5)]
    kind = schema(("id", LONG), ("v", STRING))
    for number, data in ((3, [(1, "old"), (2, "old")]), (7, [(1, "new")])):
        assert versions.write_version(spark.createDataFrame(data, kind), f"{scratch}/table", number) == len(data)
    read = lambda version: rows(versions.read_as_of(spark, f"{scratch}/table", kind, ["id"], version), "id", "v")
    assert read(1) == [(1, "old"), (2, "old")] and read(None) == read(2) == [(1, "new"), (2, "old")]
