"""Tables stored as folders, lagging sources and daily loads."""

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.federation import attach_dimension
from lakeworks.operators.triples import match_triples
from lakeworks.plans import orders, semantic, streams
from lakeworks.sources import versions
from lakeworks.sources.tables import read_table


@pytest.fixture(scope="module")
def folders(spark, tiny_dir, tmp_path_factory):
    """The topic tables as folders of part files, the newest records first by name."""
    out = str(tmp_path_factory.mktemp("landed"))
    for name in ("order_changes", "order_events", "source_records"):
        rows = read_table(spark, tiny_dir, name)
        rows.repartitionByRange(4, F.desc("offset")).write.parquet(f"{out}/{name}.parquet")
    for name in ("order_extracts", "crm_customers"):
        read_table(spark, tiny_dir, name).write.parquet(f"{out}/{name}.parquet")
    return out


def rows_of(df, *keys):
    return sorted(map(str, df.select(*keys).collect()))


@pytest.mark.parametrize("job, keys", [
    (streams.cdc_orders_sync, ["order_id", "status"]),
    (streams.cdc_orders_hard_delete_sync, ["order_id"]),
    (streams.orders_stream_upsert, ["order_id", "status"]),
    (streams.orders_stream_append, ["offset"]),
    (streams.lambda_orders_serving, ["order_id", "path"]),
    (streams.online_order_features, ["feature_key", "amount_usd"]),
    (semantic.semantic_change_enrichment, ["offset"]),
])
def test_folders_read_file_by_file_give_the_same_rows(spark, tiny_dir, folders, job, keys):
    whole = rows_of(job(spark, tiny_dir), *keys)
    assert whole and rows_of(job(spark, folders, max_files_per_trigger=1), *keys) == whole


def test_sightings_of_lagging_topics_keep_every_key(spark, tiny_dir, folders):
    whole = semantic.entity_first_sightings(spark, tiny_dir).select("match_key").distinct()
    lagging = semantic.entity_first_sightings(spark, folders, max_files_per_trigger=1)
    assert rows_of(lagging.select("match_key").distinct(), "match_key") == rows_of(whole, "match_key")


def test_windows_are_emitted_once_over_two_runs(spark, tiny_dir, scratch):
    keys = ["customer_id", "window_start", "order_count"]
    first = rows_of(streams.customer_order_windows(spark, tiny_dir, target=scratch), *keys)
    assert rows_of(streams.customer_order_windows(spark, tiny_dir, target=scratch), *keys) == first


def test_days_loaded_one_by_one_equal_the_backfill(spark, tiny_dir, scratch):
    extracts = read_table(spark, tiny_dir, "order_extracts").where("dt < '2026-01-06'")
    days = sorted(r["dt"] for r in extracts.select("dt").distinct().collect())
    for day in reversed(days):
        orders.merge_extract_days(spark, extracts.where(F.col("dt") == day), f"{scratch}/daily")
    orders.merge_extract_days(spark, extracts, f"{scratch}/whole")
    daily, whole = (versions.read_as_of(spark, f"{scratch}/{n}", orders.LOADED_ORDERS, ["order_id"])
                    for n in ("daily", "whole"))
    assert rows_of(daily, "order_id", "status", "dt") == rows_of(whole, "order_id", "status", "dt")


def test_more_dimension_rows_than_one_projection_holds(spark):
    facts = spark.range(3).withColumnRenamed("id", "fact")
    dim = spark.range(10_500).withColumnRenamed("id", "key")
    assert attach_dimension(facts, dim, F.col("key") >= 0).count() == 31_500


def test_patterns_connected_by_a_later_one(spark):
    facts = spark.createDataFrame([("a", "p", "b", True), ("b", "q", "c", True), ("c", "r", "d", True)],
                                  "subject string, predicate string, object string, object_is_iri boolean")
    found = match_triples(facts, [("?x", "p", "?y"), ("?z", "r", "?w"), ("?y", "q", "?z")])
    assert [r.asDict() for r in found.collect()] == [{"x": "a", "y": "b", "z": "c", "w": "d"}]
