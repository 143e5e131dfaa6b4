"""Merged slices: results, the number of slices, repeated calls and removed rows."""

import os

import duckdb
from pyspark.sql import functions as F

from lakeworks.plans import streams
from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming import slices
from tests.test_streams import split_topic


def newest(rows):
    return latest_per_key(rows, ["key"], ["offset"]).select(*rows.columns)


def filled(path):
    """Slices with rows, as (level, place)."""
    query = f"SELECT DISTINCT regexp_extract(file_name, 'level=(\\d+)/place', 1) || '/' || regexp_extract(file_name, 'place=(\\d+)', 1) " \
            f"FROM parquet_file_metadata('{path}/*/*/*.parquet') WHERE num_rows > 0"
    return {r[0] for r in duckdb.connect().execute(query).fetchall()}


def test_slices_are_merged_in_levels(spark, scratch):
    path = os.path.join(scratch, "table")
    for number in range(23):
        rows = spark.createDataFrame([(k, number, f"{k}-{number}") for k in (number % 4, 50 + number)], "key long, offset long, v string")
        for _ in range(2 if number in (9, 10, 19, 20) else 1):  # as after a failure
            slices.add_slice(rows, path, number, newest)
    assert filled(path) == {"1/0", "1/1", "0/0", "0/1", "0/2"}
    expected = {k: f"{k}-{max(n for n in range(23) if n % 4 == k)}" for k in range(4)} | {50 + n: f"{50 + n}-{n}" for n in range(23)}
    read = lambda: {r["key"]: r["v"] for r in slices.read_merged(spark, path, newest).collect()}
    assert read() == expected
    for _ in range(4):
        slices.rewrite(spark, path, newest)
        assert len(filled(path)) == 1 and read() == expected
    slices.add_slice(spark.createDataFrame([(0, 99, "new")], "key long, offset long, v string"), path, 23, newest)
    assert read() == expected | {0: "new"}


def test_deleted_orders_leave_the_disk(spark, tiny_dir, scratch):
    topic, target = os.path.join(scratch, "topic"), os.path.join(scratch, "sync")
    split_topic(tiny_dir, "order_changes", topic, 12)
    rows = streams.cdc_orders_hard_delete_sync(spark, topic, target=target, max_files_per_trigger=1)
    whole = streams.cdc_orders_hard_delete_sync(spark, tiny_dir)
    assert sorted(map(str, rows.collect())) == sorted(map(str, whole.collect()))
    stored = spark.read.option("recursiveFileLookup", True).parquet(f"{target}/table")
    assert stored.where("last.is_delete").count() > 0
    assert stored.where("last.is_delete and up is not null").count() == 0
    assert stored.groupBy("order_id").count().where(F.col("count") > 1).count() == 0
