"""Streaming jobs: final tables equal their batch forms, whatever the batches."""

import os

import duckdb
import pytest

from lakeworks.plans import streams
from lakeworks.plans.reference_sql import reference_sql
from tests.compare import check_against_sql, duck


@pytest.mark.parametrize("name", ["cdc_orders_sync", "cdc_orders_hard_delete_sync"])
def test_sync_matches_reference(spark, small_dir, name):
    df = getattr(streams, name)(spark, small_dir)
    check_against_sql(df, duck(small_dir), reference_sql(name))


def test_stream_upsert_matches_reference(spark, small_dir):
    df = streams.orders_stream_upsert(spark, small_dir)
    cols = ["order_id", "customer_id", "amount_cents", "status", "placed_at"]
    check_against_sql(df, duck(small_dir), reference_sql("orders_stream_upsert"), cols)
    assert df.where("ingested_at is null").count() == 0


def split_topic(tables_dir, name, out_dir, parts):
    """Write a topic table as several files in offset order, for multi-batch runs."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{tables_dir}/{name}.parquet'").fetchone()[0]
    size = n // parts + 1
    for i in range(parts):
        con.execute(f"""COPY (SELECT * FROM '{tables_dir}/{name}.parquet' ORDER BY "offset"
                         LIMIT {size} OFFSET {i * size})
                        TO '{out_dir}/{name}-{i:03d}.parquet' (FORMAT parquet)""")


def test_sync_does_not_depend_on_batches(spark, small_dir, scratch):
    folder = os.path.join(scratch, "topic")
    split_topic(small_dir, "order_changes", folder, 7)
    one = streams.cdc_orders_sync(spark, small_dir)
    many = streams.cdc_orders_sync(spark, folder, max_files_per_trigger=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_sync_resumes_after_stop(spark, small_dir, scratch):
    folder = os.path.join(scratch, "topic")
    split_topic(small_dir, "order_changes", folder, 4)
    target = os.path.join(scratch, "sync")
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    os.rename(os.path.join(folder, "order_changes-003.parquet"),
              os.path.join(first, "held-back.parquet"))
    streams.cdc_orders_sync(spark, folder, target=target)
    os.rename(os.path.join(first, "held-back.parquet"),
              os.path.join(folder, "order_changes-003.parquet"))
    resumed = streams.cdc_orders_sync(spark, folder, target=target)
    whole = streams.cdc_orders_sync(spark, small_dir)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_stream_append_once_per_offset(spark, small_dir):
    df = streams.orders_stream_append(spark, small_dir)
    con = duck(small_dir)
    distinct = con.execute('SELECT count(DISTINCT "offset") FROM order_events').fetchone()[0]
    assert df.count() == distinct
    assert df.select("offset").distinct().count() == distinct
    assert df.where("placed_at is not null and event_time <> placed_at").count() == 0


def test_lambda_serving_batch_wins(spark, small_dir):
    df = streams.lambda_orders_serving(spark, small_dir)
    con = duck(small_dir)
    batch = con.execute("SELECT count(*) FROM order_extracts WHERE order_id IS NOT NULL").fetchone()[0]
    assert df.where("path = 'batch'").count() == batch
    sql = """WITH e AS (SELECT DISTINCT ON ("offset") value FROM order_events)
             SELECT count(*) FROM e WHERE
               CASE WHEN json_valid(value) THEN value->>'$.order_id' END IS NULL
               OR CASE WHEN json_valid(value) THEN value->>'$.order_id' END NOT IN
                  (SELECT order_id FROM order_extracts WHERE order_id IS NOT NULL)"""
    assert df.where("path = 'streaming'").count() == con.execute(sql).fetchone()[0]


def test_online_features_newest_amount(spark, small_dir):
    df = streams.online_order_features(spark, small_dir)
    expected = duck(small_dir).sql(reference_sql("orders_stream_upsert")).fetchall()
    got = {r["order_id"]: r["amount_usd"] for r in df.collect()}
    assert len(got) == len(expected)
    for order_id, _, cents, _, _ in expected:
        assert got[order_id] == (None if cents is None else cents / 100.0)
    assert df.where("feature_key <> concat('feature:order_stats:', order_id)").count() == 0


def test_customer_windows_within_late_bounds(spark, small_dir):
    df = streams.customer_order_windows(spark, small_dir)
    sql = """
    WITH r AS (SELECT DISTINCT ON ("offset") * FROM order_events),
    e AS (SELECT "offset", CASE WHEN json_valid(value) THEN value END AS j FROM r),
    p AS (SELECT "offset", j->>'$.customer_id' AS customer_id,
                 CASE WHEN regexp_full_match(j->>'$.amount_cents', '-?[0-9]+')
                      THEN TRY_CAST(j->>'$.amount_cents' AS BIGINT) END AS cents,
                 CASE WHEN regexp_full_match(j->>'$.placed_at', '-?[0-9]+')
                      THEN epoch_ms(TRY_CAST(j->>'$.placed_at' AS BIGINT)) END AS placed_at
          FROM e),
    q AS (SELECT *, max(placed_at) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS seen FROM p
          WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL),
    w AS (SELECT customer_id, time_bucket(INTERVAL 1 HOUR, placed_at) AS window_start,
                 count(*) AS n_all, coalesce(sum(cents), 0) AS s_all,
                 count(*) FILTER (WHERE seen IS NULL OR placed_at >= seen - INTERVAL 10 MINUTE) AS n_ok,
                 coalesce(sum(cents) FILTER (WHERE seen IS NULL OR placed_at >= seen - INTERVAL 10 MINUTE), 0) AS s_ok
          FROM q GROUP BY 1, 2)
    SELECT * FROM w"""
    bounds = {(r[0], r[1]): r[2:] for r in duck(small_dir).execute(sql).fetchall()}
    got = df.collect()
    keys = set()
    for row in got:
        start = row["window_start"].replace(tzinfo=None)
        k = (row["customer_id"], start)
        assert k not in keys
        keys.add(k)
        n_all, s_all, n_ok, s_ok = bounds[k]
        assert n_ok <= row["order_count"] <= n_all
        lo, hi = sorted([s_ok, s_all])
        assert lo <= (row["amount_cents_sum"] or 0) <= hi or n_ok < n_all
    for k, (n_all, s_all, n_ok, s_ok) in bounds.items():
        if n_ok > 0:
            assert k in keys, k
