"""Order jobs against their reference SQL on the small tables."""

import pytest

from lakeworks.plans import orders
from lakeworks.plans.reference_sql import reference_sql
from tests.compare import check_against_sql, duck

JOBS = ["orders_batch_load", "high_value_orders_flow", "orders_partition_load",
        "orders_batch_merge", "orders_count_as_of", "orders_version_diff",
        "orders_warehouse_build", "orders_warehouse_data_tests", "orders_asset_flow",
        "recent_orders", "top_orders",
        "extract_partition_counts", "orders_quality_report"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(spark, small_dir, name):
    df = getattr(orders, name)(spark, small_dir)
    check_against_sql(df, duck(small_dir), reference_sql(name))


def test_versioned_merge_writes_few_files_per_version(spark, small_dir, scratch):
    """Each extract day is one version; rows are clustered by version before
    the write, so a version is a few files, not one small file per task."""
    import glob
    import os

    from lakeworks.plans.common import table

    target = os.path.join(scratch, "merged")
    # Without merging small partitions, rows of a version not clustered by
    # version would land in every shuffle partition.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        orders.merge_extract_days(spark, table(spark, small_dir, "order_extracts"), target)
    finally:
        spark.conf.set(key, previous)
    versions = sorted(glob.glob(os.path.join(target, "version=*")))
    days = duck(small_dir).execute("SELECT count(DISTINCT dt) FROM order_extracts").fetchone()[0]
    assert len(versions) == days
    per_version = [len(glob.glob(os.path.join(v, "*.parquet"))) for v in versions]
    assert max(per_version) <= 2, per_version
