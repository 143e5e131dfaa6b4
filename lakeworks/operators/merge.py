"""Merging rows into tables by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.versions import latest_per_key


def _all_keys_known(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


class DuplicateKeyError(ValueError):
    """A merge source holds two rows for one key and no order to pick one."""


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
                 order_by: list | None = None, check_duplicates: bool = True) -> DataFrame:
    """Matched keys take every source column; unmatched source rows are inserted.

    With ``order_by`` the source is first reduced to its greatest row per key.
    Without it, two source rows for one key are an error (checked with one
    aggregation) unless ``check_duplicates`` is off.  Null keys never match, so
    target rows with a null key are kept and source rows with one are inserted.
    A missing target (``None``) is created from the source.
    """
    known = _all_keys_known(keys)
    if order_by:
        reduced = latest_per_key(source.where(known), keys, order_by).select(*source.columns)
        source = reduced.unionByName(source.where(~known))
    elif check_duplicates:
        dup = (source.where(known).groupBy(*keys).count()
                     .where(F.col("count") > 1).limit(1).count())
        if dup:
            raise DuplicateKeyError(f"source holds several rows for one key of {keys}")
    if target is None:
        return source
    kept = target.join(source.where(known).select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def soft_delete(target: DataFrame, deletes: DataFrame, keys: list[str],
                status_column: str = "status", deleted_value: str = "deleted") -> DataFrame:
    """Set the status of matched rows to ``deleted``; other columns and unknown keys unchanged."""
    marks = deletes.select(*keys).distinct().withColumn("_del", F.lit(True))
    joined = target.join(marks, keys, "left")
    return joined.withColumn(
        status_column,
        F.when(F.col("_del"), F.lit(deleted_value)).otherwise(F.col(status_column))
    ).drop("_del").select(*target.columns)


def hard_delete(target: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    """Remove matched rows."""
    return target.join(deletes.select(*keys).distinct(), keys, "left_anti")
