"""Tables kept as a sequence of readable versions.

Each load writes only its own rows, as partition ``version=N``; a merge by
key is applied when the table is read: for every key the row from the
newest version up to the requested one wins.  Loads therefore cost the size
of the load, not of the table, a replayed load overwrites its own version,
and any earlier state stays readable ("time travel").
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeworks.sources.files import write_parquet

VERSION = "version"


def write_version(df: DataFrame, path: str, version: int) -> int:
    """Write ``df`` as version ``version`` of the table at ``path``."""
    return write_parquet(df.drop(VERSION), f"{path.rstrip('/')}/{VERSION}={int(version)}")


def write_versions(df: DataFrame, path: str) -> int:
    """Write several versions at once from a ``version`` column.

    Only the versions present in ``df`` are replaced (dynamic partition
    overwrite), so re-running a backfill of some days is harmless.  Rows are
    rebalanced by version before writing (``files.rebalanced``).
    """
    return write_parquet(df, path, partition_by=[VERSION], only_present=True)


def list_versions(spark: SparkSession, path: str, schema: StructType) -> list[int]:
    """Version numbers present at ``path``, from the file listing only."""
    files = read_versions(spark, path, schema).inputFiles()
    found = {int(m.group(1)) for f in files for m in [re.search(rf"/{VERSION}=(\d+)/", f)] if m}
    return sorted(found)


def read_versions(spark: SparkSession, path: str, schema: StructType,
                  upto: int | None = None) -> DataFrame:
    """All stored rows with their ``version``, optionally only up to ``upto``."""
    full = StructType(list(schema.fields) + [StructField(VERSION, IntegerType(), True)])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if upto is not None:
        df = df.where(F.col(VERSION) <= F.lit(int(upto)))
    return df


def latest_per_key(df: DataFrame, keys: list[str], order_by: list, keep: list[str] | None = None,
                   over_all: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Null ordering values rank below any value.  The reduction is a single
    aggregation with map-side partial results, so a key with very many rows
    is reduced on every map task before the shuffle.  Where the tuple holds
    all kept columns, it is the row, and no column is shuffled twice.
    ``over_all`` adds columns with aggregates over all rows of the key.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    ordered = {c for c in order_by if isinstance(c, str)}
    newest = F.max(order) if ordered.issuperset(keep) else F.max_by(F.struct(*keep), order)
    return (df.groupBy(*keys)
              .agg(newest.alias("_row"), *[total.alias(name) for name, total in (over_all or {}).items()])
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in keep], *(over_all or {})))


def read_as_of(spark: SparkSession, path: str, schema: StructType, keys: list[str],
               version: int | None = None) -> DataFrame:
    """The table as it stood after load number ``version`` (latest when None).

    Loads are counted from 1 in the order of their stored version numbers,
    which need not be consecutive.
    """
    if version is not None:
        stored = list_versions(spark, path, schema)
        if not 1 <= version <= len(stored):
            raise ValueError(f"version {version} does not exist; versions run from 1 to {len(stored)}")
        version = stored[version - 1]
    rows = read_versions(spark, path, schema, upto=version)
    return latest_per_key(rows, keys, [VERSION], keep=list(schema.fieldNames())).select(
        *schema.fieldNames())
