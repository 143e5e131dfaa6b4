"""Groups of source records, such as customers or facts, kept current from change streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.cdc import keyed_changes
from lakeworks.sources.files import write_parquet
from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming import slices
from lakeworks.streaming.runtime import BATCH_ID, start

RECORD = ["topic", "key"]


def newest_images(records: DataFrame) -> DataFrame:
    """The newest change of each source record that ``keyed_changes`` keeps, with ``is_delete``."""
    return latest_per_key(keyed_changes(records), RECORD, ["offset"], ["offset", "timestamp", "value", "is_delete"])


def _merge_members(group: list[str]) -> slices.Merge:
    return lambda rows: latest_per_key(rows, RECORD + group, ["offset", BATCH_ID]).select(*rows.columns)


def _merge_results(group: list[str]) -> slices.Merge:
    return lambda rows: latest_per_key(rows, group, [BATCH_ID]).select(*rows.columns)


def stream_groups(stream: DataFrame, target: str, checkpoint: str, group: list[str],
                  members: Callable[[DataFrame], DataFrame], summary: Callable[[DataFrame], DataFrame],
                  trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep one row for each group of live source records.

    ``members`` turns images of source records into one row for each group
    that the record belongs to: ``topic, key, offset``, the columns in
    ``group`` and what ``summary`` needs to make a group's row of its
    members.  Of a record only the newest image counts, by offset, whenever
    it arrives.

    A micro-batch writes which groups its records have entered and left, and
    then makes the rows of these groups anew; all other groups stay as they
    are.  A group that nothing belongs to any more has no row.
    """
    table, results = f"{target}/members", f"{target}/groups"
    merge = _merge_members(group)

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        images = newest_images(batch)
        held = None
        if batch_id:
            earlier = slices.read_merged(batch.sparkSession, table, lambda rows: rows).where(F.col(BATCH_ID) < batch_id)
            held = merge(earlier.join(images.select(*RECORD), RECORD, "left_semi"))
            known = held.groupBy(*RECORD).agg(F.max("offset").alias("_known"))
            images = images.join(known, RECORD, "left").where("_known is null or offset > _known").drop("_known")
        entered = members(images.where("not is_delete")).withColumn("live", F.lit(True))
        rows = entered.unionByName(images.join(entered, RECORD, "left_anti").select(*RECORD, "offset", F.lit(False).alias("live")),
                                   allowMissingColumns=True)
        if held is not None:
            left = (held.where("live").drop("offset", BATCH_ID).join(images.select(*RECORD, "offset"), RECORD)
                        .join(entered, RECORD + group, "left_anti").withColumn("live", F.lit(False)))
            rows = rows.unionByName(left)
        return rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{target}/_changes/turn={batch_id % 2}"  # apart from the table, which they are computed from
        write_parquet(changes(batch, batch_id), staged)
        changed = spark.read.parquet(staged)
        slices.add_slice(changed, table, batch_id, merge)
        touched = changed.select(*group).where(F.col(group[0]).isNotNull()).distinct()
        rows = changed
        if batch_id:
            rows = merge(slices.read_merged(spark, table, lambda rows: rows).join(touched, group, "left_semi"))
        made = summary(rows.where("live")).withColumn("live", F.lit(True))
        made = touched.join(made, group, "left").withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        write_parquet(made, f"{staged}-groups")
        slices.add_slice(spark.read.parquet(f"{staged}-groups"), results, batch_id, _merge_results(group))

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def read_groups(spark: SparkSession, target: str, group: list[str]) -> DataFrame:
    """The current row of every group that has members."""
    return slices.read_merged(spark, f"{target}/groups", _merge_results(group)).where("live").drop("live", BATCH_ID)
