"""Numbering the rows of large groups without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.sources.files import stored

# Of a row's running id, the bits that number it within its partition.
ROW_BITS = 33


def number_within(df: DataFrame, keys: list[str], order_by: list[str], position: str = "position",
                  previous: dict[str, str] | None = None) -> DataFrame:
    """Add each row's place, from 1, among the rows with the same ``keys``.

    ``previous`` maps new columns to the columns whose value they take from
    the row one place before (null in the first place).  Keys may not be
    null; rows that are equal in ``keys`` and ``order_by`` are numbered in
    any order.

    The rows are sorted over range partitions, which may cut a large group
    anywhere, and written once.  A place is then the row's place within its
    partition plus the group's rows in earlier partitions, which are known
    from one count for each group and partition.
    """
    previous = previous or {}
    columns = df.columns
    sort = [*keys, *order_by]
    rows = stored(df.repartitionByRange(*sort).sortWithinPartitions(*sort)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_block", F.shiftright("_at", ROW_BITS))
    spans = rows.groupBy(*keys, "_block").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *(F.max_by(F.struct(source), "_at").alias(f"_last_{name}") for name, source in previous.items()))
    earlier = Window.partitionBy(*keys).orderBy("_block")
    spans = spans.select(*keys, "_block", "_first", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
                         *(F.lag(f"_last_{name}").over(earlier)[source].alias(f"_carried_{name}")
                           for name, source in previous.items()))
    placed = rows.join(spans, [*keys, "_block"]).withColumn(
        position, F.col("_at") - F.col("_first") + F.col("_before") + 1)
    within = Window.partitionBy(*keys, "_block").orderBy("_at")
    placed = placed.withColumns({
        name: F.when(F.col("_at") == F.col("_first"), F.col(f"_carried_{name}")).otherwise(F.lag(source).over(within))
        for name, source in previous.items()}) if previous else placed
    return placed.select(*columns, position, *previous)
