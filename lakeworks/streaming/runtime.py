"""Starting stream queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeworks.sources.files import write_parquet
from lakeworks.sources.schema import LONG, extend
from lakeworks.streaming import slices

BATCH_ID = "batch_id"


def read_topic_stream(spark: SparkSession, source: str, topics: list[str] | str,
                      starting: str = "earliest", options: dict | None = None,
                      schema=None, file_pattern: str | None = None) -> DataFrame:
    """Subscribe to topics.

    ``source`` is a Kafka bootstrap address (``host:port``), giving Kafka's
    columns, or a folder of landed topic files with the same columns, read
    as a file stream from its first file (``starting`` then only applies to
    Kafka).
    """
    if "://" not in source and ":" in source and not source.startswith("/"):
        names = topics if isinstance(topics, str) else ",".join(topics)
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", names)
                  .option("startingOffsets", starting))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().withColumn("key", F.col("key").cast("string")).withColumn(
            "value", F.col("value").cast("string"))
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(source)


def _offset_sets(rows: DataFrame) -> DataFrame:
    """Offsets as bitmaps, one for each block of 32,768 offsets."""
    return rows.groupBy(F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))


def _merge_offset_sets(sets: DataFrame) -> DataFrame:
    return sets.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits")).sort("block")


def index_last_slice(path: str, index: str, batch_id: int, spark: SparkSession, entries: Callable[[DataFrame], DataFrame],
                     merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Bring the index of an append table up to the batch before ``batch_id`` and read it.

    The index gets the entries of one slice at a time, when the slice's
    batch is sure to be complete, so a replayed batch never finds its own
    rows in it.  Null for the first batch.
    """
    if batch_id == 0:
        return None
    last = spark.read.parquet(f"{path.rstrip('/')}/{BATCH_ID}={int(batch_id) - 1}")
    slices.add_slice(entries(last), f"{path.rstrip('/')}/{index}", int(batch_id) - 1, merge)
    return slices.read_merged(spark, f"{path.rstrip('/')}/{index}", lambda rows: rows)


def new_offsets(batch: DataFrame, batch_id: int, stored_path: str) -> DataFrame:
    """The records of a micro-batch that no earlier batch has stored.

    One record of each offset is kept.  The offsets already stored are held
    as bitmaps beside the table, and only the blocks between the batch's
    smallest and largest offset are read, so sources may lag by any time and
    a batch costs the same however many came before.
    """
    rows = batch.dropDuplicates(["offset"])
    stored = index_last_slice(stored_path, "_offsets", batch_id, batch.sparkSession, _offset_sets, _merge_offset_sets)
    if stored is None:
        return rows
    block, place = F.bitmap_bucket_number("offset"), F.bitmap_bit_position("offset")
    span = batch.agg(F.min(block).alias("low"), F.max(block).alias("high")).first()
    if span["low"] is None:
        return rows
    stored = _merge_offset_sets(stored.where(F.col("block").between(span["low"], span["high"])))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.col("bits").isNotNull() & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.withColumn("block", block).join(stored, "block", "left").where(~known).select(*batch.columns)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          wait: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint; by default process what is available and stop."""
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if wait:
        query.awaitTermination()
    return query


def batch_slices(path: str, transform: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function that writes each micro-batch to its own slice.

    Batch ``N`` is written to ``path/batch_id=N`` with an overwrite, so a
    batch replayed after a failure replaces its own earlier output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        write_parquet(out, f"{path.rstrip('/')}/{BATCH_ID}={int(batch_id)}")
    return write


def merged_slices(path: str, transform: Callable[[DataFrame, int], DataFrame], merge: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that adds each micro-batch to a table of merged slices."""
    def write(batch: DataFrame, batch_id: int) -> None:
        slices.add_slice(transform(batch, batch_id), path, int(batch_id), merge)
    return write


def read_slices(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch slices written by ``batch_slices``, with their ``batch_id``."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(extend(schema, (BATCH_ID, LONG)))
    return reader.parquet(path)
