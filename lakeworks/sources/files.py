"""File and database sources, and table sinks.

Sinks return the number of rows they wrote.  The count is taken with an
``Observation`` during the write itself, so reporting it costs no second
pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.session import job_folder


# CSV in which every value comes back as it was written: quotes are doubled,
# backslashes mean nothing, and quoted values may hold line ends and outer spaces.
EXACT_CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All CSV files with a header line under the folder ``path``, however deep.

    Empty fields are null.  As quoted values may hold line ends, a file is
    read by one task; land large extracts as several files.
    """
    rows = spark.read.options(**EXACT_CSV, multiLine=True, recursiveFileLookup=True).schema(schema).csv(path)
    return rows.select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string"
                         else F.col(f.name) for f in rows.schema.fields))


def write_csv(df: DataFrame, path: str, folder_by: str) -> int:
    """Write ``df`` as CSV files with a header line, a folder for each value of
    the column ``folder_by``, which stays in the files; null and empty text
    give an empty field.  Returns the rows written."""
    rows = df.withColumn("_folder", F.col(folder_by))
    observed, obs = _observed(rebalanced(rows, ["_folder"]))
    observed.write.mode("overwrite").options(**EXACT_CSV, nullValue="", emptyValue="").partitionBy("_folder").csv(path)
    return _rows(obs)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partition(spark: SparkSession, path: str, dt: str, fmt: str = "parquet",
                   column: str = "dt", schema: StructType | str | None = None) -> DataFrame:
    """Rows of one ``dt`` value of an ORC or Parquet table.

    On a table laid out as ``column=value`` folders the filter prunes the
    other partitions; on a flat file it is pushed into the reader.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).where(F.col(column) == F.lit(dt))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read an operational database table in place.

    With a numeric partition column and bounds the read is split into
    ``num_partitions`` parallel range queries; filters and projections on
    the result are pushed into the database.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def rebalanced(df: DataFrame, partition_by: list[str] | tuple) -> DataFrame:
    """Cluster rows by the partition columns of a partitioned write.

    Adaptive execution gives each partition value output partitions of the
    advisory size, splitting a large value and merging small ones, so a
    value is written as a few files of reasonable size rather than as one
    small file from every task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | tuple = (),
                  only_present: bool = False) -> int:
    """Overwrite a Parquet dataset, or with ``only_present`` just the partitions
    that ``df`` has rows for; returns the rows written."""
    observed, obs = _observed(rebalanced(df, partition_by))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_present:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return _rows(obs)


def replace_table(df: DataFrame, target: str) -> int:
    """Create or fully replace a Snappy Parquet table.

    ``target`` is a folder path, or a catalog table name when it contains no
    slash.  Running the job twice leaves the same table.
    """
    observed, obs = _observed(df)
    writer = observed.write.mode("overwrite").option("compression", "snappy").format("parquet")
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return _rows(obs)


def append_table(df: DataFrame, target: str, partition_by: list[str] | tuple = ()) -> int:
    """Append rows, creating the table on the first write."""
    observed, obs = _observed(rebalanced(df, partition_by))
    writer = observed.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return _rows(obs)


def slice_path(target: str, slice_spec: dict[str, object]) -> str:
    return target.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in slice_spec.items())


def replace_where(df: DataFrame, target: str, slice_spec: dict[str, object]) -> int:
    """Replace the rows of one partition slice and leave the other slices.

    The slice is written to its own ``key=value`` folder with a static
    overwrite, so an empty input still clears the slice.  The slice columns
    are implied by the folder and dropped from the data files.
    """
    data = df.drop(*slice_spec.keys())
    return write_parquet(data, slice_path(target, slice_spec))


def read_sliced_table(spark: SparkSession, target: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``replace_where``; partition columns typed by ``schema``."""
    return spark.read.schema(schema).option("basePath", target).parquet(target)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view or as a table.

    ``kind="view"`` registers ``name`` and keeps the plan lazy;
    ``kind="table"`` writes the rows (to ``path`` when given) and registers
    a view over the written data, so readers do not recompute the model.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    spark = df.sparkSession
    if path is None:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return spark.table(name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.createOrReplaceTempView(name)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back, so that
    later steps and retried tasks read the same rows instead of repeating the work."""
    path = f"{job_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
