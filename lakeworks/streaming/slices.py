"""Tables that grow by one slice of rows for each micro-batch and stay quick to read.

Slices are merged in levels: ten slices of one level become one of the next,
so a table of N batches has about 9 * log10(N) slices with rows.  ``merge``
reduces any rows of the table to those that still count; applying it to some
of the rows first, or twice, may not change the result ("newest by offset"
is of this kind).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeworks.sources.files import write_parquet

FAN = 10
# Level of the slices that hold a whole table, and how many places it has.
WHOLE, WHOLE_PLACES = 99, 3

Merge = Callable[[DataFrame], DataFrame]


def _slice(path: str, level: int, place: int) -> str:
    return f"{path.rstrip('/')}/level={level}/place={place}"


def _merged_levels(number: int) -> list[int]:
    """Levels that are full once slice ``number`` is written."""
    found = []
    while (number + 1) % FAN ** (len(found) + 1) == 0:
        found.append(len(found))
    return found


def read_merged(spark: SparkSession, path: str, merge: Merge, all_columns: bool = False) -> DataFrame:
    """The table: all stored rows, merged.  ``all_columns`` is for tables whose
    slices gained columns over time."""
    return merge(spark.read.options(recursiveFileLookup=True, mergeSchema=all_columns).parquet(path))


def schema_before(spark: SparkSession, path: str, number: int) -> StructType:
    """Schema of the table before slice ``number``; empty for the first one."""
    return spark.read.parquet(_slice(path, 0, (number - 1) % FAN)).schema if number else StructType()


def _empty(spark: SparkSession, schema: StructType, path: str, slices: Iterable[tuple[int, int]]) -> None:
    for at in slices:
        write_parquet(spark.createDataFrame([], schema), _slice(path, *at))


def add_slice(rows: DataFrame, path: str, number: int, merge: Merge) -> None:
    """Store slice ``number``; the numbers of a table run from 0.

    A call may be repeated, as after a failure, until the next number is
    stored: merged slices are emptied only then, so nothing is lost if a
    merge is cut off.
    """
    spark, schema = rows.sparkSession, rows.schema
    if number:
        _empty(spark, schema, path, [(level, place) for level in _merged_levels(number - 1) for place in range(FAN)])
    write_parquet(rows, _slice(path, 0, number % FAN))
    for level in _merged_levels(number):
        full = spark.read.schema(schema).parquet(*(_slice(path, level, place) for place in range(FAN)))
        filled = (number + 1) // FAN ** (level + 1)
        write_parquet(merge(full).select(*schema.names), _slice(path, level + 1, (filled - 1) % FAN))


def rewrite(spark: SparkSession, path: str, merge: Merge) -> None:
    """Merge all slices into one, so that rows which no longer count leave the disk.

    No stream may write to the table meanwhile.  The merged rows go to a
    free place, and the other slices are emptied once they are complete.
    """
    table = spark.read.option("recursiveFileLookup", True).parquet(path)
    slices = {tuple(int(part.split("=")[1]) for part in file.split("/")[-3:-1]) for file in table.inputFiles()}
    held = [at for at in sorted(slices) if not spark.read.schema(table.schema).parquet(_slice(path, *at)).isEmpty()]
    if held:
        free = next(place for place in range(WHOLE_PLACES) if (WHOLE, place) not in held)
        rows = spark.read.schema(table.schema).parquet(*(_slice(path, *at) for at in held))
        write_parquet(merge(rows).select(*table.columns), _slice(path, WHOLE, free))
        _empty(spark, table.schema, path, held)
