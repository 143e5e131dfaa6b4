"""Building declared schemas without a running session."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
TIMESTAMP = T.TimestampType()
DATE = T.DateType()
STRINGS = T.ArrayType(T.StringType())
STRING_MAP = T.MapType(T.StringType(), T.StringType())


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A nullable struct from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def extend(base: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(base.fields) + list(schema(*fields).fields))
