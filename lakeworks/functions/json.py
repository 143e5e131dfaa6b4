"""Reading fields from JSON text without losing bad records.

Values are parsed as text first and converted with ``try_`` casts, so a
quoted number still becomes a number and a malformed one becomes null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def json_fields(value: str | Column, fields: list[str]) -> Column:
    """Parse a JSON object into a struct of the given fields, all as text.

    Numbers keep their digits, booleans become ``true``/``false``; malformed
    text gives a struct of nulls.
    """
    schema = ", ".join(f"`{name}`: string" for name in fields)
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v, f"struct<{schema}>")


def integer_text_to_long(text: Column) -> Column:
    """A number or quoted number in integer form, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def epoch_millis_to_ts(text: Column) -> Column:
    """Epoch milliseconds given as a number or quoted number, else null."""
    return F.timestamp_millis(integer_text_to_long(text))


def iso_to_ts(text: Column) -> Column:
    """ISO-8601 text to an instant; unreadable text gives null."""
    return F.try_to_timestamp(F.trim(text))


def variant_type(variant: Column, path: str) -> Column:
    """JSON type name of a field of a parsed variant, or null when absent."""
    return F.schema_of_variant(F.variant_get(variant, path))
