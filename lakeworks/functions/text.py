"""Text rendering for triples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize_first(text: Column) -> Column:
    """Upper-case only the first letter; the rest is unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, F.lit(2), F.length(text)))


def camel_case(name: Column) -> Column:
    """``customer_email`` -> ``customerEmail``: split on ``_``, later parts
    get an upper-case first letter."""
    parts = F.split(name, "_")
    return F.array_join(
        F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(capitalize_first(p))), "")


def escape_literal(text: Column) -> Column:
    """Escape a literal for a triple line: backslash, then double quote, then newline."""
    step1 = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    step2 = F.replace(step1, F.lit('"'), F.lit('\\"'))
    return F.replace(step2, F.lit("\n"), F.lit("\\n"))
