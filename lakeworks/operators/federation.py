"""Joins across sources: lake tables with operational tables, dimension
attachment and graph bindings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension rows attached in one projection.
ATTACHED_ROWS = 1_000


def federated_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join of a lake table with a table read from another system.

    Keys are compared exactly as stored.  Spark plans the join: a small
    side is broadcast only when its measured size is under the broadcast
    threshold, and adaptive execution splits skewed key partitions.
    """
    return left.join(right, on, how)


def attach_dimension(df: DataFrame, dim: DataFrame, predicate: Column,
                     columns: list[str] | None = None) -> DataFrame:
    """Attach every dimension row selected by a condition on the dimension
    alone to every fact row; a fact row yields one row per selected
    dimension row, and none when nothing is selected.

    The selected rows are inlined into the projection as constants, so the
    facts are neither shuffled nor joined.  Many rows are attached in
    several projections of ATTACHED_ROWS each.
    """
    cols = columns or dim.columns
    picked = dim.where(predicate).select(*cols).collect()
    if not picked:
        return df.select(*df.columns, *[F.lit(None).cast(dim.schema[c].dataType).alias(c)
                                        for c in cols]).where(F.lit(False))
    types = {c: dim.schema[c].dataType for c in cols}
    out = None
    for first in range(0, len(picked), ATTACHED_ROWS):
        rows = picked[first:first + ATTACHED_ROWS]
        consts = F.array(*[F.struct(*[F.lit(row[c]).cast(types[c]).alias(c) for c in cols]) for row in rows])
        attached = df.select("*", F.inline(consts))
        out = attached if out is None else out.unionByName(attached)
    return out


def bridge_join(rows: DataFrame, bindings: DataFrame, binding_key: str, to_iri,
                order_by: str | None = None) -> DataFrame:
    """Join table rows to graph bindings through an IRI computed from each row.

    One binding per key is kept (the first by ``order_by``), so rows never
    fan out; rows without a binding are dropped; binding columns replace
    row columns of the same name, and the key column holds the IRI.
    """
    order = order_by or binding_key
    keep = [c for c in bindings.columns if c != binding_key]
    first = (bindings.groupBy(binding_key)
                     .agg(F.min_by(F.struct(*keep), F.col(order)).alias("_b"))
                     .select(binding_key, *[F.col(f"_b.{c}").alias(c) for c in keep]))
    row_cols = [c for c in rows.columns if c not in keep and c != binding_key]
    return rows.select(*row_cols, to_iri.alias(binding_key)).join(first, binding_key)
