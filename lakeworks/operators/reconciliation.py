"""Comparing the invoices that two systems hold of the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconcile_invoices(relational: DataFrame, graph: DataFrame) -> DataFrame:
    """Pair the invoices of two systems that share no invoice identifier.

    Both sides have ``customer, invoice, amount_cents``.  Of a customer's
    invoices over one amount, the first on either side, by identifier, are
    one invoice, then the second, and so on; what remains stands alone, as
    does every invoice without an amount.  Each invoice is in one row.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        same = Window.partitionBy("customer", "amount_cents").orderBy("invoice")
        return rows.where("amount_cents is not null").select(
            "customer", "amount_cents", F.row_number().over(same).alias("_nth"), F.col("invoice").alias(name))

    def alone(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("amount_cents is null").select("customer", "amount_cents", F.col("invoice").alias(name))

    paired = counted(relational, "relational_invoice").join(
        counted(graph, "graph_invoice"), ["customer", "amount_cents", "_nth"], "full_outer").drop("_nth")
    rows = (paired.unionByName(alone(relational, "relational_invoice"), allowMissingColumns=True)
                  .unionByName(alone(graph, "graph_invoice"), allowMissingColumns=True))
    return rows.withColumn("agrees", F.col("relational_invoice").isNotNull() & F.col("graph_invoice").isNotNull())
