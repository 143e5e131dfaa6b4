"""A labelled property graph held as node and relationship tables.

``nodes``: ``label, node_id`` plus properties.  ``rels``: ``rel_id, type,
src_label, src_id, dst_label, dst_id``.  Pattern queries become joins with
label and type filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.merge import merge_upsert
from lakeworks.sources.files import write_parquet
from lakeworks.sources.versions import latest_per_key


def load_nodes(nodes: DataFrame | None, df: DataFrame, label: str, key: str,
               order_by: list[str] | None = None) -> DataFrame:
    """Load table rows as ``label`` nodes keyed by ``key``, replacing nodes
    with the same key; with ``order_by`` the greatest row per key wins."""
    incoming = df.withColumn("label", F.lit(label)).withColumn("node_id", F.col(key))
    return merge_upsert(nodes, incoming, ["label", "node_id"], order_by=order_by)


def order_graph(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order, Customer and Product nodes with PLACED_BY and CONTAINS relationships
    from one row per order."""
    order_nodes = orders.select(F.lit("Order").alias("label"), F.col("order_id").alias("node_id"),
                                "amount_cents", "status")
    customers = (orders.where(F.col("customer_id").isNotNull())
                       .select(F.lit("Customer").alias("label"), F.col("customer_id").alias("node_id"))
                       .distinct())
    codes = orders.select("order_id", F.explode(F.array_distinct("items")).alias("code")).where(
        F.col("code").isNotNull())
    products = codes.select(F.lit("Product").alias("label"), F.col("code").alias("node_id")).distinct()
    nodes = order_nodes.unionByName(customers, allowMissingColumns=True).unionByName(
        products, allowMissingColumns=True)
    placed = orders.where(F.col("customer_id").isNotNull()).select(
        F.concat(F.lit("PLACED_BY:"), F.col("order_id")).alias("rel_id"), F.lit("PLACED_BY").alias("type"),
        F.lit("Order").alias("src_label"), F.col("order_id").alias("src_id"),
        F.lit("Customer").alias("dst_label"), F.col("customer_id").alias("dst_id"))
    contains = codes.select(
        F.concat(F.lit("CONTAINS:"), F.col("order_id"), F.lit(":"), F.col("code")).alias("rel_id"),
        F.lit("CONTAINS").alias("type"), F.lit("Order").alias("src_label"),
        F.col("order_id").alias("src_id"), F.lit("Product").alias("dst_label"),
        F.col("code").alias("dst_id"))
    return nodes, placed.unionByName(contains)


STORED_NODES = "label string, node_id string, status string, amount_cents long, dt string"
STORED_ORDERS = "order_id string, customer_id string, items array<string>, dt string"


def load_order_days(orders: DataFrame, target: str) -> None:
    """Load days of order rows (column ``dt``) into the graph stored at ``target``.

    Every day keeps the nodes that its rows name and, for each of its orders,
    the order's relationships as one set, in partitions of its own.  A load
    therefore costs what the day costs, and a repeated one replaces only the
    day's own rows.  Of an order's rows in a day the newest gives its values
    and relationships; customers and products of all rows become nodes.
    """
    newest = latest_per_key(orders, ["dt", "order_id"], ["updated_at", "amount_cents", "status", "customer_id", "placed_at", "items"],
                            ["customer_id", "status", "amount_cents", "items"])
    nodes = newest.select("dt", F.lit("Order").alias("label"), F.col("order_id").alias("node_id"), "status", "amount_cents")
    customers = orders.select("dt", F.lit("Customer").alias("label"), F.col("customer_id").alias("node_id"))
    products = orders.select("dt", F.lit("Product").alias("label"), F.explode("items").alias("node_id"))
    others = customers.unionByName(products).where("node_id is not null").distinct()
    write_parquet(nodes.unionByName(others, allowMissingColumns=True), f"{target}/nodes", ["dt"], only_present=True)
    write_parquet(newest.select("order_id", "customer_id", "items", "dt"), f"{target}/orders", ["dt"], only_present=True)


def stored_nodes(spark: SparkSession, target: str) -> DataFrame:
    """``node_type, node_id, status, amount_cents, first_dt, last_dt``: every node
    with the values of the last day that names it, and its first and last day."""
    rows = spark.read.schema(STORED_NODES).parquet(f"{target}/nodes")
    return (rows.groupBy(F.col("label").alias("node_type"), "node_id")
                .agg(F.max_by(F.struct("status", "amount_cents"), "dt").alias("last"),
                     F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
                .select("node_type", "node_id", "last.status", "last.amount_cents", "first_dt", "last_dt"))


def stored_relationships(spark: SparkSession, target: str) -> DataFrame:
    """The relationships of every order as of the last day that loaded it."""
    rows = spark.read.schema(STORED_ORDERS).parquet(f"{target}/orders")
    newest = latest_per_key(rows, ["order_id"], ["dt"]).withColumns({
        "status": F.lit(None).cast("string"), "amount_cents": F.lit(None).cast("long")})
    return order_graph(newest)[1]


def orders_with_customers(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """One typed hop, Order PLACED_BY Customer."""
    orders = nodes.where(F.col("label") == "Order").select(
        F.col("node_id").alias("order_id"), "amount_cents", "status")
    placed = rels.where((F.col("type") == "PLACED_BY") & (F.col("src_label") == "Order")
                        & (F.col("dst_label") == "Customer")).select(
        F.col("src_id").alias("order_id"), F.col("dst_id").alias("customer_id"))
    return orders.join(placed, "order_id").select("order_id", "customer_id", "amount_cents", "status")


def high_volume_customers(rels: DataFrame, min_orders: int, rel_type: str = "PLACED_BY") -> DataFrame:
    """Customers with strictly more than ``min_orders`` relationships of the
    type, counted in either direction."""
    typed = rels.where(F.col("type") == rel_type)
    ends = (typed.where(F.col("dst_label") == "Customer").select(F.col("dst_id").alias("customer_id"))
            .unionByName(typed.where(F.col("src_label") == "Customer").select(
                F.col("src_id").alias("customer_id"))))
    return (ends.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
                .where(F.col("order_count") > F.lit(min_orders)))


def _adjacency(rels: DataFrame) -> DataFrame:
    fwd = rels.select(F.col("src_label").alias("t"), F.col("src_id").alias("id"), "rel_id",
                      F.col("dst_label").alias("ot"), F.col("dst_id").alias("oid"))
    back = rels.select(F.col("dst_label").alias("t"), F.col("dst_id").alias("id"), "rel_id",
                       F.col("src_label").alias("ot"), F.col("src_id").alias("oid"))
    return fwd.unionByName(back)


def reachable_within(rels: DataFrame, seed_label: str, seed_id: str, max_hops: int = 3) -> DataFrame:
    """Distinct ``node_type, node_id, hops`` over undirected paths of 1 to
    ``max_hops`` relationships from the seed that never reuse a relationship
    (nodes may repeat).

    Paths are enumerated up to ``max_hops - 1`` relationships with the list
    of relationships they used.  The last hop is taken once per distinct
    end node: a relationship of that node is blocked only when every path
    reaching the node used it, so the longest paths are never listed.
    """
    adj = _adjacency(rels)
    paths = (adj.where((F.col("t") == F.lit(seed_label)) & (F.col("id") == F.lit(seed_id)))
                .select(F.col("ot").alias("t"), F.col("oid").alias("id"),
                        F.array("rel_id").alias("used")))
    found = paths.select("t", "id", F.lit(1).alias("hops")).distinct()
    for hop in range(2, max_hops + 1):
        if hop < max_hops:
            paths = (paths.join(adj, ["t", "id"])
                          .where(~F.array_contains("used", F.col("rel_id")))
                          .select(F.col("ot").alias("t"), F.col("oid").alias("id"),
                                  F.concat("used", F.array("rel_id")).alias("used")))
            found = found.unionByName(paths.select("t", "id", F.lit(hop).alias("hops")).distinct())
            continue
        counts = paths.groupBy("t", "id").agg(F.count(F.lit(1)).alias("n"))
        per_rel = (paths.select("t", "id", F.explode(F.array_distinct("used")).alias("rel_id"))
                        .groupBy("t", "id", "rel_id").agg(F.count(F.lit(1)).alias("k")))
        blocked = per_rel.join(counts, ["t", "id"]).where(F.col("k") == F.col("n")).select(
            "t", "id", "rel_id")
        last = (counts.select("t", "id").join(adj, ["t", "id"])
                      .join(blocked, ["t", "id", "rel_id"], "left_anti")
                      .select(F.col("ot").alias("t"), F.col("oid").alias("id")).distinct())
        found = found.unionByName(last.select("t", "id", F.lit(hop).alias("hops")))
    return found.select(F.col("t").alias("node_type"), F.col("id").alias("node_id"),
                        F.col("hops").cast("int").alias("hops")).distinct()


def co_purchase_edges(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Edges in both directions between item codes bought together in at
    least ``min_orders`` distinct orders.

    A code found in fewer than ``min_orders`` orders cannot be linked, so
    such codes are dropped first (one partial aggregation and a semi join);
    pairs are then formed only within each order's remaining distinct codes
    and counted with a partial aggregation.
    """
    codes = orders.select("order_id", F.explode(F.array_distinct("items")).alias("code")).where(
        F.col("code").isNotNull())
    frequent = (codes.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= min_orders).select("code"))
    baskets = (codes.join(frequent, "code", "left_semi")
                    .groupBy("order_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
                    .where(F.size("codes") > 1))
    pairs = baskets.select("order_id", F.posexplode("codes").alias("i", "a"), "codes").select(
        "order_id", "a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("b"))
    linked = (pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= min_orders))
    return linked.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        linked.select(F.col("b").alias("src"), F.col("a").alias("dst")))
