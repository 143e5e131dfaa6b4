"""Graph jobs over the edge-list lines and the order property graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import graph
from lakeworks.plans.common import table
from lakeworks.session import job_folder
from lakeworks.sources import files

log = logging.getLogger(__name__)


def parsed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.parse_edge_lines(table(spark, tables_dir, "edge_lines"))


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_edges(spark, tables_dir).where("ok").drop("ok")


def graph_analytics_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                        tolerance: float = 0.001) -> DataFrame:
    """Parse edge lines, compute PageRank and connected components per
    vertex, write both datasets and report the counts."""
    work = target or job_folder(spark, "graph_analytics")
    parsed = parsed_edges(spark, tables_dir).persist()
    edges = parsed.where("ok").drop("ok")
    ranks = graph.pagerank(edges, tolerance)
    files.write_parquet(ranks, f"{work}/pagerank")
    comps = graph.connected_components(edges)
    files.write_parquet(comps, f"{work}/components")
    ranks = spark.read.parquet(f"{work}/pagerank")
    comps = spark.read.parquet(f"{work}/components")
    counts = parsed.agg(F.count_if("ok").alias("edges"), F.count_if(~F.col("ok")).alias("skipped")).first()
    summary = comps.agg(F.count(F.lit(1)).alias("v"), F.count_distinct("component_id").alias("c")).first()
    log.info("graph_analytics_job: %d vertices, %d edges, %d components, %d skipped lines",
             summary["v"], counts["edges"], summary["c"], counts["skipped"])
    parsed.unpersist()
    return ranks.join(comps, "vertex_id").select("vertex_id", "pagerank", "component_id")


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices, edges, weakly connected components and skipped lines."""
    return graph.graph_summary(parsed_edges(spark, tables_dir))


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices and edges of each weakly connected component."""
    edges = edges_of(spark, tables_dir)
    return graph.component_sizes(edges, graph.connected_components(edges))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles per vertex of the simple undirected graph."""
    return graph.triangle_count(edges_of(spark, tables_dir))


def shortest_paths(spark: SparkSession, tables_dir: str, sources: list[int] = (1,)) -> DataFrame:
    """Fewest directed hops from each source to every vertex it reaches."""
    return graph.shortest_paths(edges_of(spark, tables_dir), list(sources))
