"""Graph analytics on edge tables ``(src, dst)``.

Iterative algorithms run one Spark job per round and cut the plan's lineage
with reliable checkpoints (to ``spark.checkpoint.dir``), so a lost executor
recomputes at most the rounds since the last checkpoint.  The driver only
sees per-round counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeworks.session import work_root

CHECKPOINT_EVERY = 3


def _checkpoint(df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Persist a round's result; every few rounds, write it out and cut lineage."""
    if round_no % every == 0:
        work_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------- parsing


def parse_edge_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse ``src,dst[,weight]`` text lines.

    Empty lines and lines starting with ``#`` are ignored.  Other lines are
    split on commas and each part trimmed: ``src`` and ``dst`` must be 64-bit
    integers and the optional weight a number (default 1.0).  Output has
    ``src, dst, weight`` and ``ok``; rows with ``ok`` false are lines that
    failed to parse.
    """
    content = lines.where((F.col(column) != "") & ~F.col(column).startswith("#"))
    parts = F.transform(F.split(F.col(column), ","), lambda p: F.trim(p))
    n = F.size(parts)
    src = F.try_element_at(parts, F.lit(1)).try_cast("long")
    dst = F.try_element_at(parts, F.lit(2)).try_cast("long")
    weight_text = F.try_element_at(parts, F.lit(3))
    weight = F.when(n == 3, weight_text.try_cast("double")).otherwise(F.lit(1.0))
    ok = ((n == 2) | (n == 3)) & src.isNotNull() & dst.isNotNull() & weight.isNotNull()
    return content.select(src.alias("src"), dst.alias("dst"), weight.alias("weight"), ok.alias("ok"))


def read_edge_list(spark, path: str) -> DataFrame:
    """Edges from a text file or folder of ``src,dst[,weight]`` lines."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_edge_lines(lines).where("ok").drop("ok")


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct endpoint ids as ``vertex_id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()


# ---------------------------------------------------- connected components


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``vertex_id, component_id``: the smallest vertex id of each weakly
    connected component (direction ignored).

    Alternates the large-star and small-star steps of Kiveris et al.
    (SoCC 2014) on the edge set until a round changes nothing; each step is
    one aggregation and one join, and rounds grow with the logarithm of the
    component diameter rather than with the diameter.  Works for any
    ordered id type (numbers or IRIs).
    """
    verts = vertices if vertices is not None else vertices_of(edges)
    pairs = (edges.where(F.col("src") != F.col("dst"))
                  .select(F.greatest("src", "dst").alias("x"), F.least("src", "dst").alias("y"))
                  .distinct())
    current = _checkpoint(pairs, 0)
    last = None
    for round_no in count(1):
        sym = current.unionByName(current.select(F.col("y").alias("x"), F.col("x").alias("y")))
        low = sym.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
        large = (sym.join(low, "x").where(F.col("y") > F.col("x"))
                    .select(F.col("y").alias("x"), F.col("m").alias("y")).distinct())
        low2 = large.groupBy("x").agg(F.min("y").alias("m"))
        small = (large.join(low2, "x")
                      .select(F.explode(F.array(
                          F.struct(F.col("y").alias("c"), F.col("m").alias("p")),
                          F.struct(F.col("x").alias("c"), F.col("m").alias("p")))).alias("e"))
                      .where(F.col("e.c") != F.col("e.p"))
                      .select(F.col("e.c").alias("x"), F.col("e.p").alias("y")).distinct())
        nxt = _checkpoint(small, round_no, 1)
        stamp = nxt.agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.bit_xor(F.xxhash64("x", "y")), F.lit(0)).alias("h")).first()
        signature = (stamp["n"], stamp["h"])
        current.unpersist()
        current = nxt
        if signature == last:
            break
        last = signature
    parent = current.groupBy("x").agg(F.min("y").alias("root"))
    return (verts.join(parent.withColumnRenamed("x", "vertex_id"), "vertex_id", "left")
                 .select("vertex_id", F.coalesce("root", "vertex_id").alias("component_id")))


# ------------------------------------------------------------- pagerank


def cut_links(pairs: DataFrame, partitions: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``src, dst, w`` partitioned by source, and the sources cut over several partitions.

    ``pairs`` has every linked pair once, with ``k``, its number of edges.  ``w`` is a link's share of its source's edges.  A source with more edges
    than the mean partition is cut, so there are fewer cut sources than
    partitions.  Their links carry the number of their part as ``cut``, and
    the second table has the number of parts, ``src, cuts``; it is missing
    if no source is cut.
    """
    spark = pairs.sparkSession
    places = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_deg = pairs.groupBy("src").agg(F.sum("k").alias("deg"))
    links = pairs.join(out_deg, "src").select("src", "dst", (F.col("k") / F.col("deg")).alias("w"))
    mean = (pairs.agg(F.sum("k")).first()[0] or 0) / places
    hubs = out_deg.where(F.col("deg") > mean).select("src", F.ceil(F.col("deg") / F.lit(mean or 1.0)).cast("int").alias("cuts"))
    rows = hubs.collect()
    keys, cuts = ["src"], None
    if rows:
        keys, cuts = ["src", "cut"], spark.createDataFrame(rows, hubs.schema)
        part = F.pmod(F.xxhash64("dst"), F.coalesce("cuts", F.lit(1))).cast("int")
        links = links.join(F.broadcast(cuts), "src", "left").select("src", "dst", "w", part.alias("cut"))
    return (links.repartition(partitions, *keys) if partitions else links.repartition(*keys)), cuts


def pagerank(edges: DataFrame, tolerance: float = 0.001, reset: float = 0.15,
             max_iter: int | None = None, partitions: int | None = None) -> DataFrame:
    """``vertex_id, pagerank`` by the run-to-tolerance delta recurrence.

    Rank and delta start at ``reset``.  Each round, every vertex whose delta
    exceeds ``tolerance`` sends ``delta / out_degree`` along each out-edge
    (parallel edges and self-loops count; weights are ignored); a vertex's
    new delta is ``(1 - reset)`` times what it received and is added to its
    rank.  When nothing is sent, ranks are scaled to sum to the vertex count.

    A round moves only the vertices still sending: the links (parallel edges
    folded into one weighted link) are hash-partitioned by source once and cached; a round joins the senders to
    them and aggregates the messages per receiver.  A vertex with more links
    than a partition should hold is cut: its links are spread over several
    partitions, and its delta is sent to each of them.  Each round's received
    deltas are checkpointed, which cuts the plan's lineage (a round's plan
    stays one join and one aggregation deep) and keeps the round if an
    executor is lost; the number of vertices left sending is observed on
    the same job.  A vertex's rank is ``reset`` plus the sum of its deltas
    over all rounds, added up once at the end.
    """
    damping = 1.0 - reset
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k")).persist(StorageLevel.MEMORY_AND_DISK)
    links, cuts = cut_links(pairs, partitions)
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    work_root(edges.sparkSession)
    initial = vertices_of(pairs).select(F.col("vertex_id").alias("src"),
                                        F.lit(reset).alias("delta"))
    rounds = [initial]
    deltas = initial
    round_no = 0
    while max_iter is None or round_no < max_iter:
        senders = deltas.where(F.col("delta") > tolerance)
        if cuts is not None:
            senders = senders.join(F.broadcast(cuts), "src", "left").select(
                "src", "delta", F.explode(F.sequence(F.lit(0), F.coalesce("cuts", F.lit(1)) - 1)).alias("cut"))
        received = (senders.join(links, ["src", "cut"] if cuts is not None else ["src"])
                           .groupBy(F.col("dst").alias("src"))
                           .agg((F.sum(F.col("delta") * F.col("w")) * damping).alias("delta")))
        watch = Observation(f"pagerank-round-{round_no}")
        received = received.observe(watch, F.count_if(F.col("delta") > tolerance).alias("senders"))
        received = received.checkpoint(eager=True)
        round_no += 1
        rounds.append(received)
        deltas = received
        if not watch.get["senders"]:
            break
    total = rounds[0]
    for part in rounds[1:]:
        total = total.unionByName(part)
    ranks = total.groupBy("src").agg(F.sum("delta").alias("rank"))
    ranks = ranks.checkpoint(eager=True)
    links.unpersist()
    pairs.unpersist()
    stats = ranks.agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n")).first()
    scale = float(stats["n"]) / float(stats["s"]) if stats["n"] else 1.0
    return ranks.select(F.col("src").alias("vertex_id"),
                        (F.col("rank") * F.lit(scale)).alias("pagerank"))


# ------------------------------------------------------------ triangles


def triangle_count(edges: DataFrame) -> DataFrame:
    """``vertex_id, triangle_count`` on the simple undirected graph.

    Edges are oriented from the lower to the higher (degree, id) end, which
    bounds every vertex's out-list by the square root of the edge count and
    points all edges of a hub towards it (Suri and Vassilvitskii, WWW 2011).
    Each triangle is found once, at its lowest vertex, from a pair of its
    out-edges closed by the third edge.  Every endpoint id appears, with 0
    when it is in no triangle.
    """
    simple = (edges.where(F.col("src") != F.col("dst"))
                   .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                   .distinct())
    simple = simple.persist(StorageLevel.MEMORY_AND_DISK)
    deg = (simple.select(F.explode(F.array("a", "b")).alias("v"))
                 .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    ranked = (simple.join(deg.select(F.col("v").alias("a"), F.col("d").alias("da")), "a")
                    .join(deg.select(F.col("v").alias("b"), F.col("d").alias("db")), "b"))
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    oriented = oriented.persist(StorageLevel.MEMORY_AND_DISK)
    wedges = (oriented.alias("p").join(oriented.alias("q"), "u")
                      .where(F.col("p.v") < F.col("q.v"))
                      .select("u", F.col("p.v").alias("v"), F.col("q.v").alias("w")))
    tris = wedges.join(simple.select(F.col("a").alias("v"), F.col("b").alias("w")), ["v", "w"],
                       "left_semi")
    per_vertex = (tris.select(F.explode(F.array("u", "v", "w")).alias("vertex_id"))
                      .groupBy("vertex_id").agg(F.count(F.lit(1)).alias("triangle_count")))
    return (vertices_of(edges).join(per_vertex, "vertex_id", "left")
                              .select("vertex_id",
                                      F.coalesce("triangle_count", F.lit(0)).cast("long").alias(
                                          "triangle_count")))


# --------------------------------------------------------- shortest paths


WORD = 63  # sources in one long, as a bit each
ROUNDS_APART = 10


def shortest_paths(edges: DataFrame, sources: list, max_rounds: int | None = None) -> DataFrame:
    """``source, vertex_id, distance``: fewest directed hops from each source
    to every vertex it reaches.

    All sources are followed in one breadth-first traversal: a vertex holds
    a bit for each source that has reached it, so a round reads the links
    once however many sources there are.  Each round writes only the bits
    that are new; the rounds' rows are put together every few rounds.
    """
    spark = edges.sparkSession
    sources = list(dict.fromkeys(sources))
    links = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    kind = edges.schema["src"].dataType.simpleString()
    seeds = (spark.createDataFrame([(s, at // WORD, 1 << at % WORD) for at, s in enumerate(sources)],
                                   f"vertex_id {kind}, word int, bits long")
                  .join(vertices_of(edges), "vertex_id", "left_semi").withColumn("distance", F.lit(0)))
    work_root(spark)
    rounds = [seeds.checkpoint(eager=True)]

    def reached() -> DataFrame:
        return reduce(DataFrame.unionByName, rounds)

    for depth in count(1):
        if max_rounds is not None and depth > max_rounds:
            break
        arriving = (rounds[-1].where(F.col("distance") == depth - 1)
                              .join(links, F.col("vertex_id") == F.col("src"))
                              .groupBy(F.col("dst").alias("vertex_id"), "word").agg(F.bit_or("bits").alias("bits")))
        known = reached().groupBy("vertex_id", "word").agg(F.bit_or("bits").alias("known"))
        fresh = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
        step = (arriving.join(known, ["vertex_id", "word"], "left")
                        .select("vertex_id", "word", fresh.alias("bits"), F.lit(depth).alias("distance"))
                        .where("bits != 0").checkpoint(eager=True))
        if step.isEmpty():
            break
        rounds.append(step)
        if len(rounds) > ROUNDS_APART:
            rounds = [reached().checkpoint(eager=True)]
    links.unpersist()
    names = F.array(*(F.lit(s).cast(kind) for s in sources)) if sources else F.array().cast(f"array<{kind}>")
    return (reached().select("vertex_id", "distance", "word", "bits", F.explode(F.sequence(F.lit(0), F.lit(WORD - 1))).alias("at"))
                     .where(F.getbit("bits", F.col("at")) == 1)
                     .select(F.get(names, F.col("word") * WORD + F.col("at")).alias("source"), "vertex_id", "distance"))


# --------------------------------------------------------------- summary


def component_sizes(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Per component: its vertices and the edges (lines) whose endpoints lie in it."""
    verts = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("vertices"))
    per_src = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    edge_counts = (per_src.join(components.withColumnRenamed("vertex_id", "src"), "src")
                          .groupBy("component_id").agg(F.sum("n").alias("edges")))
    return (verts.join(edge_counts, "component_id", "left")
                 .select("component_id", "vertices", F.coalesce("edges", F.lit(0)).alias("edges")))


def graph_summary(parsed: DataFrame) -> DataFrame:
    """One row: distinct endpoint ids, parsed edges, weakly connected
    components and lines that failed to parse, from ``parse_edge_lines`` output."""
    edges = parsed.where("ok").drop("ok")
    comps = connected_components(edges)
    lines = parsed.agg(F.count_if("ok").alias("edges"), F.count_if(~F.col("ok")).alias("skipped_lines"))
    verts = comps.agg(F.count(F.lit(1)).alias("vertices"),
                      F.count_distinct("component_id").alias("components"))
    return (verts.unionByName(lines, allowMissingColumns=True)
                 .agg(F.max("vertices").alias("vertices"), F.max("edges").alias("edges"),
                      F.max("components").alias("components"),
                      F.max("skipped_lines").alias("skipped_lines")))
