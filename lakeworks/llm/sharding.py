"""Placing rows in shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.operators.sequence import number_within


@dataclass(frozen=True)
class Shard:
    """A shard and its place.  Its weight is its share of the rows, relative to the others'."""
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int = 24, racks: int = 6, regions: int = 3) -> list[Shard]:
    """``shards`` shards of equal weight, dealt evenly to racks and the racks to regions."""
    return [Shard(k, f"region{k * racks // shards * regions // racks}", f"rack{k * racks // shards}")
            for k in range(shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` and one more shard, in a region of its own.

    No weight inside the former regions changes, so rows move to the new
    shard only.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack0", weight)]


def _drawn(children: Column, parent: Column, key: Column) -> Column:
    """The child that wins the hash draw for ``key``.

    Every child draws an exponential time with its weight as rate, from a
    hash of the key and the child's name; the first one wins, with a chance
    in proportion to its weight.  A changed weight changes only that
    child's own time, so rows move only to or from that child.
    """
    def time(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("time"), child["at"].alias("at"))

    return F.array_min(F.transform(F.get(children, parent), time))["at"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that holds ``key``: drawn by region, then rack, then shard.

    A changed weight moves rows between the subtrees that hold it and their
    siblings, at each level; the rows of all other subtrees stay among them.
    Shards without weight hold nothing.
    """
    paths = {s.number: ((), (s.region,), (s.region, s.rack), (s.region, s.rack, s.number)) for s in tree}
    place = F.lit(0)
    parents = [()]
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = {}
        for s in tree:
            if s.weight > 0:
                weights[paths[s.number][depth]] = weights.get(paths[s.number][depth], 0.0) + s.weight
        nodes = list(weights)
        children = F.array(*(F.array(*(
            F.struct(F.lit("/".join(map(str, node))).alias("name"), F.lit(weights[node]).alias("weight"),
                     F.lit(at).alias("at"))
            for at, node in enumerate(nodes) if node[:-1] == parent)) for parent in parents))
        place, parents = _drawn(children, place, key), nodes
    return F.get(F.array(*(F.lit(node[-1]) for node in parents)), place)


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``<id>, size, text_crc32, law, shard, slot, grown_shard``: the place of every document.

    The id alone and the tree decide the shard (law ``key``), so rows with
    the same id, or without one, share a shard, whatever their texts.
    ``size`` is the text's UTF-8 bytes plus 8, a null text having none, and
    ``slot`` numbers a shard's rows from 0 in the order of their ids.
    ``grown_shard`` is the place in the tree ``grown``, null without one.
    An empty table gives an empty result; other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    placed = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    placed = stored(placed, "shards")  # numbering reads its rows twice, and texts are long
    numbered = number_within(placed, ["shard"], ["id", "size", "text_crc32"])
    return numbered.select(F.col("id").alias(id_column), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           (F.col("position") - 1).alias("slot"), "grown_shard")
