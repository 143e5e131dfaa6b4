"""Packing tokenised documents into sequences of fixed length.

A grouping genetic algorithm does the packing.  An individual assigns every
piece of text to a sequence ("bin"); crossover carries whole well-filled
bins of one parent into the other, dissolves the bins that would hold a
piece twice, and best-fits the displaced pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.grams import row_groups
from lakeworks.llm.tokens import text_tokenizer

# Bytes of text tokenised at once.
TEXT_STEP = 1 << 22
BUCKET_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 60
POPULATION = 8
# Share of a parent's better-filled bins that a child inherits.
INJECTED = 0.1
# Each bucket hands this many of its emptiest bins to the next level.
OPEN_BINS = 8


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, piece, start, length, ids_crc32``: documents as runs of token ids.

    A document is its text's ids (null counts as empty) and ``end_id``.  It
    is cut only if it is longer than ``capacity``: then every piece but the
    last has exactly that length.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(tokenizer_path)
        for batch in (part for whole in batches for part in row_groups(whole, 1, TEXT_STEP)):
            rows = []
            for doc, ids in zip(batch.column(0), tokenizer.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc.as_py(), piece, start, len(part), zlib.crc32(part)))
            if rows:
                doc_ids, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, batch.schema.field(0).type), pa.array(numbers[0], pa.int32()),
                     *(pa.array(n, pa.int64()) for n in numbers[1:])],
                    ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(id_column, text_column).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_column)


# ------------------------------------------------------- one packing problem


def best_fit(order, lengths, capacity: int, bins: np.ndarray, room: dict[int, list[int]],
             next_bin: int) -> int:
    """Put each piece of ``order`` into the fullest bin that has room for it.

    ``room`` lists open bins by free space, and a bit set over the free
    spaces finds the smallest one that is large enough.  Returns the number
    after the last bin opened.
    """
    spaces = sum(1 << r for r, held in room.items() if held)
    for piece in order:
        need = int(lengths[piece])
        fitting = spaces >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                spaces ^= 1 << left
        else:
            left, chosen = capacity, next_bin
            next_bin += 1
        bins[piece] = chosen
        left -= need
        if left:
            room.setdefault(left, []).append(chosen)
            spaces |= 1 << left
    return next_bin


def _renumbered(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1].astype(np.int32)


def _fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, fuller full bins and emptier rests."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill), float((fill ** 2).sum())


def _first(lengths: np.ndarray, capacity: int, rng: np.random.Generator, noise: float) -> np.ndarray:
    bins = np.full(len(lengths), -1, np.int64)
    key = lengths * (1 + noise * rng.random(len(lengths)))
    best_fit(np.argsort(-key, kind="stable"), lengths, capacity, bins, {}, 0)
    return _renumbered(bins)


def exchange(displaced: np.ndarray, lengths: np.ndarray, bins: np.ndarray, free: np.ndarray,
             fixed: np.ndarray) -> np.ndarray:
    """Let displaced pieces take the places of smaller ones that they still fit.

    Each piece of a bin with room, unless ``fixed``, gives way to the largest
    displaced piece that the bin can hold in its stead.  Bins get fuller and
    the pieces without one smaller, which fit elsewhere more easily.  Updates
    ``bins`` and ``free`` and returns the pieces displaced in the end.
    """
    waiting: dict[int, list[int]] = {}
    for piece in displaced:
        waiting.setdefault(int(lengths[piece]), []).append(int(piece))
    sizes = sum(1 << size for size in waiting)
    placed = np.flatnonzero((bins >= 0) & ~fixed)
    for piece in placed[free[bins[placed]] > 0]:
        held, own = bins[piece], int(lengths[piece])
        size = (sizes & ((1 << (own + int(free[held]) + 1)) - 1)).bit_length() - 1
        if size > own:
            bins[waiting[size].pop()], bins[piece] = held, -1
            if not waiting[size]:
                del waiting[size]
                sizes ^= 1 << size
            free[held] -= size - own
            waiting.setdefault(own, []).append(int(piece))
            sizes |= 1 << own
    return np.array([piece for pieces in waiting.values() for piece in pieces], np.int64)


def crossover(giver: np.ndarray, taker: np.ndarray, lengths: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """A child of ``taker`` that holds some of the best-filled bins of ``giver``.

    Bins of ``taker`` that would hold a piece twice are dissolved, and its
    emptiest ones too; their pieces are exchanged and then best-fitted.
    """
    fill = np.bincount(giver, lengths)
    good = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < INJECTED)
    injected = good[giver]
    child = taker.astype(np.int64)
    taken = np.bincount(taker, lengths).astype(np.int64)
    dissolved = np.zeros(len(taken), bool)
    dissolved[taker[injected]] = True
    dissolved[np.argsort(taken, kind="stable")[:max(2, len(taken) // 50)]] = True
    displaced = np.flatnonzero(dissolved[taker] & ~injected)
    start = len(dissolved)
    child[injected] = start + giver[injected]
    child[displaced] = -1
    free = np.r_[capacity - taken, np.zeros(len(fill), np.int64)]
    displaced = exchange(displaced, lengths, child, free, injected)
    room: dict[int, list[int]] = {}
    for b in np.flatnonzero(~dissolved & (free[:start] > 0)):
        room.setdefault(int(free[b]), []).append(int(b))
    order = displaced[np.argsort(-lengths[displaced], kind="stable")]
    best_fit(order, lengths, capacity, child, room, start + len(fill))
    return _renumbered(child)


def evolve(population: list[np.ndarray], lengths: np.ndarray, capacity: int, generations: int,
           rng: np.random.Generator) -> list[np.ndarray]:
    """Replace the worst individual by a child, best first at the end.

    Stops as soon as the number of bins equals the total length divided by
    the capacity, which no packing can beat.
    """
    rank = lambda bins: _fitness(bins, lengths, capacity)
    population = sorted(population, key=rank, reverse=True)
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(generations):
        if population[0].max() + 1 <= least or len(population) < 2:
            break
        giver, taker = rng.choice(len(population), 2, replace=False)
        child = crossover(population[giver], population[taker], lengths, capacity, rng)
        population = sorted([*population[:-1], child], key=rank, reverse=True)
    return population


# ------------------------------------------------------------ all the pieces

STATE = "bucket int, island int, rank int, bins array<int>"


def _sorted_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["_order", "piece"], kind="stable", ignore_index=True)


def _pack_level(pieces: DataFrame, buckets: int, capacity: int, population: int, islands: int,
                epochs: int, generations: int) -> DataFrame:
    """Pack every bucket of pieces on its own and number its bins from 0."""

    def settle(epoch: int, key: tuple, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        """One epoch of one island; its elite also goes to the next island."""
        bucket, island = map(int, key)
        lengths = _sorted_pieces(rows)["length"].to_numpy()
        rng = np.random.default_rng([bucket, island, epoch])
        held = [np.asarray(b) for b in state.sort_values("rank")["bins"]]
        while len(held) < population:
            made = _first(lengths, capacity, rng, 0.0 if not held and not island else 0.3)
            held.append(made)
            if made.max() + 1 <= -(-int(lengths.sum()) // capacity):
                break
        held = evolve(held, lengths, capacity, generations, rng)[:population]
        out = [(bucket, island, rank, bins) for rank, bins in enumerate(held)]
        if islands > 1:
            out.append((bucket, (island + 1) % islands, -1, held[0]))
        return pd.DataFrame(out, columns=["bucket", "island", "rank", "bins"])

    copies = pieces.select("bucket", "_order", "piece", "length",
                           F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    state = pieces.sparkSession.createDataFrame([], STATE)

    def step(epoch: int):
        return lambda key, rows, state: settle(epoch, key, rows, state)

    for epoch in range(epochs):
        state = (copies.groupBy("bucket", "island").cogroup(state.groupBy("bucket", "island"))
                       .applyInPandas(step(epoch), STATE))

    def place(key: tuple, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        rows = _sorted_pieces(rows)
        lengths = rows["length"].to_numpy()
        bins = max(map(np.asarray, state["bins"]), key=lambda b: _fitness(b, lengths, capacity))
        fill = np.bincount(bins, lengths)
        emptiest = np.zeros(len(fill), bool)
        if buckets > 1:
            emptiest[np.argsort(fill, kind="stable")[:OPEN_BINS]] = True
            emptiest &= fill < capacity
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        starts = np.r_[True, np.diff(bins[order]) > 0]
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(starts, before, 0))
        return rows.drop(columns="_order").assign(bin=bins, offset=offset, open=emptiest[bins])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_order")
    return (pieces.groupBy("bucket").cogroup(state.groupBy("bucket"))
                  .applyInPandas(place, f"{schema}, bin int, offset long, open boolean"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, id_column: str = "doc_id",
                bucket_pieces: int = BUCKET_PIECES, population: int = POPULATION,
                islands: int = ISLANDS, epochs: int = EPOCHS, generations: int = GENERATIONS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's place.

    ``pieces`` has the columns of ``token_pieces``.  They are dealt by hash
    into buckets of about ``bucket_pieces``.  Each bucket is packed by
    several islands with populations of their own, whose best individuals
    migrate after every epoch; the best packing of all islands counts.
    Every bucket then gives up its few emptiest bins, and their pieces are
    packed again over far fewer buckets until one bucket is left, so the
    loss at the buckets' borders does not grow with their number.
    """
    done = None
    level = 0
    left = pieces
    count = pieces.count()
    while True:
        buckets = max(1, -(-count // bucket_pieces))
        dealt = left.withColumns({
            "_order": F.xxhash64(id_column, "piece"),
            "bucket": F.pmod(F.xxhash64("piece", id_column, F.lit(level)), F.lit(buckets)).cast("int")})
        packed = stored(_pack_level(dealt, buckets, capacity, population, islands, epochs, generations),
                        f"packed-level-{level}")
        number = F.shiftleft(F.lit(level).cast("long"), 56) + F.shiftleft(F.col("bucket").cast("long"), 28) + F.col("bin")
        closed = packed.where(~F.col("open")).select(*pieces.columns, number.alias("sequence_id"), "offset")
        done = closed if done is None else done.unionByName(closed)
        if buckets == 1:
            return done
        left = packed.where("open").select(*pieces.columns)
        count = left.count()
        level += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """Tokenise all documents and pack them into few sequences of ``capacity`` ids.

    One row per piece: ``<id>, piece, start, length, ids_crc32, sequence_id,
    offset``.  Offsets in a sequence run from 0 without gaps.  A null or
    empty text is a piece of one id; an empty table gives no rows; rows
    that repeat an id are packed as pieces of their own.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column),
                    "token-pieces")
    return pack_pieces(pieces, capacity, id_column, **settings)
