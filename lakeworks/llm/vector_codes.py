"""Compressing vectors to one codebook entry for each of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.session import work_root

# Members of one codebook entry that one owner holds, about, and the largest integer component.
OWNED, LARGEST = 100_000, 1 << 28
# Rounds after which the members are checkpointed, so that a lost executor costs no more rounds than that.
ROUNDS_KEPT = 8

# An owner is one (position, entry, salt); its members are row numbers and vector parts of equal length.
Members = tuple[np.ndarray, np.ndarray]


def _integers(batches: Iterator[pa.RecordBatch], scale: int, parts: int, size: int) -> Iterator[pa.RecordBatch]:
    """Rows and their vectors as scaled integers, in one binary value for each batch."""
    for batch in batches:
        if not len(batch):
            continue
        lists = batch.column(1)
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        if len(values) != len(batch) * size or size % parts:
            raise ValueError(f"all vectors need {size} components, a multiple of {parts}")
        values = np.floor(scale * values)
        if len(values) and np.abs(values).max() >= LARGEST:
            raise ValueError(f"a scaled component reaches {LARGEST}, too large to square exactly")
        yield pa.RecordBatch.from_pydict({"rows": [batch.column(0).to_numpy().tobytes()],
                                          "values": [values.astype(np.int32).tobytes()]})


def _nearest(part: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and its squared distance."""
    best, least = np.zeros(len(part), np.int64), None
    for entry, center in enumerate(codebook):
        distance = ((part - center) ** 2).sum(1)
        least = distance if least is None else least
        closer = distance < least
        best[closer], least = entry, np.minimum(distance, least)
    return best, least


def _grouped(keys: np.ndarray, rows: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, Members]]:
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    for first, last in zip(cuts, [*cuts[1:], len(keys)]):
        chosen = order[first:last]
        yield int(keys[chosen[0]]), (rows[chosen], part[chosen])


def _together(held) -> Iterator[tuple[int, Members]]:
    """Each owner's members as one block instead of one from every place they came from."""
    blocks: dict[int, list[Members]] = {}
    for owner, members in held:
        blocks.setdefault(owner, []).append(members)
    for owner in list(blocks):
        yield owner, tuple(map(np.concatenate, zip(*blocks.pop(owner))))


class _Owners:
    """Numbers of the owners, and the rounds' work on the members they hold."""

    def __init__(self, entries: int, salts: int):
        self.entries, self.salts = entries, salts

    def of(self, position, entry, rows: np.ndarray) -> np.ndarray:
        return (position * self.entries + entry) * self.salts + rows % self.salts

    def home(self, owner: int) -> tuple[int, int]:
        """Position and entry of an owner."""
        return divmod(owner // self.salts, self.entries)

    def first(self, blocks, codebooks: np.ndarray) -> Iterator[tuple[int, Members]]:
        """Send every part of new vectors to the owner of its nearest entry."""
        parts, _, size = codebooks.shape
        for block in blocks:
            rows = np.frombuffer(block["rows"], np.int64)
            values = np.frombuffer(block["values"], np.int32).reshape(len(rows), parts, size)
            for position in range(parts):
                part = values[:, position].astype(np.int64)
                entry, _ = _nearest(part, codebooks[position])
                yield from _grouped(self.of(position, entry, rows), rows, values[:, position])

    def reassign(self, held, codebooks: np.ndarray) -> Iterator[tuple[bool, tuple[int, Members]]]:
        """Split each owner's members into those that stay and those that another entry takes."""
        for owner, (rows, part) in _together(held):
            position, home = self.home(owner)
            entry, _ = _nearest(part.astype(np.int64), codebooks[position])
            for target, members in _grouped(self.of(position, entry, rows), rows, part):
                yield target == owner, (target, members)

    def sums(self, held) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """Count and component sums of the members, by position and entry."""
        totals: dict[tuple[int, int], np.ndarray] = {}
        for owner, (rows, part) in held:
            total = np.append(len(rows), part.sum(0, dtype=np.int64))
            totals[self.home(owner)] = totals.get(self.home(owner), 0) + total
        yield from totals.items()

    def results(self, held, codebooks: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
        for owner, (rows, part) in _together(held):
            position, entry = self.home(owner)
            error = ((part.astype(np.int64) - codebooks[position][entry]) ** 2).sum(1)
            yield position, entry, rows.tobytes(), error.tobytes()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for position, entry, rows, errors in zip(*(c.to_pylist() for c in batch.columns)):
            rows = np.frombuffer(rows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.full(len(rows), position, np.int32)),
                 pa.array(np.full(len(rows), entry, np.int32)), pa.array(np.frombuffer(errors, np.int64))],
                ["row", "position", "entry", "error"])


def _moved(held: RDD, owners: _Owners, codebooks: np.ndarray) -> tuple[RDD, RDD]:
    """Members by their owner under new codebooks, and the split they come from.

    Those that stay keep their partition; only the others are shuffled.
    """
    split = held.mapPartitions(lambda part: owners.reassign(part, codebooks), preservesPartitioning=True)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    stay = split.mapPartitions(lambda part: (m for stays, m in part if stays), preservesPartitioning=True)
    move = split.mapPartitions(lambda part: (m for stays, m in part if not stays))
    return stay.union(move.partitionBy(held.getNumPartitions(), int)), split


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     owned: int = OWNED) -> DataFrame:
    """``<id>, code, error, label_error, codebooks_sha256``: each vector as one entry number for each part.

    Components become integers, ``floor(scale * x)``.  Every part position
    has a codebook of at most ``entries`` entries, which starts as the parts
    of the vectors with the smallest ids and is improved in ``rounds`` of
    Lloyd's algorithm; ties go to the lower entry, and an entry without
    members stays.  ``code`` has two hex digits a part, ``error`` the squared
    distances to the entries, ``label_error`` their sum over all vectors with
    the same label (missing labels count as one).

    Vectors that are null or hold a null, infinite or NaN are left out.  Rows
    with the same id are coded on their own.  Vectors of different lengths,
    or with a component that is too large to square exactly, are an error.
    An empty table gives an empty result.

    Parts are held by the owner of their entry, split by a salt so that an
    entry with most of the parts has many owners.  An owner sums its members
    for the next codebook, and only members that change their entry are
    shuffled.  The driver sees the codebooks and their sums.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    usable = (f"`{vector_column}` is not null and size(`{vector_column}`) > 0 and forall(`{vector_column}`, "
              "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    kept = stored(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.col(vector_column).alias("vector")), "vectors")
    start = kept.orderBy(F.asc_nulls_last("id"), "vector", "row").limit(entries).select("vector").collect()
    id_type = kept.schema["id"].dataType.simpleString()
    if not start:
        return spark.createDataFrame([], f"`{id_column}` {id_type}, code string, error long, label_error long, "
                                         "codebooks_sha256 string")
    size = len(start[0]["vector"])
    if size % parts or any(len(r["vector"]) != size for r in start):
        raise ValueError(f"all vectors need the same number of components, a multiple of {parts}")
    codebooks = np.floor(scale * np.array([r["vector"] for r in start], np.float64)).astype(np.int64)
    codebooks = codebooks.reshape(len(start), parts, size // parts).transpose(1, 0, 2).copy()

    owners = _Owners(len(start), -(-kept.count() // owned))
    blocks = kept.select("row", "vector").mapInArrow(
        lambda batches: _integers(batches, scale, parts, size), "rows binary, values binary").rdd
    places = max(blocks.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    held = blocks.mapPartitions(lambda part, books=codebooks: owners.first(part, books)).partitionBy(places, int)
    splits: list[RDD] = []
    work_root(spark)  # where checkpoints go
    for number in range(1, rounds + 1):
        sums = held.mapPartitions(owners.sums).reduceByKey(np.add).collect()
        for split in splits[:-1]:
            split.unpersist()
        splits = splits[-1:]
        codebooks = codebooks.copy()
        for (position, entry), total in sums:
            codebooks[position, entry] = total[1:] // total[0]
        held, split = _moved(held, owners, codebooks)
        splits.append(split)
        if number % ROUNDS_KEPT == 0:
            held.checkpoint()
    coded = spark.createDataFrame(
        held.mapPartitions(lambda part, books=codebooks: owners.results(part, books)),
        "position int, entry int, rows binary, errors binary").mapInArrow(
        _unpacked, "row long, position int, entry int, error long")
    digits = [F.max(F.when(F.col("position") == at, F.lpad(F.lower(F.hex("entry")), 2, "0"))) for at in range(parts)]
    coded = stored(coded.groupBy("row").agg(F.concat(*digits).alias("code"), F.sum("error").alias("error"))
                        .join(kept.select("row", "id", "label"), "row").drop("row"), "vector-codes")
    for split in splits:
        split.unpersist()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
