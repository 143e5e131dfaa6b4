"""Numbering rows within groups, also where a group spans many partitions."""

import random

from lakeworks.operators.sequence import number_within


def test_places_and_previous_values_in_a_large_group(spark):
    rng = random.Random(5)
    rows = [("big" if rng.random() < 0.7 else f"k{rng.randrange(40)}", rng.randrange(500), None if i % 9 == 0 else i)
            for i in range(4000)]
    df = spark.createDataFrame(rows, "key string, at long, value long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = number_within(df, ["key"], ["at", "value"], previous={"before": "at"})
        assert placed.where("position = 1").count() == len({r[0] for r in rows})
        got = placed.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))
    expected, last = [], None
    for key, at, value in order:
        place = last[1] + 1 if last and last[0] == key else 1
        expected.append((key, at, value, place, last[2] if place > 1 else None))
        last = (key, place, at)
    text = lambda r: tuple(map(str, r))
    assert sorted(map(text, got)) == sorted(map(text, expected))


def test_empty_table(spark):
    assert number_within(spark.createDataFrame([], "key string, at long"), ["key"], ["at"]).collect() == []
