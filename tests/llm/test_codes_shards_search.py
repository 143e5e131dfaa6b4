"""Vector codes, shards and ranked search against plain Python versions, on small rows made here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lakeworks.llm.search import rank_documents
from lakeworks.llm.sharding import Shard, assign_shards, even_tree, shard_of, with_new_shard
from lakeworks.llm.vector_codes import compress_vectors

# ------------------------------------------------------------------ vector codes


def plain_codes(rows, parts, entries, rounds, scale=4096):
    kept = sorted([r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])],
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    ints = [[math.floor(scale * x) for x in v] for _, v, _ in kept]
    size = len(ints[0]) // parts
    cut = [[tuple(v[p * size:(p + 1) * size]) for v in ints] for p in range(parts)]
    books = [column[:entries] for column in cut]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min(range(len(books[p])), key=lambda e: (gap(part, books[p][e]), e)) for part in cut[p]]
                      for p in range(parts)]
    for _ in range(rounds):
        places = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                held = [part for part, place in zip(cut[p], places[p]) if place == e]
                if held:
                    books[p][e] = tuple(sum(xs) // len(held) for xs in zip(*held))
    places = assign()
    errors = [sum(gap(cut[p][i], books[p][places[p][i]]) for p in range(parts)) for i in range(len(kept))]
    of_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        of_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(r[0], "".join(f"{places[p][i]:02x}" for p in range(parts)), errors[i], of_label[r[2]], digest)
            for i, r in enumerate(kept)]


@pytest.mark.parametrize("rounds, owned", [(3, 1000), (9, 7)])
def test_codes_match_plain_version(spark, rounds, owned):
    rng = random.Random(rounds)
    rows = [(i, [float(f"{rng.gauss(0, 1):.4f}") for _ in range(8)], rng.choice([1, 2, None])) for i in range(90)]
    same = [0.25] * 8
    rows += [(100 + i, same, 3) for i in range(60)] + [(100, same, 3), (None, same, 1)]
    rows += [(200, None, 1), (201, [None] + same[1:], 1), (202, [float("nan")] + same[1:], 1),
             (203, [float("inf")] + same[1:], 2), (204, [], 2)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    got = compress_vectors(df.repartition(3), parts=4, entries=5, rounds=rounds, owned=owned).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_codes([r for r in rows if r[1] != []], 4, 5, rounds)))


def test_no_vectors_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([(1, None, 1)], schema)).collect() == []
    with pytest.raises(Exception, match="components"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 8, 1)], schema), entries=1)


# ------------------------------------------------------------------------ shards


def test_every_document_has_a_place(spark):
    rows = [(i, "é" * (i % 7) if i % 5 else None, i) for i in range(2000)] + [(3, "twice", 1), (3, "twice", 1), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(4)
    tree = even_tree(24)
    got = assign_shards(docs, tree, with_new_shard(tree)).collect()
    expected = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    assert sorted(map(str, ((r["doc_id"], r["size"], r["text_crc32"]) for r in got))) == sorted(map(str, expected))
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24) and r["law"] == "key"
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), tree).collect() == []


def test_weights_set_shares_and_confine_movement(spark):
    keys = spark.range(60_000)
    before = even_tree(8, racks=4, regions=2)
    after = [Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else s.weight) for s in before]
    drained = [Shard(s.number, s.region, s.rack, 0.0 if s.number == 5 else s.weight) for s in before]
    rows = keys.select(shard_of(keys.id, before).alias("a"), shard_of(keys.id, after).alias("b"),
                       shard_of(keys.id, drained).alias("c")).collect()
    share = Counter(r["b"] for r in rows)
    assert abs(share[0] / len(rows) - 0.3) < 0.01 and all(abs(share[k] / len(rows) - 0.1) < 0.01 for k in range(1, 8))
    place = {s.number: (s.region, s.rack) for s in before}
    for r in rows:
        if place[r["b"]][0] != place[0][0]:  # outside the region that grew, nothing moves
            assert r["a"] == r["b"]
        assert r["c"] != 5
        if place[r["a"]][0] != place[5][0]:  # nor does it in the region that lost no shard
            assert r["a"] == r["c"]


# ------------------------------------------------------------------------ search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    count = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items.items():
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * count // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out


WORDS = "River stone x1 GARDEN window letter-box été ÉTÉ 漢字 summer market don't a b the the the of".split()


def test_ranks_match_plain_version(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 3, 9, 9, 40])))) for i in range(700)]
    docs += [(900, None), (901, ""), (902, "-- !"), (None, "river river"), (5, "river"), (903, "stone " * 30_000)]
    items = {1: "The river, the STONE", 2: "été of the market", 3: None, 4: "", 5: "unknown words", 6: " ".join(WORDS)}
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long").repartition(5)
    queries = spark.createDataFrame(list(items.items()) + [(1, "the river")], "item_id long, text string")
    expected = sorted(map(str, plain_ranks(docs, items, 20)))
    for per_pass, block in ((1000, 50_000), (2, 60)):
        got = rank_documents(documents, queries, 20, per_pass=per_pass, block=block).collect()
        assert sorted(map(str, map(tuple, got))) == expected
    assert rank_documents(documents.limit(0), queries).collect() == rank_documents(documents, queries.limit(0)).collect() == []
