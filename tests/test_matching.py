"""Learned sameAs candidates: blocking against a brute-force grouping, the
matcher on hand-built records, and its held-out quality on the shop tables."""

from pyspark.sql import functions as F

from lakeworks.operators import matching
from lakeworks.plans import semantic

OBS_SCHEMA = "rid string, iri string, system string, email string, domain string, name string, status string"

# Made-up customers for the test.  c1/c2 are one person whose second system
# has no domain (so hashing gives two IRIs); c3 shares c1's e-mail but is
# another person; c4 is a legacy IRI known by name only; c5 and c6 have no
# e-mail or name at all; c7..c9 share one name to form a block of three.
OBS = [
    ("pg:1", "c1", "postgres", " Ann.Lee@Shop.Example ", "shop.example", "Ann  Lee", "active"),
    ("st:1", "c2", "stripe", "ann.lee@shop.example", None, "ANN LEE", None),
    ("sf:1", "c3", "salesforce", "ANN.LEE@shop.example", "other.example", "Bruno Tavares", "Inactive"),
    ("kg:c4", "c4", "kg", None, None, "ann lee\n", "https://company.example/ontology#Active"),
    ("pg:2", "c5", "postgres", None, None, None, None),
    ("pg:3", "c6", "postgres", "", "", "", ""),
    ("pg:4", "c7", "postgres", "x7@a.example", None, "Kim Park", "active"),
    ("pg:5", "c8", "postgres", "x8@a.example", None, "kim park", "active"),
    ("pg:6", "c9", "postgres", "x9@a.example", None, "Kim Park ", "active"),
    ("crm:1", "c1", "crm", "ann.lee@shop.example", "shop.example", "Ann Lee", "active"),
]


def brute_force_blocks(rows):
    """Groups of IRIs sharing a normalized e-mail or name, by union-find."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    keys = {}
    for _, iri, _, email, _, name, _ in rows:
        find(iri)
        for key in (("e", (email or "").strip().lower()), ("n", " ".join((name or "").lower().split()))):
            if key[1]:
                if key in keys:
                    parent[find(iri)] = find(keys[key])
                else:
                    keys[key] = iri
    groups = {}
    for iri in parent:
        groups.setdefault(find(iri), set()).add(iri)
    return {frozenset(g) for g in groups.values()}


def star_components(pairs, iris):
    parent = {i: i for i in iris}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for i in iris:
        groups.setdefault(find(i), set()).add(i)
    return {frozenset(g) for g in groups.values()}


def test_blocks_are_stars_that_keep_every_group(spark):
    obs = spark.createDataFrame(OBS, OBS_SCHEMA)
    profiles = matching.customer_profiles(obs)
    pairs = [(r["iri_a"], r["iri_b"]) for r in matching.blocked_pairs(profiles).collect()]
    assert all(a < b for a, b in pairs)
    assert len(pairs) == len(set(pairs))
    iris = {r[1] for r in OBS}
    assert star_components(pairs, iris) == brute_force_blocks(OBS)
    # a block of k IRIs gives k - 1 pairs: c7, c8, c9 share only their name
    assert sorted(p for p in pairs if p[0] in {"c7", "c8", "c9"}) == [("c7", "c8"), ("c7", "c9")]
    assert not any("c5" in p or "c6" in p for p in pairs)


def test_matcher_separates_people_on_hand_built_rows(spark, data_root):
    # Only the larger tables have reviews of two people who share an e-mail.
    matcher, _ = matching.train_matcher(semantic.reviewed_customer_pairs(spark, f"{data_root}/sf0.1"))
    made_up = spark.createDataFrame(OBS, OBS_SCHEMA)
    known = spark.createDataFrame([("c7", "c9")], "subject string, object string")
    got = {(r["subject"], r["object"]): r for r in
           matching.propose_same_as(matching.customer_profiles(made_up), matcher, known).collect()}
    assert got[("c1", "c2")]["proposed"]
    assert got[("c1", "c4")]["proposed"]
    assert not got[("c1", "c3")]["proposed"]
    # equal names with different e-mails
    assert not got[("c7", "c8")]["proposed"]
    assert ("c7", "c9") not in got
    for row in got.values():
        assert 0.0 <= row["score"] <= 1.0


def test_held_out_quality_on_shop_tables(spark, small_dir):
    labelled = semantic.reviewed_customer_pairs(spark, small_dir)
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    assert counts[1.0] > 100 and counts[0.0] > 100
    _, report = matching.train_matcher(labelled)
    assert report.test_pairs > 0.1 * (report.train_pairs + report.test_pairs)
    assert report.precision >= 0.95
    assert report.recall >= 0.9


def test_candidates_skip_known_links_and_shared_iris(spark, small_dir):
    out = semantic.learned_same_as_candidates(spark, small_dir)
    rows = out.collect()
    assert rows, "the shop tables hold people split across IRIs"
    known = {tuple(sorted((r["subject"], r["object"]))) for r in
             semantic.kg_facts(spark, small_dir).where(F.col("predicate").endswith("#sameAs")).collect()}
    pairs = [(r["subject"], r["object"]) for r in rows]
    assert len(pairs) == len(set(pairs))
    assert all(a < b for a, b in pairs)
    assert not known & set(pairs)
    for r in rows:
        assert r["proposed"] == (r["score"] >= 0.5)
        assert r["a_email"] == r["b_email"] or r["a_name"] == r["b_name"] or "name" in r["blocks"]


def test_matcher_score_is_the_logistic_of_the_margin(spark):
    import math
    m = matching.Matcher(weights=(1.0, -2.0, 0.5, -0.5, 2.0, 1.5, -3.0, 0.5, -1.0), intercept=-1.25)
    rows = [(1.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0), (0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
            (0.0, 0.0, 0.0, 0.0, 0.5, 0.25, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in matching.FEATURES))
    got = [r[0] for r in df.select(m.score()).collect()]
    for row, score in zip(rows, got):
        margin = m.intercept + sum(w * x for w, x in zip(m.weights, row))
        assert abs(score - 1.0 / (1.0 + math.exp(-margin))) < 1e-12


def test_matcher_quality_row(spark, small_dir):
    row = semantic.same_as_matcher_quality(spark, small_dir).collect()
    assert len(row) == 1
    r = row[0]
    assert r["test_pairs"] > 0 and r["train_pairs"] > r["test_pairs"]
    assert r["precision"] >= 0.95 and r["recall"] >= 0.9
    assert set(r["weights"]) == set(matching.FEATURES)
    # matching names carry evidence for one entity
    assert r["weights"]["name_jaccard"] > 0 and r["weights"]["name_edit"] > 0
    assert r["weights"]["email_conflict"] < 0 < r["weights"]["email_agree"]
