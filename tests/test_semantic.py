"""Semantic jobs against reference SQL and record-by-record Python versions."""

import hashlib
import json
from collections import defaultdict

import pytest

from lakeworks.operators.reconciliation import reconcile_invoices
from lakeworks.plans import semantic
from lakeworks.plans.reference_sql import reference_sql
from tests.compare import duck, norm

SQL_JOBS = ["active_customers", "customer_invoices", "unpaid_invoices", "match_triples",
            "at_risk_customers", "entity_profile", "triple_catalog", "check_ontology",
            "triple_table_compaction", "export_triples", "validate_triples", "rekey_entities",
            "federated_semantic_answers", "customer_360_profile"]


EXACT = {"postgres.public.customers": "customer", "salesforce.accounts": "customer",
         "stripe.customers": "customer", "stripe.invoices": "invoice",
         "stripe.transactions": "transaction"}
KEYS = {"customer": ["email", "domain"], "invoice": ["invoice_id", "source"],
        "transaction": ["transaction_id", "source"]}


def classify(topic):
    if topic in EXACT:
        return EXACT[topic]
    low = topic.lower()
    for needle, etype in (("customer", "customer"), ("account", "customer"),
                          ("invoice", "invoice"), ("transaction", "transaction"),
                          ("order", "order")):
        if needle in low:
            return etype
    return None


def enrich_by_hand(tables_dir, base="https://company.com"):
    rows = duck(tables_dir).execute(
        'SELECT DISTINCT ON ("offset") "offset", topic, key, value, "timestamp" FROM source_records').fetchall()
    out = []
    for offset, topic, key, value, ts in rows:
        if value is None:
            continue
        try:
            env = json.loads(value)
        except ValueError:
            continue
        after = env.get("after") if isinstance(env, dict) else None
        if not after:
            continue
        etype = classify(topic)
        if etype is None:
            continue
        fields = KEYS.get(etype) or list(after)
        parts = ["none" if after[f] is None else str(after[f]).lower().strip()
                 for f in fields if f in after]
        digest = hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]
        out.append({"offset": offset, "topic": topic, "key": key, "type": etype,
                    "iri": f"{base}/{etype}#{digest}", "after": after, "ts": ts})
    return out


def test_enrichment_equals_hashlib(spark, small_dir):
    expected = {r["offset"]: r for r in enrich_by_hand(small_dir)}
    got = semantic.semantic_change_enrichment(spark, small_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        e = expected[row["offset"]]
        assert (row["_entity_type"], row["iri"], row["_source_topic"], row["_kafka_key"]) == (
            e["type"], e["iri"], e["topic"], e["key"])


def test_collisions_and_coverage_by_hand(spark, small_dir):
    rows = enrich_by_hand(small_dir)
    per_type = defaultdict(lambda: defaultdict(int))
    for r in rows:
        per_type[r["type"]][r["iri"]] += 1
    got = {r["entity_type"]: (r["records"], r["distinct_iris"], r["shared_records"])
           for r in semantic.iri_collision_report(spark, small_dir).collect()}
    assert got == {t: (sum(c.values()), len(c), sum(n for n in c.values() if n > 1))
                   for t, c in per_type.items()}
    cov = defaultdict(list)
    for r in rows:
        if r["type"] == "customer":
            cov[r["iri"]].append(r)
    got = {r["iri"]: r for r in semantic.customer_system_coverage(spark, small_dir).collect()}
    assert set(got) == set(cov)
    for iri, recs in cov.items():
        names = {r["after"].get("name") for r in recs} - {None}
        with_status = [r for r in recs if r["after"].get("status") is not None]
        latest = max(with_status, key=lambda r: r["offset"])["after"]["status"] if with_status else None
        row = got[iri]
        assert row["systems"] == sorted({r["topic"].split(".")[0] for r in recs})
        assert (row["records"], row["name_variants"], row["latest_status"]) == (
            len(recs), len(names), latest)


def match_text(after, field):
    if field not in after:
        return ""
    v = after[field]
    if v is None:
        return "None"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, str):
        return v.lower().strip()
    return json.dumps(v)


def test_resolve_by_hand(spark, small_dir):
    rows = [r for r in enrich_by_hand(small_dir) if r["type"] == "customer"]
    best = {}
    for cid, email, domain in duck(small_dir).execute(
            "SELECT customer_id, email, domain FROM crm_customers").fetchall():
        text = "|".join("none" if v is None else v.lower().strip() for v in (email, domain))
        iri = "https://company.com/customer#" + hashlib.sha256(text.encode()).hexdigest()[:16]
        key = "|".join("None" if v is None else v.lower().strip() for v in (email, domain))
        best[key] = min(best.get(key, iri), iri)
    got = {r["offset"]: r for r in semantic.resolve_entities(spark, small_dir).collect()}
    assert len(got) == len(rows)
    for r in rows:
        key = "|".join(match_text(r["after"], f) for f in ("email", "domain"))
        assert got[r["offset"]]["resolved_iri"] == best.get(key)
        assert got[r["offset"]]["is_new"] == (key not in best)


def test_link_triples_by_hand(spark, small_dir):
    rows = enrich_by_hand(small_dir)
    by_email = defaultdict(set)
    for r in rows:
        if r["type"] == "customer" and r["after"].get("email") is not None:
            by_email[r["after"]["email"].lower().strip()].add(r["iri"])
    links = {}
    for r in rows:
        if r["type"] == "invoice" and r["after"].get("customer_email") is not None:
            cands = by_email.get(r["after"]["customer_email"].lower().strip())
            if cands:
                links[r["iri"]] = min(min(cands), links.get(r["iri"], min(cands)))
    got = {(x["subject"], x["object"]) for x in semantic.link_triples(spark, small_dir).collect()}
    assert got == {(c, i) for i, c in links.items()}


def test_triple_load_by_hand(spark, small_dir):
    ont = "https://company.com/ontology#"
    expected = set()
    for r in enrich_by_hand(small_dir):
        source = r["topic"].split(".")[0]
        expected.add((r["iri"], "http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
                      ont + r["type"][:1].upper() + r["type"][1:], True, source))
        for k, v in r["after"].items():
            if k == "iri" or k.startswith("_") or v is None:
                continue
            parts = k.split("_")
            name = parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])
            text = "true" if v is True else "false" if v is False else (
                v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
            expected.add((r["iri"], ont + name, text, False, source))
    got = {(x["subject"], x["predicate"], x["object"], x["object_is_iri"], x["source"])
           for x in semantic.semantic_triple_load(spark, small_dir).collect()}
    assert got == expected


def test_first_sightings_rules(spark, small_dir):
    rows = sorted(enrich_by_hand(small_dir), key=lambda r: r["offset"])
    got = semantic.entity_first_sightings(spark, small_dir).collect()
    emitted = defaultdict(list)
    for g in got:
        emitted[g["match_key"]].append(g["offset"])
    by_key = defaultdict(list)
    for r in rows:
        fields = KEYS.get(r["type"]) or list(r["after"])
        key = r["type"] + "|" + "|".join(match_text(r["after"], f) for f in fields)
        by_key[key].append(r)
    assert set(emitted) == set(by_key)
    hour = 3600
    for key, recs in by_key.items():
        offsets = sorted(emitted[key])
        assert offsets[0] == recs[0]["offset"], key
        times = {r["offset"]: r["ts"] for r in recs}
        for a, b in zip(offsets, offsets[1:]):
            assert (times[b] - times[a]).total_seconds() > hour


def test_same_as_by_hand(spark, small_dir):
    facts = duck(small_dir).execute(
        "SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples").fetchall()
    same = "http://www.w3.org/2002/07/owl#sameAs"
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, p, o, iri in facts:
        if p == same and iri:
            a, b = find(s), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = set()
    for s, p, o, iri in facts:
        if p == same and iri:
            continue
        s2 = find(s) if s in parent else s
        o2 = (find(o) if o in parent else o) if iri else o
        expected.add((s2, p, o2, iri))
    got = {tuple(r) for r in semantic.same_as_unification(spark, small_dir).collect()}
    assert got == expected


def test_reconciliation_lists_every_unpaid_invoice(spark, small_dir):
    rec = semantic.unpaid_invoice_reconciliation(spark, small_dir).collect()
    graph = duck(small_dir).execute(f"SELECT customer, invoice FROM ({reference_sql('unpaid_invoices')})").fetchall()
    assert sorted((r["customer"], r["graph_invoice"]) for r in rec if r["graph_invoice"]) == sorted(graph)
    rows = semantic.enriched_records(spark, small_dir, semantic.SHOP_BASE_IRI)
    relational = semantic.relational_unpaid_invoices(rows).distinct().collect()
    assert sorted((r["customer"], r["relational_invoice"]) for r in rec if r["relational_invoice"]) == sorted(map(tuple, relational))
    assert all(r["agrees"] == bool(r["relational_invoice"] and r["graph_invoice"]) for r in rec)


def test_invoices_pair_by_customer_and_amount(spark):
    columns = "customer string, invoice string, amount_cents long"
    left = spark.createDataFrame([("a", "l1", 5), ("a", "l2", 5), ("a", "l3", None), ("b", "l4", 7)], columns)
    right = spark.createDataFrame([("a", "r1", 5), ("a", "r2", None), ("b", "r3", 8), ("c", "r4", 7)], columns)
    pairs = reconcile_invoices(left, right).collect()
    assert sorted((r["relational_invoice"] or "", r["graph_invoice"] or "") for r in pairs) == [
        ("", "r2"), ("", "r3"), ("", "r4"), ("l1", "r1"), ("l2", ""), ("l3", ""), ("l4", "")]
    assert [r["relational_invoice"] for r in pairs if r["agrees"]] == ["l1"]


def test_medallion_flow_answers_are_active_crm_customers(spark, small_dir):
    out = semantic.semantic_medallion_flow(spark, small_dir).collect()
    assert out
    crm = {r[0]: r for r in duck(small_dir).execute(
        "SELECT customer_id, email, domain FROM crm_customers").fetchall()}
    active_iris = {r["iri"] for r in enrich_by_hand(small_dir)
                   if r["type"] == "customer" and str(r["after"].get("status", "")).lower() == "active"}
    for row in out:
        _, email, domain = crm[row["customer_id"]]
        text = "|".join("none" if v is None else v.lower().strip() for v in (email, domain))
        iri = "https://company.com/customer#" + hashlib.sha256(text.encode()).hexdigest()[:16]
        assert row["customer"] == iri
        assert iri in active_iris
