"""Semantic jobs: enriching source records with entity IRIs, building and
querying the knowledge-graph triple table, and joining graph answers back to
operational tables."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import is_blank_id
from lakeworks.functions.iri import mint_iri, normalize_text
from lakeworks.functions.json import integer_text_to_long
from lakeworks.operators import cdc, entities, identity, matching, triples
from lakeworks.operators.entities import DEFAULT_BASE_IRI, DEFAULT_RULES, OWL_SAME_AS, RDF_TYPE
from lakeworks.operators.federation import bridge_join
from lakeworks.operators.reconciliation import reconcile_invoices
from lakeworks.operators.triples import DEFAULT_ONTOLOGY, FACT, Lit
from lakeworks.plans.common import DEFAULT_NOW, SHOP_BASE_IRI, SHOP_ONTOLOGY, current_orders_of, table
from lakeworks.session import job_folder
from lakeworks.sources import files
from lakeworks.sources.tables import stream_table
from lakeworks.sources.versions import latest_per_key
from lakeworks.streaming import jobs
from lakeworks.streaming.dedup import stream_dedup_entities
from lakeworks.streaming.enrich import stream_enrich_changes
from lakeworks.streaming.groups import read_groups, stream_groups
from lakeworks.streaming.runtime import read_slices

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = ["offset", "_source_topic", "_kafka_key", "_entity_type", "iri", "after",
                    "_iri_minted_at"]


def enriched_records(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                     now=None) -> DataFrame:
    """Batch form of the enrichment: one row per kept, deduplicated record,
    with the typed after-image (``_after``) and broker ``timestamp``."""
    records = cdc.dedupe_offsets(table(spark, tables_dir, "source_records"))
    return entities.enrich_entities(records, DEFAULT_RULES, base_iri, now)


def topic_system(topic) -> F.Column:
    """Source system of a topic: its text before the first dot."""
    return F.substring_index(topic, ".", 1)


def semantic_change_enrichment(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                               target: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all source topics as one stream, classify each record, mint its
    IRI and append the enriched rows exactly once; empty payloads, deletes and
    unknown topics are dropped."""
    work = target or job_folder(spark, "semantic_change_enrichment")
    raw = stream_table(spark, tables_dir, "source_records", max_files_per_trigger)
    jobs.stream_append_once(stream_enrich_changes(raw, DEFAULT_RULES, base_iri), f"{work}/table",
                            f"{work}/_checkpoint", trigger)
    return read_slices(spark, f"{work}/table").drop("batch_id")


def customer_system_coverage(spark: SparkSession, tables_dir: str,
                             base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Per customer IRI: source systems holding it, records, name variants
    and the latest status."""
    cust = enriched_records(spark, tables_dir, base_iri).where(F.col("_entity_type") == "customer")
    name = F.element_at("after", F.lit("name"))
    status = F.element_at("after", F.lit("status"))
    return (cust.groupBy("iri")
                .agg(F.array_sort(F.collect_set(topic_system(F.col("_source_topic")))).alias("systems"),
                     F.count(F.lit(1)).alias("records"),
                     F.count_distinct(name).alias("name_variants"),
                     F.max_by(status, F.when(status.isNotNull(), F.col("offset"))).alias("latest_status")))


def crm_with_iri(spark: SparkSession, tables_dir: str, base_iri: str) -> DataFrame:
    crm = table(spark, tables_dir, "crm_customers")
    return crm.withColumn("iri", entities.customer_iri(F.col("email"), F.col("domain"), base_iri))


def resolve_entities(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Match incoming customer records to existing customers on normalized
    e-mail and domain; the existing IRI, or null for a new customer."""
    new = enriched_records(spark, tables_dir, base_iri).where(F.col("_entity_type") == "customer")
    new_key = entities.match_key(F.col("_entity_type"), F.col("_after"), DEFAULT_RULES, with_type=False)
    existing = crm_with_iri(spark, tables_dir, base_iri)
    existing_key = entities.column_match_key([F.col("email"), F.col("domain")])
    return (entities.resolve_entities(new.select("offset", "iri", "_entity_type", "_after"), existing,
                                      new_key, existing_key)
                    .select("offset", "iri", "resolved_iri", "is_new"))


def rekey_entities(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                   old_keys: tuple = ("email", "domain"),
                   new_keys: tuple = ("email", "domain", "nation_key")) -> DataFrame:
    """Customer IRIs under a new key version, with sameAs links from old to new."""
    crm = table(spark, tables_dir, "crm_customers")
    return entities.rekey_entities(crm, list(old_keys), list(new_keys), base_iri)


def iri_collision_report(spark: SparkSession, tables_dir: str,
                         base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Per entity type, the share of records whose IRI another record shares."""
    return entities.iri_collision_report(enriched_records(spark, tables_dir, base_iri))


def link_triples(spark: SparkSession, tables_dir: str, ontology: str = DEFAULT_ONTOLOGY,
                 base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """``hasInvoice`` triples from each invoice to the smallest customer IRI
    whose e-mail equals the invoice's customer e-mail (normalized).

    Customers are first reduced to one IRI per e-mail, so an address shared
    by many records joins as a single row.
    """
    rows = enriched_records(spark, tables_dir, base_iri)
    customers = (rows.where(F.col("_entity_type") == "customer")
                     .select(normalize_text(F.element_at("after", F.lit("email"))).alias("email"), "iri")
                     .where(F.col("email").isNotNull())
                     .groupBy("email").agg(F.min("iri").alias("customer_iri")))
    invoices = (rows.where(F.col("_entity_type") == "invoice")
                    .select(normalize_text(F.element_at("after", F.lit("customer_email"))).alias("email"),
                            F.col("iri").alias("invoice_iri")))
    pairs = (invoices.join(customers, "email")
                     .groupBy("invoice_iri").agg(F.min("customer_iri").alias("customer_iri")))
    return triples.link_triples(pairs, "customer_iri", ontology + "hasInvoice", "invoice_iri").distinct()


def semantic_triple_load(spark: SparkSession, tables_dir: str, ontology: str = DEFAULT_ONTOLOGY,
                         base_iri: str = DEFAULT_BASE_IRI, target: str | None = None,
                         now=None) -> DataFrame:
    """Convert enriched records into triples with provenance and append them
    to the triple table, partitioned by predicate."""
    work = target or job_folder(spark, "triple_table")
    rows = enriched_records(spark, tables_dir, base_iri)
    new = triples.distinct_built(triples.record_triples(rows, ontology, source=topic_system(F.col("_source_topic"))))
    triples.build_triple_table([new], work, now or _dt.datetime.now(_dt.timezone.utc))
    return spark.read.parquet(work).select(*FACT, "source", "ingested_at").distinct()


def semantic_graph_sync(spark: SparkSession, tables_dir: str, ontology: str = DEFAULT_ONTOLOGY,
                        base_iri: str = DEFAULT_BASE_IRI, target: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the graph's facts in step with the source systems.

    A fact holds as long as the newest image of any source record states it;
    updates and deletes withdraw the facts that no other record states."""
    def stated(images: DataFrame) -> DataFrame:
        rows = entities.enrich_entities(images, DEFAULT_RULES, base_iri)
        record = F.struct(F.col("_source_topic").alias("topic"), F.col("_kafka_key").alias("key"), "offset")
        return triples.record_triples(rows, ontology, source=record).select("source.*", *FACT)

    def sources(members: DataFrame) -> DataFrame:
        return members.groupBy(*FACT).agg(F.array_sort(F.collect_set(topic_system(F.col("topic")))).alias("sources"))

    work = target or job_folder(spark, "semantic_graph_sync")
    stream_groups(stream_table(spark, tables_dir, "source_records", max_files_per_trigger), f"{work}/table",
                  f"{work}/_checkpoint", FACT, stated, sources, trigger)
    return read_groups(spark, f"{work}/table", FACT).select(*FACT, "sources")


TRIPLE_ORDER_COLUMNS = ["order_id", "customer_id", "status", "amount_cents", "placed_at"]


def lakehouse_triple_build(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                           ontology: str = DEFAULT_ONTOLOGY, target: str | None = None, now=None) -> DataFrame:
    """Turn the customer and order tables into triples that link each order
    to its customer, and append them to the triple table.

    Nothing is written if any IRI is malformed, for example because of a
    base address with a space.
    """
    work = target or job_folder(spark, "lakehouse_triples")
    customers = crm_with_iri(spark, tables_dir, base_iri)
    extracts = table(spark, tables_dir, "order_extracts").where(~is_blank_id("order_id"))
    orders = latest_per_key(extracts, ["order_id"], ["updated_at", "amount_cents", "status", "customer_id", "placed_at"],
                            TRIPLE_ORDER_COLUMNS).withColumn("iri", mint_iri([F.col("order_id")], "order", base_iri))
    placed = orders.join(customers.select("customer_id", F.col("iri").alias("customer_iri")), "customer_id")
    of_orders = triples.table_to_triples(orders, "Order", ontology).unionByName(
        triples.link_triples(placed, "iri", ontology + "placedBy", "customer_iri"))
    of_customers = triples.table_to_triples(customers, "Customer", ontology).withColumn("source", F.lit("crm_customers"))
    facts = triples.distinct_built(of_customers.unionByName(of_orders.withColumn("source", F.lit("order_extracts"))))
    malformed = facts.where(triples.has_malformed_iri()).select("subject", "object").first()
    if malformed:
        raise ValueError(f"malformed IRI in {malformed.asDict()}; no triples were written")
    triples.build_triple_table([facts], work, now or _dt.datetime.now(_dt.timezone.utc))
    return spark.read.parquet(work).select(*FACT, "source", "ingested_at")


def entity_first_sightings(spark: SparkSession, tables_dir: str, horizon: str = "1 hour",
                           base_iri: str = DEFAULT_BASE_IRI, target: str | None = None,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream deduplication: each entity, by match key, emitted once across
    topics within a time horizon of broker time."""
    work = target or job_folder(spark, "entity_first_sightings")
    raw = stream_table(spark, tables_dir, "source_records", max_files_per_trigger)
    enriched = entities.enrich_entities(raw, DEFAULT_RULES, base_iri)
    keyed = enriched.select("offset", "_entity_type", "iri", "timestamp",
                            entities.match_key(F.col("_entity_type"), F.col("_after")).alias("match_key"))
    stream_dedup_entities(keyed, f"{work}/table", f"{work}/_checkpoint", horizon, trigger=trigger)
    return read_slices(spark, f"{work}/table").select("offset", "_entity_type", "match_key", "iri")


# ------------------------------------------------------ triple table jobs


def kg_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.distinct_facts(table(spark, tables_dir, "kg_triples"))


def export_triples(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Render the triple table as N-Triples-style lines and write them as text."""
    work = target or job_folder(spark, "triples_text")
    lines = triples.export_triples(table(spark, tables_dir, "kg_triples"))
    lines.write.mode("overwrite").text(work)
    # Literals may hold carriage returns; only newlines end a line.
    return spark.read.text(work, lineSep="\n").withColumnRenamed("value", "line")


def validate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape check of every exported triple line."""
    return triples.validate_triples(triples.export_triples(table(spark, tables_dir, "kg_triples")))


def match_triples(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY,
                  patterns: list | None = None, select: list[str] | None = None) -> DataFrame:
    """Bindings of a basic graph pattern; by default support tickets with the
    customers who raised them and their names."""
    pats = patterns or [("?t", RDF_TYPE, ontology + "SupportTicket"), ("?t", ontology + "raisedBy", "?c"),
                        ("?c", ontology + "hasName", "?n")]
    return triples.match_triples(kg_facts(spark, tables_dir), pats, select or ["c", "n", "t"])


def active_customers(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Customers whose status is the Active IRI, with their names."""
    return triples.active_customers(kg_facts(spark, tables_dir), ontology)


def customer_invoices(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Customers with names, invoices and amounts, sorted by name."""
    return triples.customer_invoices(kg_facts(spark, tables_dir), ontology)


def unpaid_invoices(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Active customers and their unpaid invoices."""
    return triples.unpaid_invoices(kg_facts(spark, tables_dir), ontology)


def at_risk_customers(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY,
                      now=DEFAULT_NOW, days: int = 30, min_tickets: int = 3) -> DataFrame:
    """Customers with several recent support tickets and a failed payment."""
    return triples.at_risk_customers(kg_facts(spark, tables_dir), now, ontology, days, min_tickets)


def entity_profile(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Every fact about each customer, with asserting sources and first sighting."""
    return triples.entity_profile(table(spark, tables_dir, "kg_triples"), ontology)


def triple_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes and predicates with triple and subject counts."""
    return triples.triple_catalog(kg_facts(spark, tables_dir))


def check_ontology(spark: SparkSession, tables_dir: str, ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Malformed IRIs, unknown classes and predicates, domain and range violations."""
    return triples.check_ontology(kg_facts(spark, tables_dir), ontology)


def triple_table_compaction(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Compact the append-only triple table to one row per fact, written
    partitioned by predicate; the source table is not changed."""
    work = target or job_folder(spark, "triples_compacted")
    compacted = triples.compact_triples(table(spark, tables_dir, "kg_triples"))
    files.write_parquet(compacted, work, partition_by=["predicate"])
    return spark.read.parquet(work).select(*FACT, "sources", "assertions", "first_ingested_at",
                                           "last_ingested_at")


def same_as_unification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace IRIs linked by sameAs, transitively, by the group's smallest IRI."""
    return triples.unify_same_as(kg_facts(spark, tables_dir))


# ---------------------------------------------------- graph answers + tables


def customer_360_profile(spark: SparkSession, tables_dir: str, base_iri: str = SHOP_BASE_IRI,
                         ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """One row per operational customer: orders, spend, last order, graph
    IRI, support tickets and unpaid invoices.

    Each side is aggregated to one row per key before the joins, so the
    wholesale account's many orders, tickets and invoices never fan out.
    """
    crm = crm_with_iri(spark, tables_dir, base_iri)
    orders = (current_orders_of(spark, tables_dir).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("orders"),
                   (F.sum("amount_cents").cast("double") / F.lit(100.0)).alias("spend_usd"),
                   F.max("placed_at").alias("last_order_at")))
    facts = kg_facts(spark, tables_dir)
    tickets = (triples.match_triples(facts, [("?t", RDF_TYPE, ontology + "SupportTicket"),
                                             ("?t", ontology + "raisedBy", "?c")])
               .groupBy(F.col("c").alias("iri")).agg(F.count_distinct("t").alias("tickets")))
    unpaid = (triples.match_triples(facts, [("?i", ontology + "isPaid", Lit("false")),
                                            ("?c", ontology + "hasInvoice", "?i")])
              .groupBy(F.col("c").alias("iri")).agg(F.count_distinct("i").alias("unpaid_invoices")))
    return (crm.join(orders, "customer_id", "left")
               .join(tickets, "iri", "left")
               .join(unpaid, "iri", "left")
               .select("customer_id", "name", "iri",
                       F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "spend_usd",
                       "last_order_at",
                       F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
                       F.coalesce("unpaid_invoices", F.lit(0)).cast("long").alias("unpaid_invoices")))


def federated_semantic_answers(spark: SparkSession, tables_dir: str, base_iri: str = SHOP_BASE_IRI,
                               ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Active customers from the graph joined to operational customer rows
    through IRIs minted from their keys; the graph's name wins."""
    facts = kg_facts(spark, tables_dir)
    iri_names = (F.col("predicate") == F.lit(ontology + "hasName")) & F.col("object_is_iri")
    bindings = triples.match_triples(facts.where(~iri_names), [
        ("?customer", ontology + "hasStatus", ontology + "Active"),
        ("?customer", RDF_TYPE, ontology + "Customer"),
        ("?customer", ontology + "hasName", "?name"),
    ])
    crm = table(spark, tables_dir, "crm_customers")
    iri = entities.customer_iri(F.col("email"), F.col("domain"), base_iri)
    out = bridge_join(crm, bindings, "customer", iri, order_by="name")
    return out.select("customer_id", "email", "domain", "name", "status", "nation_key", "customer")


# ------------------------------------------------------ reconciliation + flow


def _latest_text(rows: DataFrame, key: str, field: str) -> DataFrame:
    """Per key, the field's text from the newest record (by offset) that has it."""
    value = F.element_at("after", F.lit(field))
    return (rows.where(value.isNotNull())
                .groupBy(key).agg(F.max_by(value, F.col("offset")).alias(field)))


def relational_unpaid_invoices(rows: DataFrame) -> DataFrame:
    """``customer, invoice`` from enriched source records: invoices whose
    newest record says unpaid, linked by normalized e-mail to the customer's
    IRI, where that customer's newest status is active.

    An e-mail's IRI is taken from records that carry a domain when there are
    any (their key is e-mail and domain, as in the triple table), else the
    smallest IRI of the e-mail.
    """
    customers = rows.where(F.col("_entity_type") == "customer")
    invoices = rows.where(F.col("_entity_type") == "invoice")
    active = (_latest_text(customers, "iri", "status")
              .where(normalize_text(F.col("status")) == "active").select(F.col("iri").alias("customer")))
    has_domain = F.map_contains_key("after", F.lit("domain"))
    by_email = (customers.select(normalize_text(F.element_at("after", F.lit("email"))).alias("email"),
                                 "iri", has_domain.alias("with_domain"))
                         .where(F.col("email").isNotNull())
                         .groupBy("email")
                         .agg(F.min_by("iri", F.struct(~F.col("with_domain"), F.col("iri"))).alias(
                             "customer")))
    paid = _latest_text(invoices, "iri", "paid")
    email = _latest_text(invoices, "iri", "customer_email")
    unpaid = (paid.where(normalize_text(F.col("paid")) == "false")
                  .join(email, "iri")
                  .select(F.col("iri").alias("invoice"),
                          normalize_text(F.col("customer_email")).alias("email")))
    return unpaid.join(by_email, "email").join(active, "customer", "left_semi").select("customer", "invoice")


def unpaid_invoice_reconciliation(spark: SparkSession, tables_dir: str, base_iri: str = SHOP_BASE_IRI,
                                  ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Do unpaid invoices of active customers agree between the source
    records and the triple table?

    One row per unpaid invoice: ``customer, amount_cents``, its IRI on
    either side and ``agrees``, true if both sides hold it.  Customer IRIs
    are minted the same way on both sides but invoice IRIs are not, so an
    invoice is recognised by customer and amount; those without a readable
    amount agree with none.
    """
    rows = enriched_records(spark, tables_dir, base_iri)
    amounts = _latest_text(rows.where(F.col("_entity_type") == "invoice"), "iri", "amount").select(
        F.col("iri").alias("invoice"), integer_text_to_long(F.col("amount")).alias("amount_cents"))
    relational = relational_unpaid_invoices(rows).distinct().join(amounts, "invoice", "left")
    facts = kg_facts(spark, tables_dir)
    dollars = normalize_text(F.col("object")).try_cast("decimal(20, 2)")
    amounts = facts.where(F.col("predicate") == ontology + "amount").groupBy(F.col("subject").alias("invoice")).agg(
        F.max((dollars * 100).cast("long")).alias("amount_cents"))
    graph_side = triples.unpaid_invoices(facts, ontology).join(amounts, "invoice", "left")
    return reconcile_invoices(relational, graph_side)


def semantic_medallion_flow(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                            ontology: str = DEFAULT_ONTOLOGY, target: str | None = None,
                            trigger: dict | None = None, now=None) -> DataFrame:
    """End-to-end semantic flow over the source topics and the customer table.

    1. Stream all source topics, mint IRIs and land the enriched records
       exactly once (bronze to silver).
    2. Resolve customer records to existing operational customers, so a
       record whose key text differs only by case or padding takes the
       existing customer's IRI.
    3. Convert the records to triples under the resolved IRIs, link
       invoices to customers, and append them to a triple table
       partitioned by predicate (gold).
    4. Ask the graph for customers whose status is active, with their
       names, and join the answers back to the operational customer rows
       through the IRIs minted from their keys.
    """
    work = target or job_folder(spark, "semantic_medallion")
    raw = stream_table(spark, tables_dir, "source_records")
    jobs.stream_append_once(stream_enrich_changes(raw, DEFAULT_RULES, base_iri), f"{work}/silver",
                            f"{work}/_checkpoint", trigger)
    silver = read_slices(spark, f"{work}/silver").drop("batch_id")
    crm = crm_with_iri(spark, tables_dir, base_iri)
    typed = silver.withColumn("_after", F.from_json(F.to_json("after"), "map<string, variant>"))
    cust = typed.where(F.col("_entity_type") == "customer")
    resolved = entities.resolve_entities(
        cust.select("offset", "iri", "_entity_type", "_after"), crm,
        entities.match_key(F.col("_entity_type"), F.col("_after"), DEFAULT_RULES, with_type=False),
        entities.column_match_key([F.col("email"), F.col("domain")]))
    canon = resolved.select("offset", F.coalesce("resolved_iri", "iri").alias("canonical"))
    records = (silver.join(canon, "offset", "left")
                     .withColumn("iri", F.coalesce("canonical", "iri")).drop("canonical"))
    source = topic_system(F.col("_source_topic"))
    facts = triples.record_triples(records, ontology, source=source)
    email = normalize_text(F.element_at("after", F.lit("email")))
    by_email = (records.where(F.col("_entity_type") == "customer").select(email.alias("email"), "iri")
                       .where(F.col("email").isNotNull()).groupBy("email")
                       .agg(F.min("iri").alias("customer_iri")))
    invoices = records.where(F.col("_entity_type") == "invoice").select(
        normalize_text(F.element_at("after", F.lit("customer_email"))).alias("email"),
        F.col("iri").alias("invoice_iri"), source.alias("source"))
    links = triples.link_triples(invoices.join(by_email, "email"), "customer_iri",
                                 ontology + "hasInvoice", "invoice_iri").withColumn(
        "source", F.lit("link"))
    triples.build_triple_table([facts, links], f"{work}/gold", now or _dt.datetime.now(_dt.timezone.utc))
    gold = triples.distinct_facts(spark.read.parquet(f"{work}/gold"))
    answers = (triples.match_triples(gold, [
        ("?customer", RDF_TYPE, ontology + "Customer"),
        ("?customer", ontology + "status", "?status"),
        ("?customer", ontology + "name", "?name"),
    ]).where(normalize_text(F.col("status")) == "active").select("customer", "name"))
    table_rows = table(spark, tables_dir, "crm_customers")
    iri = entities.customer_iri(F.col("email"), F.col("domain"), base_iri)
    return bridge_join(table_rows, answers, "customer", iri, order_by="name").select(
        "customer_id", "email", "name", "status", "customer")


# ------------------------------------------------------ learned sameAs links


def customer_observations(spark: SparkSession, tables_dir: str, base_iri: str = SHOP_BASE_IRI,
                          ontology: str = SHOP_ONTOLOGY) -> DataFrame:
    """Every customer record with its hashed IRI: ``rid, iri, system, email,
    domain, name, status`` from the source topics, the operational customer
    table and the customers of the triple table (raw texts)."""
    cust = enriched_records(spark, tables_dir, base_iri).where(F.col("_entity_type") == "customer")
    fields = [F.element_at("after", F.lit(name)).alias(name) for name in ("email", "domain", "name", "status")]
    records = cust.select(F.concat_ws(":", "_source_topic", F.col("offset").cast("string")).alias("rid"),
                          "iri", topic_system(F.col("_source_topic")).alias("system"), *fields)
    crm = crm_with_iri(spark, tables_dir, base_iri).select(
        F.concat(F.lit("crm:"), F.col("customer_id")).alias("rid"), "iri", F.lit("crm").alias("system"),
        "email", "domain", "name", "status")
    facts = kg_facts(spark, tables_dir)
    is_customer = (F.col("predicate") == RDF_TYPE) & (F.col("object") == F.lit(ontology + "Customer"))
    kg = (facts.groupBy("subject")
               .agg(F.max(is_customer).alias("is_customer"),
                    F.min(F.when(F.col("predicate") == ontology + "hasName", F.col("object"))).alias("name"),
                    F.max(F.when(F.col("predicate") == ontology + "hasStatus", F.col("object"))).alias(
                        "status"))
               .where("is_customer")
               .select(F.concat(F.lit("kg:"), F.col("subject")).alias("rid"), F.col("subject").alias("iri"),
                       F.lit("kg").alias("system"), F.lit(None).cast("string").alias("email"),
                       F.lit(None).cast("string").alias("domain"), "name", "status"))
    return records.unionByName(crm).unionByName(kg)


def reviewed_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed pairs of customer records, ready to train or test a matcher."""
    records = identity.customer_records(table(spark, tables_dir, "source_records"), table(spark, tables_dir, "crm_customers"))
    return matching.reviewed_record_pairs(table(spark, tables_dir, "match_reviews"), records)


def learned_same_as_candidates(spark: SparkSession, tables_dir: str, base_iri: str = SHOP_BASE_IRI,
                               ontology: str = SHOP_ONTOLOGY, threshold: float = 0.5) -> DataFrame:
    """Customer IRI pairs that share an e-mail or a name but not an IRI,
    scored by a matcher trained on the pairs that data stewards reviewed.

    The matcher's held-out precision and recall are logged.  Links already
    in the triple table are left out.
    """
    obs = customer_observations(spark, tables_dir, base_iri, ontology)
    matcher, report = matching.train_matcher(reviewed_customer_pairs(spark, tables_dir), threshold)
    log.info("same-as matcher: %s", report)
    known = kg_facts(spark, tables_dir).where(F.col("predicate") == OWL_SAME_AS)
    return matching.propose_same_as(matching.customer_profiles(obs), matcher, known)


def same_as_matcher_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """One row: the sameAs matcher's training and held-out pair counts,
    held-out precision, recall and accuracy, and the fitted weights, so the
    matcher behind ``learned_same_as_candidates`` can be monitored run by run."""
    matcher, report = matching.train_matcher(reviewed_customer_pairs(spark, tables_dir), threshold)
    row = (report.train_pairs, report.test_pairs, report.precision, report.recall, report.accuracy,
           dict(zip(matching.FEATURES, matcher.weights)), matcher.intercept, threshold)
    return spark.createDataFrame(
        [row], "train_pairs long, test_pairs long, precision double, recall double, accuracy double, "
               "weights map<string, double>, intercept double, threshold double")
