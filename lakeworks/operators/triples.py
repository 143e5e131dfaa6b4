"""Knowledge-graph triples: building, rendering, checking and querying.

A triple table has ``subject, predicate, object, object_is_iri`` and, when
stored, ``source`` and ``ingested_at``.  Graph patterns are passed as Python
tuples and become filtered scans joined on shared variables; no query text
is parsed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import to_instant, ts_lit
from lakeworks.functions.text import camel_case, capitalize_first, escape_literal
from lakeworks.operators.entities import OWL_SAME_AS, RDF_TYPE

FACT = ["subject", "predicate", "object", "object_is_iri"]
DEFAULT_ONTOLOGY = "https://company.com/ontology#"


@dataclass(frozen=True)
class Lit:
    """A literal term in a triple pattern (matches only non-IRI objects)."""
    text: str


def is_var(term) -> bool:
    return isinstance(term, str) and term.startswith("?")


def distinct_facts(triples: DataFrame) -> DataFrame:
    """The set of distinct facts of an append-only triple table."""
    return triples.select(*FACT).distinct()


# -------------------------------------------------------------- building


def distinct_built(triples: DataFrame) -> DataFrame:
    """The distinct rows of triples just built from records.

    They are dealt out first.  A record gives several triples and hardly any
    of them repeat, so looking for repeats before that would only make each
    task hold all triples of its records.
    """
    return triples.repartition(*triples.columns).distinct()


def record_triples(records: DataFrame, ontology: str = DEFAULT_ONTOLOGY,
                   iri: str = "iri", entity_type: str = "_entity_type", record: str = "after",
                   source: Column | None = None) -> DataFrame:
    """Triples of enriched records in one pass: a type triple per record and
    one literal triple per non-null field whose name is not ``iri`` and does
    not start with ``_``; predicates are the ontology namespace plus the
    camel-cased field name."""
    type_triple = F.struct(F.lit(RDF_TYPE).alias("predicate"),
                           F.concat(F.lit(ontology), capitalize_first(F.col(entity_type))).alias(
                               "object"),
                           F.lit(True).alias("object_is_iri"))
    fields = F.filter(F.map_entries(F.col(record)),
                      lambda e: (e["key"] != F.lit("iri")) & ~e["key"].startswith("_")
                      & e["value"].isNotNull())
    field_triples = F.transform(fields, lambda e: F.struct(
        F.concat(F.lit(ontology), camel_case(e["key"])).alias("predicate"),
        e["value"].alias("object"), F.lit(False).alias("object_is_iri")))
    cols = [F.col(iri).alias("subject")]
    if source is not None:
        cols.append(source.alias("source"))
    return (records.select(*cols, F.explode(F.concat(F.array(type_triple), field_triples)).alias("t"))
                   .select("subject", "t.predicate", "t.object", "t.object_is_iri",
                           *(["source"] if source is not None else [])))


def _value_text(df: DataFrame, column: str) -> Column:
    if df.schema[column].dataType.typeName() != "timestamp":
        return F.col(column).cast("string")
    utc = F.to_utc_timestamp(column, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def table_to_triples(df: DataFrame, entity_type: str, ontology: str = DEFAULT_ONTOLOGY,
                     mapping: dict[str, tuple[str, bool]] | None = None) -> DataFrame:
    """Triples of a table with an ``iri`` column: a type triple per row and one
    triple per other column not starting with ``_``.

    By default a column becomes a literal under its name in camelCase in the
    ontology namespace; ``mapping`` gives a column its predicate name and
    whether its value is an IRI.  Null values yield no triple, and timestamps
    are written in UTC with microseconds.
    """
    if "iri" not in df.columns:
        raise ValueError("table_to_triples needs an 'iri' column")
    mapping = mapping or {}
    items = [F.struct(F.lit(RDF_TYPE).alias("predicate"),
                      F.lit(ontology + entity_type[:1].upper() + entity_type[1:]).alias("object"),
                      F.lit(True).alias("object_is_iri"))]
    for c in df.columns:
        if c == "iri" or c.startswith("_"):
            continue
        first, *rest = c.split("_")
        name, is_iri = mapping.get(c, (first + "".join(part[:1].upper() + part[1:] for part in rest), False))
        items.append(F.when(F.col(c).isNotNull(), F.struct(
            F.lit(ontology + name).alias("predicate"), _value_text(df, c).alias("object"),
            F.lit(is_iri).alias("object_is_iri"))))
    return (df.select(F.col("iri").alias("subject"),
                      F.explode(F.filter(F.array(*items), lambda t: t.isNotNull())).alias("t"))
              .select("subject", "t.predicate", "t.object", "t.object_is_iri"))


def link_triples(df: DataFrame, from_iri: str, predicate: str, to_iri: str) -> DataFrame:
    """One IRI-to-IRI triple per row."""
    return df.select(F.col(from_iri).alias("subject"), F.lit(predicate).alias("predicate"),
                     F.col(to_iri).alias("object"), F.lit(True).alias("object_is_iri"))


def build_triple_table(parts: list[DataFrame], target: str, now=None) -> int:
    """Append triples with provenance to the triple table, partitioned by predicate."""
    from lakeworks.sources.files import append_table
    stamp = ts_lit(now) if now is not None else F.current_timestamp()
    rows = None
    for part in parts:
        if "source" not in part.columns:
            part = part.withColumn("source", F.lit(None).cast("string"))
        part = part.select(*FACT, "source").withColumn("ingested_at", stamp)
        rows = part if rows is None else rows.unionByName(part)
    return append_table(rows, target, partition_by=["predicate"])


def compact_triples(triples: DataFrame) -> DataFrame:
    """One row per distinct fact: sorted sources, assertion count, first and
    last ingestion.  Partial aggregation keeps a heavily repeated fact small."""
    return (triples.groupBy(*FACT)
                   .agg(F.array_sort(F.collect_set("source")).alias("sources"),
                        F.count(F.lit(1)).alias("assertions"),
                        F.min("ingested_at").alias("first_ingested_at"),
                        F.max("ingested_at").alias("last_ingested_at")))


# ----------------------------------------------------------- rendering


def export_triples(triples: DataFrame) -> DataFrame:
    """N-Triples-style lines: ``<s> <p> <o> .`` or ``<s> <p> "text" .`` with
    backslash, quote and newline escaped, in that order."""
    obj = F.when(F.col("object_is_iri"), F.concat(F.lit("<"), F.col("object"), F.lit(">"))) \
        .otherwise(F.concat(F.lit('"'), escape_literal(F.col("object")), F.lit('"')))
    line = F.concat(F.lit("<"), F.col("subject"), F.lit("> <"), F.col("predicate"), F.lit("> "),
                    obj, F.lit(" ."))
    return distinct_facts(triples).select(line.alias("line")).distinct()


def validate_triples(lines: DataFrame) -> DataFrame:
    """Flag lines with ``<``, ``>``, a space, and a final space and full stop."""
    line = F.col("line")
    ok = line.contains("<") & line.contains(">") & line.contains(" ") & line.endswith(" .")
    return lines.select("line", ok.alias("is_valid"))


# ------------------------------------------------------------ querying


def _pattern_frame(facts: DataFrame, pattern) -> tuple[DataFrame, list[str]]:
    s, p, o = pattern
    cond = F.lit(True)
    binds: dict[str, str] = {}
    for term, column in ((s, "subject"), (p, "predicate"), (o, "object")):
        if is_var(term):
            name = term[1:]
            if name in binds:
                cond = cond & (F.col(column) == F.col(binds[name]))
            else:
                binds[name] = column
        elif isinstance(term, Lit):
            cond = cond & (F.col(column) == F.lit(term.text))
            if column == "object":
                cond = cond & ~F.col("object_is_iri")
        else:
            cond = cond & (F.col(column) == F.lit(str(term)))
            if column == "object":
                cond = cond & F.col("object_is_iri")
    frame = facts.where(cond).select(*[F.col(c).alias(v) for v, c in binds.items()])
    return frame, list(binds)


def _merge_checks(facts: DataFrame, patterns: list[tuple]) -> list[tuple[DataFrame, list[str]]]:
    """A filtered scan for each pattern, but only one for all patterns that
    merely check the same subject for given facts.

    Facts are distinct, so such a check keeps or drops a subject and never
    repeats it; one count of the matching facts answers all of them.
    """
    checks: dict[str, list[tuple]] = {}
    for pattern in dict.fromkeys(patterns):
        if is_var(pattern[0]) and not is_var(pattern[1]) and not is_var(pattern[2]):
            checks.setdefault(pattern[0], []).append(pattern)
    frames, done = [], set()
    for pattern in patterns:
        same = checks.get(pattern[0], []) if isinstance(pattern[0], str) else []
        if pattern not in same or len(same) == 1:
            frames.append(_pattern_frame(facts, pattern))
        elif pattern[0] not in done:
            done.add(pattern[0])
            tests = [(F.col("predicate") == str(p)) & (F.col("object") == (o.text if isinstance(o, Lit) else str(o)))
                     & (F.col("object_is_iri") != F.lit(isinstance(o, Lit))) for _, p, o in same]
            name = pattern[0][1:]
            held = (facts.where(reduce(Column.__or__, tests)).groupBy(F.col("subject").alias(name))
                         .agg(F.count(F.lit(1)).alias("_held")).where(F.col("_held") == len(same)).select(name))
            frames.append((held, [name]))
    return frames


def match_triples(facts: DataFrame, patterns: list[tuple], select: list[str] | None = None) -> DataFrame:
    """Variable bindings that satisfy every pattern, multiplicity kept.

    ``facts`` is a set of distinct facts.  A pattern term is a variable
    (``"?name"``), an IRI (plain text) or a literal (``Lit``).  Each pattern
    is one filtered scan, and all checks of one subject for given facts are
    one; scans are joined on the variables they share, the
    earliest pattern that shares one next, so selective patterns should come
    first.  Patterns that no shared variables connect are rejected, because
    their solutions would be all pairs.
    """
    result, bound = None, []
    waiting = _merge_checks(facts, patterns)
    while waiting:
        at = next((k for k, (_, names) in enumerate(waiting) if result is None or set(names) & set(bound)), None)
        if at is None:
            raise ValueError(f"no shared variable connects {[n for _, n in waiting]} with {bound}")
        frame, names = waiting.pop(at)
        if result is None:
            result, bound = frame, names
            continue
        shared = [n for n in names if n in bound]
        result = result.join(frame, shared, "inner")
        bound += [n for n in names if n not in bound]
    cols = [v.lstrip("?") for v in select] if select else bound
    return result.select(*cols)


def ontology_terms(ontology: str) -> dict[str, str]:
    names = ["Customer", "Invoice", "Transaction", "SupportTicket", "Active", "hasName", "hasStatus",
             "hasInvoice", "amount", "isPaid", "raisedBy", "openedAt", "paidBy",
             "transactionStatus", "occurredAt"]
    return {n: ontology + n for n in names}


def active_customers(facts: DataFrame, ontology: str = DEFAULT_ONTOLOGY) -> DataFrame:
    """Customers whose status is the ``Active`` IRI, with their names."""
    o = ontology_terms(ontology)
    return match_triples(facts, [
        ("?customer", o["hasStatus"], o["Active"]),
        ("?customer", RDF_TYPE, o["Customer"]),
        ("?customer", o["hasName"], "?name"),
    ], ["customer", "name"]).distinct()


def customer_invoices(facts: DataFrame, ontology: str = DEFAULT_ONTOLOGY) -> DataFrame:
    """Customers, names, invoices and amounts, sorted by customer name."""
    o = ontology_terms(ontology)
    return match_triples(facts, [
        ("?customer", o["hasInvoice"], "?invoice"),
        ("?customer", RDF_TYPE, o["Customer"]),
        ("?customer", o["hasName"], "?customerName"),
        ("?invoice", o["amount"], "?amount"),
    ], ["customer", "customerName", "invoice", "amount"]).orderBy(
        "customerName", "customer", "invoice", "amount")


def unpaid_invoices(facts: DataFrame, ontology: str = DEFAULT_ONTOLOGY) -> DataFrame:
    """Active customers and their unpaid invoices."""
    o = ontology_terms(ontology)
    return match_triples(facts, [
        ("?invoice", o["isPaid"], Lit("false")),
        ("?customer", o["hasInvoice"], "?invoice"),
        ("?customer", o["hasStatus"], o["Active"]),
        ("?customer", RDF_TYPE, o["Customer"]),
    ], ["customer", "invoice"]).distinct()


def _in_window(when: Column, now, days: int) -> Column:
    t = F.try_to_timestamp(F.trim(when))
    end = to_instant(now)
    return (t >= ts_lit(end - _dt.timedelta(days=days))) & (t <= ts_lit(end))


def at_risk_customers(facts: DataFrame, now, ontology: str = DEFAULT_ONTOLOGY, days: int = 30,
                      min_tickets: int = 3) -> DataFrame:
    """Customers with at least ``min_tickets`` support tickets and a failed
    payment in the last ``days`` days, counting distinct IRIs."""
    o = ontology_terms(ontology)
    tickets = (match_triples(facts, [
        ("?t", RDF_TYPE, o["SupportTicket"]), ("?t", o["raisedBy"], "?c"), ("?t", o["openedAt"], "?when"),
    ]).where(_in_window(F.col("when"), now, days))
      .groupBy("c").agg(F.count_distinct("t").alias("tickets")))
    failed = (match_triples(facts, [
        ("?x", o["transactionStatus"], Lit("failed")), ("?x", RDF_TYPE, o["Transaction"]),
        ("?x", o["paidBy"], "?c"), ("?x", o["occurredAt"], "?when"),
    ]).where(_in_window(F.col("when"), now, days))
      .groupBy("c").agg(F.count_distinct("x").alias("failed_payments")))
    return (tickets.where(F.col("tickets") >= min_tickets).join(failed, "c")
                   .select(F.col("c").alias("customer"), "tickets", "failed_payments"))


def typed_subjects(facts: DataFrame) -> DataFrame:
    """``(subject, class_iri)`` from the type triples."""
    return facts.where(F.col("predicate") == RDF_TYPE).select(
        "subject", F.col("object").alias("class_iri")).distinct()


def entity_profile(triples: DataFrame, ontology: str = DEFAULT_ONTOLOGY,
                   entity_class: str = "Customer") -> DataFrame:
    """Every fact about each entity of a class, with the sources asserting
    it and when it was first ingested."""
    members = triples.where((F.col("predicate") == RDF_TYPE) & F.col("object_is_iri")
                            & (F.col("object") == F.lit(ontology + entity_class))).select(
        "subject").distinct()
    return (triples.join(members, "subject", "left_semi")
                   .groupBy(*FACT)
                   .agg(F.array_sort(F.collect_set("source")).alias("sources"),
                        F.min("ingested_at").alias("first_ingested_at")))


def triple_catalog(facts: DataFrame) -> DataFrame:
    """Per class and predicate: distinct triples and distinct subjects.
    A subject without a type counts under a null class."""
    classes = typed_subjects(facts)
    return (facts.join(classes, "subject", "left")
                 .groupBy("class_iri", "predicate")
                 .agg(F.count(F.lit(1)).alias("triples"),
                      F.count_distinct("subject").alias("subjects")))


# Shop ontology: class names, and per property its domain class and the
# kind of object it takes.
ONTOLOGY_CLASSES = ["Customer", "Invoice", "Transaction"]
ONTOLOGY_PROPERTIES = [
    ("hasName", "Customer", "string"),
    ("hasStatus", "Customer", "string"),
    ("hasInvoice", "Customer", "Invoice"),
    ("amount", "Invoice", "decimal"),
    ("isPaid", "Invoice", "boolean"),
]
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def has_malformed_iri() -> Column:
    """Whether a fact's subject or IRI object holds white space or lacks ``#``."""
    def malformed(c: Column) -> Column:
        return c.rlike(r"\s") | ~c.contains("#")

    return malformed(F.col("subject")) | (F.col("object_is_iri") & malformed(F.col("object")))


def check_ontology(facts: DataFrame, ontology: str = DEFAULT_ONTOLOGY) -> DataFrame:
    """One row per (fact, issue): ``malformed_iri``, ``unknown_class``,
    ``unknown_predicate``, ``domain_violation`` or ``range_violation``.

    The ontology is a five-row table joined by broadcast; domain and range
    classes come from the type triples, joined on (subject, class).
    """
    spark = facts.sparkSession
    props = spark.createDataFrame(
        [(ontology + p, ontology + d, r) for p, d, r in ONTOLOGY_PROPERTIES],
        "predicate string, domain string, range_kind string")
    classes = [ontology + c for c in ONTOLOGY_CLASSES]
    typed = typed_subjects(facts).withColumn("_typed", F.lit(True))

    issues = []
    issues.append(facts.where(has_malformed_iri())
                       .withColumn("issue", F.lit("malformed_iri")))
    issues.append(facts.where((F.col("predicate") == RDF_TYPE) & ~F.col("object").isin(*classes))
                       .withColumn("issue", F.lit("unknown_class")))
    known = [RDF_TYPE, OWL_SAME_AS] + [ontology + p for p, _, _ in ONTOLOGY_PROPERTIES]
    issues.append(facts.where(~F.col("predicate").isin(*known))
                       .withColumn("issue", F.lit("unknown_predicate")))
    with_prop = facts.join(F.broadcast(props), "predicate")
    domain = (with_prop.join(typed.withColumnRenamed("class_iri", "domain"), ["subject", "domain"], "left")
                       .where(F.col("_typed").isNull()).select(*FACT)
                       .withColumn("issue", F.lit("domain_violation")))
    issues.append(domain)
    kind, text = F.col("range_kind"), ~F.col("object_is_iri")
    bad_text = (F.when(kind == "string", ~text)
                 .when(kind == "decimal", ~(text & F.col("object").rlike(DECIMAL_TEXT)))
                 .when(kind == "boolean", ~(text & F.col("object").isin("true", "false"))))
    invoices = typed.where(F.col("class_iri") == F.lit(ontology + "Invoice")).select(F.col("subject").alias("object"))
    linked = with_prop.where(kind == "Invoice")  # only these objects need a class of their own
    for bad in (with_prop.where(bad_text), linked.where(text), linked.where(~text).join(invoices, "object", "left_anti")):
        issues.append(bad.select(*FACT).withColumn("issue", F.lit("range_violation")))
    out = issues[0].select(*FACT, "issue")
    for part in issues[1:]:
        out = out.unionByName(part.select(*FACT, "issue"))
    return out.distinct()


def unify_same_as(facts: DataFrame) -> DataFrame:
    """Rewrite facts so that IRIs joined by ``owl:sameAs`` links (symmetric and
    transitive) become the smallest IRI of their group.

    The groups are the connected components of the link graph; the link
    facts themselves are dropped, and subjects and IRI objects of the other
    facts are replaced through two joins with the group table; literals are
    not joined.
    """
    from lakeworks.operators.graph import connected_components
    is_link = (F.col("predicate") == OWL_SAME_AS) & F.col("object_is_iri")
    links = facts.where(is_link).select(F.col("subject").alias("src"), F.col("object").alias("dst"))
    canon = connected_components(links)
    others = facts.where(~is_link)
    subj = canon.select(F.col("vertex_id").alias("subject"), F.col("component_id").alias("_s"))
    obj = canon.select(F.col("vertex_id").alias("object"), F.col("component_id").alias("_o"))
    renamed = others.join(subj, "subject", "left").withColumn("subject", F.coalesce("_s", "subject")).drop("_s")
    linked = renamed.where("object_is_iri").join(obj, "object", "left").withColumn("object", F.coalesce("_o", "object"))
    rewritten = linked.select(*FACT).unionByName(renamed.where("not object_is_iri").select(*FACT))
    return rewritten.distinct()
