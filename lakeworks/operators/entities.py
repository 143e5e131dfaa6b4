"""Entity resolution: classifying change records, minting hashed IRIs,
matching records to existing entities and reconciling identifiers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import ts_lit
from lakeworks.functions.iri import NULL_MATCH_TEXT, hash16, map_key_text, mint_iri, normalize_text

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
OWL_SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
DEFAULT_BASE_IRI = "https://company.com"


@dataclass(frozen=True)
class EntityRules:
    """How records become entities.

    ``topics`` maps exact topic names to entity types; ``contains`` lists
    case-insensitive topic substrings tried in order when no exact rule
    applies; ``key_fields`` names each type's key fields, ``None`` meaning
    all fields of the record in record order.
    """
    topics: dict[str, str] = field(default_factory=lambda: {
        "postgres.public.customers": "customer",
        "salesforce.accounts": "customer",
        "stripe.customers": "customer",
        "stripe.invoices": "invoice",
        "stripe.transactions": "transaction",
    })
    contains: tuple[tuple[str, str], ...] = (
        ("customer", "customer"), ("account", "customer"), ("invoice", "invoice"),
        ("transaction", "transaction"), ("order", "order"))
    key_fields: dict[str, tuple[str, ...] | None] = field(default_factory=lambda: {
        "customer": ("email", "domain"),
        "invoice": ("invoice_id", "source"),
        "transaction": ("transaction_id", "source"),
        "order": None,
    })

    def __post_init__(self):
        for etype, keys in self.key_fields.items():
            if keys is not None and len(keys) == 0:
                raise ValueError(f"entity type {etype!r} has an empty key field list")

    @property
    def entity_types(self) -> list[str]:
        return sorted({*self.topics.values(), *(etype for _, etype in self.contains)})


DEFAULT_RULES = EntityRules()


def classify_topics(topic: Column, rules: EntityRules = DEFAULT_RULES) -> Column:
    """Entity type of a topic: an exact rule first, then the first matching
    case-insensitive substring; null when nothing applies."""
    lowered = F.lower(topic)
    expr = None
    for name, etype in rules.topics.items():
        cond = topic == F.lit(name)
        expr = F.when(cond, F.lit(etype)) if expr is None else expr.when(cond, F.lit(etype))
    for needle, etype in rules.contains:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(etype)) if expr is None else expr.when(cond, F.lit(etype))
    return expr


def key_field_array(entity_type: Column, record: Column, rules: EntityRules = DEFAULT_RULES) -> Column:
    """Names of the key fields of each record's type, as an array column."""
    expr = None
    for etype, keys in rules.key_fields.items():
        names = F.map_keys(record) if keys is None else F.array(*[F.lit(k) for k in keys])
        cond = entity_type == F.lit(etype)
        expr = F.when(cond, names) if expr is None else expr.when(cond, names)
    return expr


def parse_after(value: Column) -> Column:
    """The ``after`` image of a change envelope as a map of JSON values."""
    return F.from_json(value, "struct<after: map<string, variant>>").getField("after")


def as_text_map(record: Column) -> Column:
    """A map of JSON values as text: numbers as written, ``true``/``false``,
    JSON null as a null entry."""
    return F.transform_values(record, lambda k, v: v.cast("string"))


def record_iri(entity_type: Column, after: Column, rules: EntityRules = DEFAULT_RULES,
               base_iri: str = DEFAULT_BASE_IRI) -> Column:
    """IRI of a record from the key fields of its text image."""
    fields = key_field_array(entity_type, after, rules)
    return F.concat(F.lit(base_iri.rstrip("/") + "/"), entity_type, F.lit("#"), hash16(map_key_text(after, fields)))


def enrich_entities(records: DataFrame, rules: EntityRules = DEFAULT_RULES,
                    base_iri: str = DEFAULT_BASE_IRI, now=None) -> DataFrame:
    """Classify change records and mint an IRI from each one's key fields.

    Records with a null, ``{}`` or unparseable value, a null or empty
    after-image (deletes) or an unclassified topic are dropped.  Output:
    ``offset, _source_topic, _kafka_key, _entity_type, iri, after``, the
    typed ``_after`` image, broker ``timestamp`` and ``_iri_minted_at``.
    """
    typed = records.withColumn("_after", parse_after(F.col("value")))
    kept = typed.where(F.col("value").isNotNull() & (F.size("_after") > 0)).withColumn(
        "_entity_type", classify_topics(F.col("topic"), rules)).where(
        F.col("_entity_type").isNotNull())
    after = as_text_map(F.col("_after"))
    iri = record_iri(F.col("_entity_type"), after, rules, base_iri)
    minted = ts_lit(now) if now is not None else F.current_timestamp()
    return kept.select(
        "offset", F.col("topic").alias("_source_topic"), F.col("key").alias("_kafka_key"),
        "_entity_type", iri.alias("iri"), after.alias("after"), "_after", "timestamp",
        minted.alias("_iri_minted_at"))


def match_key_value(present: Column, value: Column) -> Column:
    vtype = F.schema_of_variant(value)
    text = value.cast("string")
    return (F.when(~present, F.lit(""))
             .when(value.isNull() | (vtype == F.lit("VOID")), F.lit(NULL_MATCH_TEXT))
             .when(vtype == F.lit("STRING"), normalize_text(text))
             .when(vtype == F.lit("BOOLEAN"), F.when(text == "true", F.lit("True")).otherwise(
                 F.lit("False")))
             .otherwise(text))


def match_key(entity_type: Column, record: Column, rules: EntityRules = DEFAULT_RULES,
              with_type: bool = True) -> Column:
    """Match key of a typed record: its type and key fields joined with ``|``."""
    fields = key_field_array(entity_type, record, rules)
    parts = F.transform(fields, lambda f: match_key_value(F.map_contains_key(record, f),
                                                          F.element_at(record, f)))
    joined = F.array_join(parts, "|")
    return F.concat_ws("|", entity_type, joined) if with_type else joined


def column_match_key(values: list[Column]) -> Column:
    """Match key of table columns (all present): strings lower-cased and
    stripped, null ``None``."""
    return F.concat_ws("|", *[F.coalesce(normalize_text(v), F.lit(NULL_MATCH_TEXT)) for v in values])


def mint_iris(df: DataFrame, entity_type: str, key_fields: list[str] | None = None,
              base_iri: str = DEFAULT_BASE_IRI, column: str = "iri") -> DataFrame:
    """Add an IRI minted from table columns; the key fields default to the
    column names in sorted order."""
    keys = list(key_fields) if key_fields is not None else sorted(df.columns)
    return df.withColumn(column, mint_iri([F.col(k) for k in keys], entity_type, base_iri))


def resolve_entities(new: DataFrame, existing: DataFrame, new_key: Column, existing_key: Column,
                     order_column: str = "iri") -> DataFrame:
    """IRI of the first existing record (by ``order_column``) with the same
    match key, or null; ``is_new`` when none matches.

    The existing side is reduced to one row per key before the join, so a
    key shared by many records (all-null keys, a wholesale account) never
    fans out.
    """
    best = (existing.withColumn("_mk", existing_key).groupBy("_mk")
                    .agg(F.min(order_column).alias("resolved_iri")))
    return (new.withColumn("_mk", new_key).join(best, "_mk", "left").drop("_mk")
               .withColumn("is_new", F.col("resolved_iri").isNull()))


def rekey_entities(df: DataFrame, old_keys: list[str], new_keys: list[str],
                   base_iri: str = DEFAULT_BASE_IRI, entity_type: str = "customer",
                   new_version: str = "v2") -> DataFrame:
    """IRIs under a new key version and distinct ``owl:sameAs`` links from old to new."""
    old = mint_iri([F.col(k) for k in old_keys], entity_type, base_iri)
    new = mint_iri([F.col(k) for k in new_keys], f"{entity_type}/{new_version}", base_iri)
    return (df.select(old.alias("subject"), F.lit(OWL_SAME_AS).alias("predicate"),
                      new.alias("object")).distinct())


def iri_collision_report(df: DataFrame) -> DataFrame:
    """Per entity type: records, distinct IRIs, records whose IRI is held by
    another record too, and their share."""
    per_iri = df.groupBy("_entity_type", "iri").agg(F.count(F.lit(1)).alias("n"))
    return (per_iri.groupBy("_entity_type")
                   .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_iris"),
                        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias(
                            "shared_records"))
                   .select(F.col("_entity_type").alias("entity_type"), "records", "distinct_iris",
                           "shared_records",
                           (F.col("shared_records") / F.col("records")).alias("shared_share")))


def customer_iri(email: Column, domain: Column, base_iri: str) -> Column:
    """Customer IRI from e-mail and domain columns, both always present."""
    return mint_iri([email, domain], "customer", base_iri)

