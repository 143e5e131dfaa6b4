"""Streaming enrichment of change records from several source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeworks.operators.entities import DEFAULT_BASE_IRI, DEFAULT_RULES, EntityRules, enrich_entities

ENRICHED_COLUMNS = ["offset", "_source_topic", "_kafka_key", "_entity_type", "iri", "after",
                    "_iri_minted_at"]


def stream_enrich_changes(stream: DataFrame, rules: EntityRules = DEFAULT_RULES,
                          base_iri: str = DEFAULT_BASE_IRI, now=None) -> DataFrame:
    """Enrich after-images from mixed topics with entity type and IRI.

    Stateless: empty payloads, deletes and unclassified topics are dropped,
    and each kept record carries its topic and message key.  Repeated
    deliveries are left to the sink (``jobs.stream_append_once``).
    """
    enriched = enrich_entities(stream, rules, base_iri, now)
    return enriched.select(*ENRICHED_COLUMNS)
