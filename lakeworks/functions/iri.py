"""Hashed entity identifiers (IRIs) and record match keys.

An IRI is ``{base}/{entity_type}#`` followed by the first 16 hex digits of
the SHA-256 of the record's key text.  The key text joins the chosen fields
with ``|``; each field is lower-cased and stripped of Unicode white space,
and a null field is written ``none``.  A field that is absent from the
record is skipped, so records without any key field all hash the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (those for which str.isspace()
# is true): ASCII tab to carriage return, the separators 0x1c-0x1f, space,
# NEL, no-break space, ogham space mark, U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
STRIP_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Text written for a null key field in IRIs, and in match keys.
NULL_IRI_TEXT = "none"
NULL_MATCH_TEXT = "None"


def strip_unicode(text: Column) -> Column:
    """Strip white space from both ends as Python's ``str.strip()`` does."""
    return F.btrim(text, F.lit(STRIP_CHARS))


def normalize_text(text: Column) -> Column:
    """Lower-case and strip a field's text."""
    return strip_unicode(F.lower(text))


def iri_key_part(value: Column) -> Column:
    return F.coalesce(normalize_text(value.cast("string")), F.lit(NULL_IRI_TEXT))


def key_text(values: list[Column]) -> Column:
    """Key text of present fields, in the given order."""
    if not values:
        return F.lit("")
    return F.concat_ws("|", *[iri_key_part(v) for v in values])


def hash16(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, 16)


def mint_iri(values: list[Column], entity_type: str | Column, base_iri: str) -> Column:
    """IRI from fields that are all present (columns of a table)."""
    etype = F.lit(entity_type) if isinstance(entity_type, str) else entity_type
    return F.concat(F.lit(base_iri.rstrip("/") + "/"), etype, F.lit("#"), hash16(key_text(values)))


def map_key_text(record: Column, fields: Column) -> Column:
    """Key text of a ``map<string,string>`` record over an array of field names.

    Fields missing from the map are skipped; fields present with a null
    value are written ``none``.
    """
    present = F.filter(fields, lambda f: F.map_contains_key(record, f))
    return F.array_join(
        F.transform(present, lambda f: F.coalesce(normalize_text(F.element_at(record, f)),
                                                  F.lit(NULL_IRI_TEXT))), "|")


def match_key_part(value: Column, present: Column | None = None) -> Column:
    """One match-key field: strings lower-cased and stripped, null as ``None``,
    absent as the empty text."""
    part = F.coalesce(normalize_text(value), F.lit(NULL_MATCH_TEXT))
    if present is None:
        return part
    return F.when(present, part).otherwise(F.lit(""))
