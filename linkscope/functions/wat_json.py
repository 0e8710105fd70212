"""Reading the WAT JSON envelope with Spark's VARIANT type.

Each payload is parsed once with ``try_parse_json``; the handful of fields the
jobs need are then looked up by path, which is cheap on the binary variant.
Type checks (is the envelope header an object, is ``WARC-Type`` a string, is
``Links`` an array of objects) follow the JSON tree exactly, the way a
presence-checking tree walk would, without a per-row Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payloads are parsed as the only element of an array; see parse_payload.
HEADER_PATH = '$[0].Envelope["WARC-Header-Metadata"]'
WARC_TYPE_PATH = HEADER_PATH + '["WARC-Type"]'
TARGET_URI_PATH = HEADER_PATH + '["WARC-Target-URI"]'
LINKS_PATH = '$[0].Envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["HTML-Metadata"].Links'

LINK_STRUCT = "struct<path: string, url: string, text: string>"
LINKS_TYPE = f"array<{LINK_STRUCT}>"

# A JSON document whose first significant character opens an object.
OBJECT_START = r"\A[ \t\n\r]*\{"

# Empty or only white space.
BLANK = r"\A[ \t\n\x0B\f\r\x1C-\x1F]*\z"

# Reject reasons, in the order they are tested.
REASONS = ("length", "json", "envelope", "source_url", "links")


def length_ok(payload: Column, content_length: Column) -> Column:
    """Declared Content-Length equals the payload's UTF-8 byte length."""
    return content_length == F.octet_length(payload)


def parse_payload(payload: Column) -> Column:
    """Parse a payload into a VARIANT; null when it is not valid JSON.

    The parser ignores what follows a complete value, so the payload is put in
    an array: text behind it then breaks the array, and a second document is a
    second element (see :func:`is_one_document`).
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))


def is_one_document(variant: Column) -> Column:
    """The parsed payload held one JSON value and nothing else."""
    return variant.isNotNull() & F.try_variant_get(variant, "$[1]", "variant").isNull()


def is_object_document(payload: Column, variant: Column) -> Column:
    """The payload is valid JSON and its top-level value is an object."""
    return is_one_document(variant) & payload.rlike(OBJECT_START)


def warc_type_is_string(variant: Column) -> Column:
    """``Envelope.WARC-Header-Metadata`` is an object holding a string ``WARC-Type``."""
    wt = F.try_variant_get(variant, WARC_TYPE_PATH, "variant")
    return F.coalesce(F.schema_of_variant(wt) == F.lit("STRING"), F.lit(False))


def warc_type(variant: Column) -> Column:
    return F.try_variant_get(variant, WARC_TYPE_PATH, "string")


def target_uri_is_string(variant: Column) -> Column:
    uri = F.try_variant_get(variant, TARGET_URI_PATH, "variant")
    return F.coalesce(F.schema_of_variant(uri) == F.lit("STRING"), F.lit(False))


def target_uri(variant: Column) -> Column:
    """Inner target URI as text; null when absent or JSON null."""
    return F.try_variant_get(variant, TARGET_URI_PATH, "string")


def links(variant: Column) -> Column:
    """The ``Links`` array as ``array<struct<path,url,text>>``.

    Fields come back as the string value, a number's JSON text, or null when
    absent or JSON null. A non-object element becomes a null element; a value
    that is not an array gives null.
    """
    return F.try_variant_get(variant, LINKS_PATH, LINKS_TYPE)


def links_present(variant: Column) -> Column:
    """``Links`` exists and is not JSON null."""
    raw = F.try_variant_get(variant, LINKS_PATH, "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def links_malformed(variant: Column, parsed_links: Column) -> Column:
    """``Links`` is present but is not an array whose elements are all objects."""
    return links_present(variant) & (
        parsed_links.isNull() | F.exists(parsed_links, lambda link: link.isNull())
    )


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK)
