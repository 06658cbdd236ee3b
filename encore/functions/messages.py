"""Parsing topic messages into schemaless documents, and typed coercions.

A message value is accepted as a document when it is valid UTF-8 text that
holds one complete JSON object.  Parsing uses Spark's VARIANT type, so the
document keeps every key and nested value and no schema is imposed on the
wire format.  Field coercions follow the warehouse load rules: a missing
number takes a default, while an explicit JSON null or junk rejects the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a value fails to parse, in the order they are checked.
PARSE_NULL = "null"
PARSE_ENCODING = "encoding"
PARSE_SYNTAX = "syntax"
PARSE_SHAPE = "shape"

# Follows the message in the array it is parsed in; no message holds it.
END_MARK = "\u241e encore end of message \u241e"

# White space trimmed around numeric strings.
_WHITESPACE = " \t\n\r\f\u000b"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTION_TYPES = ("DOUBLE", "FLOAT")

# A string a Python-style int() accepts (surrounding white space allowed).
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A string a Python-style float() accepts, including inf and nan.
_FLOAT_TEXT = (
    r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity|nan))\s*$"
)


def message_text(value: Column) -> Column:
    """The message bytes read as text (validity is checked separately)."""
    return value.cast("string")


def parse_wrapped(text: Column) -> Column:
    """The text as the first element of a JSON array that ends with a mark; NULL when that is not valid JSON.

    The parser stops after one complete value.  Inside the array it has to
    read on to the mark, so text after a complete value is noticed.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def parse_variant(wrapped: Column) -> Column:
    """The one JSON value of ``parse_wrapped``; NULL when the text was not exactly one."""
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == END_MARK) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def as_object(variant: Column) -> Column:
    """The variant as ``map<string, variant>``; NULL unless it is an object."""
    return variant.try_cast("map<string,variant>")


def parse_reason(value: Column, text: Column, variant: Column, obj: Column) -> Column:
    """Why a message value is not a document, or NULL when it is one.

    ``null`` for a NULL value, ``encoding`` for bytes that are not UTF-8,
    ``syntax`` for text that is not exactly one complete JSON value (empty
    and truncated text included), ``shape`` for JSON that is not an object.
    """
    return (
        F.when(value.isNull(), F.lit(PARSE_NULL))
        .when(~F.is_valid_utf8(text), F.lit(PARSE_ENCODING))
        .when(variant.isNull(), F.lit(PARSE_SYNTAX))
        .when(obj.isNull(), F.lit(PARSE_SHAPE))
    )


def field(variant: Column, key: str) -> Column:
    """A top-level field as VARIANT: SQL NULL when absent, variant null when null."""
    return F.try_variant_get(variant, f"$.{key}", "variant")


def field_type(value: Column) -> Column:
    """The JSON type name of a variant field (``VOID`` for JSON null)."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, *_FRACTION_TYPES) | kind.startswith("DECIMAL")


def field_text(variant: Column, key: str) -> Column:
    """A field's string value; NULL when absent, null or not a string."""
    value = field(variant, key)
    return F.when(field_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def coerce_int_or_default(value: Column, default: int = 0) -> Column:
    """Integer coercion of a field with a default for a missing key.

    Absent gives ``default``; an integer stays; a fraction is truncated
    toward zero; true/false give 1/0; a string holding an integer (white
    space trimmed) gives that integer.  JSON null and anything else give
    NULL, which rejects the row.
    """
    kind = field_type(value)
    as_string = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull(), F.lit(default).cast("bigint"))
        .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("bigint"))
        .when(_is_number(kind), F.try_variant_get(value, "$", "bigint"))
        .when(
            (kind == "STRING") & as_string.rlike(_INT_TEXT),
            F.trim(as_string, F.lit(_WHITESPACE)).try_cast("bigint"),
        )
    )


def coerce_float_or_default(value: Column, default: float = 0.0) -> Column:
    """Float coercion of a field with a default for a missing key.

    Absent gives ``default``; a number gives its value; a numeric string
    (white space trimmed) gives its value; true/false give 1.0/0.0.  JSON
    null and anything else give NULL, which rejects the row.
    """
    kind = field_type(value)
    as_string = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull(), F.lit(default).cast("double"))
        .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("double"))
        .when(_is_number(kind), F.try_variant_get(value, "$", "double"))
        .when(
            (kind == "STRING") & as_string.rlike(_FLOAT_TEXT),
            F.trim(as_string, F.lit(_WHITESPACE)).try_cast("double"),
        )
    )


def is_json_number(value: Column) -> Column:
    """True when a variant field holds a JSON number (not a boolean)."""
    return value.isNotNull() & _is_number(field_type(value))


def with_keys_replaced(obj: Column, key: str, new_value: Column) -> Column:
    """JSON text of an object with ``key`` set to ``new_value`` (text).

    Every other key and nested value is kept as parsed.
    """
    kept = F.map_filter(obj, lambda k, _v: k != F.lit(key))
    added = F.create_map(F.lit(key), new_value.cast("variant"))
    return F.to_json(F.to_variant_object(F.map_concat(kept, added)))


def object_json(obj: Column) -> Column:
    """JSON text of a parsed object."""
    return F.to_json(F.to_variant_object(obj))
