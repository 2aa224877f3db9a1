"""Decoding message values (bytes holding JSON) without Python.

Values are checked for UTF-8, parsed once into a VARIANT and read field by field with the
field's JSON type checked, so a number where text is expected gives NULL instead of being
converted, and one bad field never hides the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a click-topic message cannot become a click, in the order they are tested.
NO_VALUE, BAD_UTF8, BAD_JSON, NOT_OBJECT, NO_TIME = (
    "no_value", "bad_utf8", "bad_json", "not_object", "no_time")


def value_text(value: Column) -> Column:
    """The value bytes as text (no validation)."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for a NULL value)."""
    return F.is_valid_utf8(value.cast("string"))


# Characters JSON allows around a value.
JSON_SPACE = " \t\n\r"
# Stands after a value that is parsed as the first element of an array.
END_MARK = "end of value"


def parse_value(value: Column) -> Column:
    """VARIANT of the value when it is valid UTF-8 holding one complete JSON text, else NULL.

    The parser stops after the first JSON value, so the text is parsed as the first element of
    an array whose second one is a fixed mark. Anything else after the value moves the mark
    or breaks the array.
    """
    text = F.concat(F.lit("["), value.cast("string"), F.lit(f',"{END_MARK}"]'))
    v = F.when(is_utf8(value), F.try_parse_json(text))
    # Bound by a one-element transform, so that the text is parsed once for both elements.
    return F.transform(F.array(v), lambda parsed: F.when(
        F.try_variant_get(parsed, "$[1]", "string") == END_MARK,
        F.try_variant_get(parsed, "$[0]", "variant")))[0]


def starts_object(value: Column) -> Column:
    """True when the value text starts with '{' - together with a successful parse, a
    cheap test that the JSON is an object (no walk over the parsed document)."""
    return F.substring(F.ltrim(value.cast("string"), F.lit(JSON_SPACE)), 1, 1) == "{"


def json_kind(v: Column) -> Column:
    """JSON type name of a VARIANT: 'OBJECT<...>', 'ARRAY<...>', 'STRING', 'BIGINT', ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    return "$." + name if name.replace("_", "").isalnum() else "$['" + name.replace("'", "\\'") + "']"


def field(v: Column, name: str) -> Column:
    """The raw VARIANT of a top-level field; SQL NULL when the key is absent."""
    return F.try_variant_get(v, _path(name), "variant")


def has_field(v: Column, name: str) -> Column:
    """True when the object has the key, even with a JSON null value."""
    return field(v, name).isNotNull()


def string_field(v: Column, name: str) -> Column:
    """Text of a field holding a JSON string; NULL for any other type or when absent."""
    f = field(v, name)
    return F.when(json_kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def integer_field(v: Column, name: str) -> Column:
    """A field holding a JSON integer as BIGINT; NULL for strings, decimals and the rest."""
    f = field(v, name)
    return F.when(json_kind(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def boolean_field(v: Column, name: str) -> Column:
    """A JSON boolean, or the text 'true'/'false' in any case; else NULL."""
    f = field(v, name)
    kind = json_kind(f)
    text = F.lower(F.try_variant_get(f, "$", "string"))
    return (F.when(kind == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
            .when((kind == "STRING") & text.isin("true", "false"), text == F.lit("true")))


def json_text_field(v: Column, name: str) -> Column:
    """A field as compact JSON text (so 1, "1" and null stay distinct); NULL when absent."""
    return F.to_json(field(v, name))


def option_maps(v: Column, name: str = "option") -> Column:
    """A JSON array of objects as array<map<string,string>>.

    Each object key maps to its value as text: strings unquoted, numbers and booleans as
    written, arrays and objects as compact JSON, JSON null as NULL. A non-object element is
    NULL in its place; a field that is not an array gives NULL.
    """
    f = field(v, name)
    elements = F.try_variant_get(f, "$", "array<variant>")
    return F.when(json_kind(f).startswith("ARRAY"),
                  F.transform(elements, lambda e: F.try_variant_get(e, "$", "map<string,string>")))


def click_reject_reason(value: Column, v: Column, obj: Column | None = None) -> Column:
    """First reason a click-topic message is not a click, or NULL for a click. ``obj`` may
    supply an already computed object test for ``v``."""
    text_ok = is_utf8(value)
    obj = is_object(v) if obj is None else obj
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit(NO_VALUE))
            .when(~text_ok, F.lit(BAD_UTF8))
            .when(v.isNull(), F.lit(BAD_JSON))
            .when(~obj, F.lit(NOT_OBJECT))
            .when(integer_field(v, "time_stamp").isNull(), F.lit(NO_TIME)))


def document_status(value: Column, v: Column, key: str = "_id", obj: Column | None = None) -> Column:
    """'ok', or the first of 'bad_utf8', 'bad_json', 'not_object', 'no_id' that applies."""
    obj = is_object(v) if obj is None else obj
    return (F.when(value.isNotNull() & ~F.coalesce(is_utf8(value), F.lit(True)), F.lit("bad_utf8"))
            .when(v.isNull(), F.lit("bad_json"))
            .when(~obj, F.lit("not_object"))
            .when(~has_field(v, key), F.lit("no_id"))
            .otherwise(F.lit("ok")))
