"""JSON helpers: reading envelopes as variants and rendering rows as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.functions.text import col_of, trim_of

# Options that render rows the way published messages expect them: timestamps
# in UTC cut to milliseconds with a literal Z, ISO dates, nulls omitted.
ROW_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


# Characters JSON allows around values.
_JSON_BLANKS = " \t\r\n"


def utf8_text(binary: Column | str) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD."""
    return F.call_function("make_valid_utf8", col_of(binary).cast("string"))


def is_valid_utf8(binary: Column | str) -> Column:
    return F.call_function("is_valid_utf8", col_of(binary).cast("string"))


def json_object_variant(text: Column | str) -> Column:
    """Parse text as one JSON object; null unless it is exactly one object.

    A JSON value is an object when its first non-blank character is ``{``;
    ``try_parse_json`` stops after the first complete value, so nothing may
    follow the object: either its closing brace is the text's first one, or the
    text is also valid as the only item of an array and as the value of a field.
    """
    text = col_of(text)
    parsed = F.call_function("try_parse_json", text)
    bare = trim_of(text, _JSON_BLANKS)
    braced = bare.startswith("{") & bare.endswith("}")
    # Most messages have no other closing brace than their last character.
    one_brace = ~F.substring(bare.cast("binary"), F.lit(1), F.octet_length(bare) - 1).cast("string").contains("}")
    inside = lambda before, after: F.call_function("try_parse_json", F.concat(F.lit(before), text, F.lit(after))).isNotNull()
    return F.when(braced & (one_brace | (inside("[", "]") & inside('{"k":', "}"))), parsed)


def variant_field_type(variant: Column, field: str) -> Column:
    """Type name of one top-level field (``STRING``, ``BIGINT``, ``VOID`` for JSON null...).

    Null when the field is absent.
    """
    return F.call_function("schema_of_variant", F.call_function("variant_get", variant, F.lit(f"$.{field}")))


def variant_string(variant: Column, field: str) -> Column:
    """A top-level field as text: a JSON string's content or a number's literal."""
    return F.call_function("try_variant_get", variant, F.lit(f"$.{field}"), F.lit("string"))


def rows_to_json(df: DataFrame) -> Column:
    """One compact JSON object per row, fields in column order, null fields omitted."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), ROW_JSON_OPTIONS)
