"""Strict parsing of JSON string columns.

By default, Spark's parsers accept single quotes, ignore trailing text, coerce a single object to a
one-element array, and return partial results after an error. These helpers wrap the text as a field
of a small envelope object, which must parse completely and without errors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    decode,
    from_json,
    get_json_object,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def _wrap_in_envelope(text: Column | str) -> Column:
    return concat(lit('{"value":'), text, lit(',"closed":true}'))


def build_object_schema(field_paths: Iterable[str]) -> str:
    """Build a DDL struct schema with string leaf fields; `a.b` denotes field `b` of the elements of array `a`."""
    nested_paths: dict[str, list[str]] = {}
    for path in field_paths:
        name, _, subpath = path.partition(".")
        nested_paths.setdefault(name, []).extend([subpath] if subpath else [])
    fields = (
        (
            f"`{name}`: array<{build_object_schema(subpaths)}>"
            if subpaths
            else f"`{name}`: string"
        )
        for name, subpaths in nested_paths.items()
    )
    return f"struct<{', '.join(fields)}>"


def parse(text: Column | str, schema: str) -> Column:
    """Parse JSON with the given schema, returning null for malformed input or any type mismatch."""
    envelope = from_json(
        _wrap_in_envelope(text),
        f"value {schema}, closed boolean, failure string",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result through a one-element array; referencing `envelope` three times would parse it three times.
    return transform(
        array(envelope),
        lambda parsed: when(
            parsed["closed"] & parsed["failure"].isNull(), parsed["value"]
        ),
    )[0]


def parse_permissive(text: Column | str, schema: str) -> Column:
    """Like `parse`, but set values with mismatched types to null and preserve the rest.

    The fallback parser is slower and can't skip undeclared fields, so it runs only when `parse` returns null.
    """
    fallback = try_variant_get(
        try_parse_json(_wrap_in_envelope(text)), "$.value", schema
    )
    return coalesce(parse(text, schema), fallback)


def parse_array(text: Column | str, field_paths: Iterable[str]) -> Column:
    """Parse the given fields of each element of a JSON array. Return null if the text is not an array."""
    return parse_permissive(text, f"array<{build_object_schema(field_paths)}>")


def kind(text: Column, arrays: str | None = "array") -> Column:
    """Classify JSON text as `object`, `scalar`, `blank`, `malformed` or the `arrays` label. Nulls propagate."""
    first_char = left(btrim(text, lit(JSON_WHITESPACE)), lit(1))
    envelope_closed = from_json(
        _wrap_in_envelope(text), "closed boolean", _STRICT_JSON_OPTIONS
    )["closed"]
    return (
        when(text.isNull(), None)
        .when(
            envelope_closed.isNull(),
            when(first_char == "", "blank").otherwise("malformed"),
        )
        .when(first_char == "[", arrays)
        .when(first_char == "{", "object")
        .otherwise("scalar")
    )


def integer(text: Column, integer_type: str = "bigint") -> Column:
    """Cast ASCII digits with an optional minus sign to `integer_type`. Return null for other input or on overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(integer_type))


def distinct_integers(texts: Column) -> Column:
    """Parse an array of strings as integers, dropping invalid values and duplicates."""
    return array_distinct(array_compact(transform(texts, lambda text: integer(text))))


def canonical_field_json(
    document: Column, field_name: str, field_text: Column
) -> Column:
    """Return the canonical JSON for a field that was parsed from `document` as a string.

    Parsing as a string already normalises arrays, objects and numbers, but strips the quotes from
    string values. Restore them so that the string `"[]"` is never mistaken for an array.
    """
    quoted = get_json_object(concat(lit("["), document, lit("]")), f"$[*].{field_name}")
    is_string = document.rlike(rf'"{field_name}"\s*:\s*"') & quoted.startswith('"')
    return when(is_string, quoted).otherwise(field_text)


def canonical(text: Column) -> Column:
    """Normalise JSON whitespace and escapes for comparison, preserving key and element order.

    Invalid JSON is returned unchanged, so it never equals a valid JSON value.
    """
    return coalesce(
        canonical_field_json(_wrap_in_envelope(text), "value", parse(text, "string")),
        text,
    )


def unescape_surrogate_pairs(text: Column) -> Column:
    """Decode characters, such as emoji, that Spark's JSON writer needlessly escapes as UTF-16 surrogate pairs."""
    pair_pattern = r"\\u(D[89AB]..)\\u(D[C-F]..)"

    def decode_pair(token: Column) -> Column:
        character = decode(
            unhex(regexp_replace(token, pair_pattern, "$1$2")), "UTF-16BE"
        )
        return when(token.rlike(pair_pattern), character).otherwise(token)

    tokens = regexp_extract_all(text, lit(rf"{pair_pattern}|\\.?|[^\\]+"), 0)
    return when(
        text.rlike(pair_pattern), array_join(transform(tokens, decode_pair), "")
    ).otherwise(text)
