"""Strict, type-aware JSON parsing.

Reading JSON with a plain schema coerces the number 3 to the string ``'3'``, accepts single
quotes and ignores trailing content. Validation has to detect these cases, so documents are
parsed into ``VARIANT`` values, which preserve the original JSON types.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cohortloom.functions.names import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _end_sentinel(text: Column) -> Column:
    """Return the digest of ``text`` as a sentinel, since the input cannot embed its own digest."""
    return md5(text)


def _wrap_with_sentinel(text: Column) -> Column:
    """Build ``[text, "<sentinel>"]``, forcing the parser to consume all of ``text``."""
    return concat(lit("["), text, lit(',"'), _end_sentinel(text), lit('"]'))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value."""
    values = from_json(_wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS)
    return get(values, 1).eqNullSafe(_end_sentinel(text)) & text.isNotNull()


def _parse_single_value(text: Column) -> Column:
    def unwrap(pair: Column) -> Column:
        is_complete = try_variant_get(pair, "$[1]", "string") == _end_sentinel(text)
        return when(is_complete, try_variant_get(pair, "$[0]", "variant"))

    # Passing the parsed pair through a lambda lets it be used twice but parsed once.
    return get(transform(array(try_parse_json(_wrap_with_sentinel(text))), unwrap), 0)


def parse_document(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``text`` into a variant; null unless it is exactly one valid JSON value.

    JSON allows duplicate keys but variants do not. An object with duplicate keys, or an array of
    such objects, is projected to ``fields``, keeping the last value for each key.
    """
    schema = ", ".join(f"{quoted(name)} VARIANT" for name in fields)

    def deduplicate_keys(value: Column) -> Column:
        return coalesce(to_json(from_json(value, schema)), lit("null"))

    elements = transform(from_json(text, "array<string>"), deduplicate_keys)
    array_json = concat(lit("["), array_join(elements, ","), lit("]"))
    deduped = coalesce(array_json, deduplicate_keys(text))
    return coalesce(
        _parse_single_value(text), when(is_json(text), try_parse_json(deduped))
    )


def starts_with_bracket(text: Column, bracket: Column | str) -> Column:
    """Check whether the first non-whitespace character of ``text`` is ``bracket``."""
    return btrim(text, lit(" \t\r\n")).startswith(bracket)


def get_variant_field(document: Column, name: str) -> Column:
    """Extract a field from a variant; null if it is missing or the variant is not an object."""
    return try_variant_get(document, f'$["{name}"]', "variant")


def as_string(value: Column) -> Column:
    """Extract a string from a variant; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a boolean from a variant; null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def variant_to_array(value: Column) -> Column:
    """Return the elements of a variant array; null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def count_elements(value: Column) -> Column:
    """Return the length of a variant array; null for any other type."""
    return array_size(variant_to_array(value))


def as_strings(value: Column) -> Column:
    """Return the string elements of a variant array, in order; null for non-arrays."""
    return array_compact(transform(variant_to_array(value), as_string))


def variant_to_string_structs(value: Column, fields: Sequence[str]) -> Column:
    """Convert a variant array to structs of the given string ``fields``; null for non-arrays."""

    def to_struct(element: Column) -> Column:
        return struct(
            *(
                as_string(get_variant_field(element, name)).alias(name)
                for name in fields
            )
        )

    return transform(variant_to_array(value), to_struct)
