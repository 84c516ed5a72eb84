"""Strict JSON parsing with lenient field access.

Input must be exactly one well-formed JSON value, but a nested value of the wrong type becomes null
without affecting other fields. Spark's parsers stop after the first value and ignore trailing content,
so the input is parsed as the first element of an array whose second element must be a sentinel.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyworks.functions.evaluation import let

_END_SENTINEL = "end-of-text-5c1f0b7e"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict(text: Column | str) -> Column:
    """Parse ``text`` as a variant, or return null unless it is exactly one well-formed JSON value."""
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    return let(
        wrapped,
        lambda pair: when(
            field(pair, "$[1]") == _END_SENTINEL, field(pair, "$[0]", "variant")
        ),
    )


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse ``text`` as a struct of the declared ``fields``, or return null unless it is exactly one JSON object.

    ``from_json`` is twice as fast as parsing via a variant, but one array element of the wrong type
    can null out the whole array. Its result is therefore used only when it reports no parse errors.

    The two code paths render numbers, arrays and objects differently as ``string``. If a leaf field's
    exact text matters, declare it as ``variant`` and read it with ``scalar_text``.
    """
    wrapped = from_json(
        concat(lit('{"pair":['), text, lit(f',{{"_end":"{_END_SENTINEL}"}}]}}')),
        f"struct<pair: array<struct<{fields}, _end: string>>, problem: string>",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "problem"},
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["problem"].isNull() & (
            get(parsed["pair"], 1)["_end"] == _END_SENTINEL
        )
        return when(is_valid, get(parsed["pair"], 0).dropFields("_end"))

    return coalesce(
        let(wrapped, unwrap_if_valid),
        field(parse_strict(text), "$", f"struct<{fields}>"),
    )


def scalar_text(value: Column | str) -> Column:
    """Cast a variant to a string, normalizing numbers (``12.0`` becomes ``12``). Arrays and objects return null."""
    return when(
        ~is_object(value) & field(value, "$", "array<variant>").isNull(),
        field(value, "$"),
    )


def field(document: Column | str, path: str, data_type: str = "string") -> Column:
    """Extract the value at ``path`` as ``data_type``, or null if it is missing or cannot be cast."""
    return try_variant_get(document, path, data_type)


def has_field(document: Column | str, path: str) -> Column:
    """Check whether ``path`` exists, even if it holds a JSON null."""
    return field(document, path, "variant").isNotNull()


def is_object(document: Column | str) -> Column:
    """Check whether a variant is a JSON object; false for null."""
    return field(document, "$", "struct<>").isNotNull()


def array_length(document: Column | str, path: str) -> Column:
    """Return the length of the array at ``path``, or 0 if there is no array."""
    return coalesce(array_size(field(document, path, "array<struct<>>")), lit(0))
