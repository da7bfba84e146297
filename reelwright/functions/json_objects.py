"""Strict parsing and serialization of flat JSON objects."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    explode_outer,
    from_json,
    get,
    lit,
    positive,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse ``text`` into a struct of ``fields``, which maps names to bigint, double or string.

    Returns null unless the text is exactly one JSON object. Fields of the wrong JSON type are null.
    Plain ``from_json`` is more permissive in two ways. It coerces types, so fields are read as
    variants and type-checked. It also ignores content after the first value, so the text is wrapped
    in an array followed by a sentinel, which is the second element only if nothing is in between.
    """
    variant_fields = ", ".join(f"`{name}` variant" for name in fields)
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{variant_fields}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )

    def validate_and_unwrap(elements: Column) -> Column:
        record = get(elements, 0)
        typed_fields = [
            _cast_variant(record[name], data_type).alias(name)
            for name, data_type in fields.items()
        ]
        return when(
            record.isNotNull() & (get(elements, 1)["_seal"] == sentinel),
            struct(*typed_fields),
        )

    return transform(array(parsed), validate_and_unwrap)[0]


def parse_json_object_once(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Wrap :func:`parse_json_object` in a one-row generator for direct use in a ``select``.

    This prevents the optimizer from repeating the parse in every filter on a parsed field.
    """
    return explode_outer(array(parse_json_object(text, fields)))


def may_contain_words(text: Column | str, *words: str) -> Column:
    """Return a cheap prefilter that passes all JSON with any of these plain words, even escaped."""
    return reduce(or_, [contains(text, lit(word)) for word in (*words, "\\u")])


def to_json_object(**fields: Column) -> Column:
    """Serialize exactly these fields as a JSON object, including nulls."""
    values = [value.alias(name) for name, value in fields.items()]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return when(F.abs(number) < math.inf, positive(number))


def _cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, or null on a type mismatch. Any number matches double."""
    actual_type = schema_of_variant(value)
    type_matches = (
        actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        if data_type == "double"
        else actual_type == data_type.upper()
    )
    return when(type_matches, value.cast(data_type))
