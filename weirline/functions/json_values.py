"""Strict, typed parsing of JSON messages using Spark's built-in parser.

By default, ``from_json`` coerces any value to a string, accepts non-standard JSON, and ignores
trailing content after the first value. This module requires a message to be valid UTF-8 containing
exactly one JSON value, and each field to match the requested type exactly: ``"12"`` and ``12.0``
are not integers, and ``12`` is not a string.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.binary import strict_text
from weirline.functions.evaluation import let, once

IS_OBJECT = "is_object"

# Maps the first three letters of a variant type name to its JSON type.
_JSON_TYPE_BY_VARIANT_PREFIX = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}
# Maps the first character of a JSON value to its type, for all types except numbers.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Parse strings as variants first to preserve the original JSON type.
_PARSE_TYPE_OVERRIDES = {"string": "variant", "array<string>": "array<variant>"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}
# Each payload is wrapped in an array ending in a sentinel object, whose key is random to avoid
# collisions. Trailing content then either makes the array invalid or displaces the sentinel.
_SENTINEL_KEY = f"_{uuid.uuid4().hex}"


class JsonField(NamedTuple):
    """A dotted path of simple identifiers, such as ``tags.host_ip``, and its expected Spark type.

    The type is a numeric type, ``string``, ``array<string>``, ``variant`` or a map of variants.
    """

    path: str
    type: str


def decode_json_fields(
    df: DataFrame, source_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Parse the JSON object in binary ``source_col``, adding ``IS_OBJECT`` and a column per field.

    Missing fields and type mismatches yield null. Each row is parsed once, and fields that were
    not requested are skipped.
    """
    # JSON allows duplicate keys. With this setting, the last value is kept.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    data = F.col(source_col)
    wrapped = F.when(
        _opening(data) == "{", _wrap_with_sentinel(data, f'{{"{_SENTINEL_KEY}":', "}")
    )
    schema = _layout([*fields.values(), JsonField(_SENTINEL_KEY, "boolean")])
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<{schema}>, _flawed string",
        _STRICT_JSON_OPTIONS,
    )
    payload, sentinel = (F.get(f"_parsed.{_SENTINEL_KEY}", index) for index in (0, 1))
    # Both type mismatches and syntax errors mark a record as corrupt. Reparse to tell them apart.
    is_valid = F.isnull("_parsed._flawed") | F.try_parse_json(wrapped).isNotNull()
    content = F.when(sentinel[_SENTINEL_KEY], F.when(is_valid, payload))
    field_cols = (
        _convert_to_type(F.col(f"_content.{path}"), data_type).alias(name)
        for name, (path, data_type) in fields.items()
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("_content", once(content))
        .withColumn(
            "_decoded",
            once(F.struct(F.isnotnull("_content").alias(IS_OBJECT), *field_cols)),
        )
        .select(*df.columns, "_decoded.*")
    )


def json_kind(data: Column, names: Column | None = None) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null.

    Invalid JSON yields SQL null. If the result of ``json_field_names`` is already available, pass
    it as ``names`` to avoid parsing an object twice.
    """
    first_char = _opening(data)
    names = json_field_names(data) if names is None else names
    is_valid = F.when(first_char == "{", names.isNotNull()).otherwise(
        F.try_variant_get(
            F.try_parse_json(_wrap_with_sentinel(data)),
            f"$[1].{_SENTINEL_KEY}",
            "boolean",
        )
    )
    return F.when(
        is_valid,
        F.coalesce(_map_lookup(_JSON_TYPE_BY_FIRST_CHAR, first_char), F.lit("number")),
    )


def json_field_names(data: Column) -> Column:
    """Return the distinct field names in code point order, or null if not a JSON object."""

    def extract_field_names(parsed: Column) -> Column:
        payload_keys, sentinel_keys = (
            F.map_keys(F.get(parsed[_SENTINEL_KEY], index)) for index in (0, 1)
        )
        is_valid = parsed["_flawed"].isNull() & F.array_contains(
            sentinel_keys, _SENTINEL_KEY
        )
        return F.when(is_valid, F.sort_array(F.array_distinct(payload_keys)))

    wrapped = F.when(
        _opening(data) == "{", _wrap_with_sentinel(data, f'{{"{_SENTINEL_KEY}":', "}")
    )
    schema = f"{_SENTINEL_KEY} array<map<string, string>>, _flawed string"
    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_field_names)


def variant_json_type(value: Column) -> Column:
    """Return a variant's JSON type name: object, array, string, number, boolean or null."""
    return _map_lookup(_JSON_TYPE_BY_VARIANT_PREFIX, _variant_type(value))


def variant_integer(value: Column) -> Column:
    """Cast a variant to bigint; null unless it is a 64-bit integer with no fraction or exponent."""
    return F.when(_variant_type(value) == "BIG", value.cast("bigint"))


def variant_number(value: Column) -> Column:
    """Cast any numeric variant to double, returning null for other types."""
    return F.when(variant_json_type(value) == "number", value.cast("double"))


def _variant_string(value: Column) -> Column:
    return F.when(_variant_type(value) == "STR", value.cast("string"))


def _variant_type(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)


def _convert_to_type(value: Column, data_type: str) -> Column:
    if data_type == "array<string>":
        return F.transform(value, _variant_string)
    if data_type.startswith("map"):
        # Parsed maps retain duplicate keys. Deduplicate via a variant, which keeps the last value.
        has_duplicates = F.size(F.array_distinct(F.map_keys(value))) < F.size(value)
        return F.when(
            has_duplicates, F.parse_json(F.to_json(value)).cast(data_type)
        ).otherwise(value)
    return _variant_string(value) if data_type == "string" else value


def _layout(fields: Iterable[JsonField]) -> str:
    """Build the struct type string for the fields, nested according to their dotted paths."""
    field_types, nested_fields = {}, defaultdict(list)
    for path, data_type in fields:
        name, _, subpath = path.partition(".")
        if subpath:
            nested_fields[name].append(JsonField(subpath, data_type))
        else:
            field_types[name] = _PARSE_TYPE_OVERRIDES.get(data_type, data_type)
    field_types |= {name: _layout(children) for name, children in nested_fields.items()}
    return f"struct<{', '.join(f'{name} {data_type}' for name, data_type in field_types.items())}>"


def _wrap_with_sentinel(data: Column, prefix: str = "", suffix: str = "") -> Column:
    return F.concat(
        F.lit(f"{prefix}["),
        strict_text(data),
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]{suffix}'),
    )


def _opening(data: Column) -> Column:
    return F.substring(F.ltrim(data.cast("string"), F.lit(" \t\r\n")), 1, 1)


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)
