"""Strict parsing of JSON strings that may be truncated or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from reelyard.functions.columns import as_column, bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse JSON into a variant, or null unless the entire string is valid. Duplicate keys keep the last value.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in an array with
    its own hash as a sentinel, which the text itself cannot contain. It is valid only if the sentinel is parsed as
    the second element.

    The variant parser rejects duplicate keys unless the session allows them. Such documents are instead parsed level
    by level to the depth of ``schema``, a DDL struct type of the fields to be read, with variants as leaves.
    """
    text, sentinel = as_column(text), F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))

    def unwrap_if_valid(arr: Column) -> Column:
        return F.when(
            F.try_variant_get(arr, "$[1]", "string") == sentinel,
            F.try_variant_get(arr, "$[0]", "variant"),
        )

    is_valid = (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    fallback = F.to_variant_object(_parse_by_level(text, DataType.fromDDL(schema)))
    return F.coalesce(
        bind(F.try_parse_json(wrapped), unwrap_if_valid), F.when(is_valid, fallback)
    )


def _parse_by_level(text: Column, schema: DataType) -> Column:
    """Parse each nesting level separately so that a type mismatch does not affect sibling values."""
    if isinstance(schema, ArrayType):
        return F.transform(
            F.from_json(text, "array<string>"),
            lambda item: _parse_by_level(item, schema.elementType),
        )
    if isinstance(schema, MapType):
        raw_entries = F.map_entries(F.from_json(text, "map<string, string>"))

        def build_deduplicated_map(entries: Column) -> Column:
            deduped = F.filter(
                entries,
                lambda entry, i: F.array_position(entries["key"], entry["key"])
                == i + 1,
            )
            return F.transform_values(
                F.map_from_entries(deduped),
                lambda _, v: _parse_by_level(v, schema.valueType),
            )

        return bind(F.reverse(raw_entries), build_deduplicated_map)

    def parse_field(name: str, data_type: DataType) -> Column:
        is_leaf = isinstance(data_type, VariantType)
        value = F.from_json(text, f"`{name}` {'variant' if is_leaf else 'string'}")[
            name
        ]
        return (value if is_leaf else _parse_by_level(value, data_type)).alias(name)

    return F.struct(*[parse_field(field.name, field.dataType) for field in schema])


def json_field(document: Column | str, path: str, sql_type: str) -> Column:
    """Extract and cast the value at a path like ``results[0].id``, or null if it is missing or the JSON was invalid."""
    return F.try_variant_get(document, f"$.{path}", sql_type)


def strict_json_field(document: Column | str, path: str, sql_type: str) -> Column:
    """Like `json_field` without type coercion: ``"7"`` and ``7.5`` are not integers, and ``7`` is not a string."""
    return variant_if_type(json_field(document, path, "variant"), sql_type)


def variant_if_type(value: Column, sql_type: str) -> Column:
    """Return the variant's value if its type is exactly ``sql_type``, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )
