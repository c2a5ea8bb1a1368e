"""JSON parsing with strict syntax validation and per-value type checks.

Spark's parser ignores trailing content after the first value, coerces any value to a string, and drops a whole array
if one element has the wrong type. Here the input must be exactly one valid JSON value. Leaf values are parsed as
VARIANT, which preserves their JSON type, so a type mismatch nulls only the affected value.
"""

from functools import cache, partial

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    VarcharType,
    VariantType,
)

from wattgale.functions.numbers import finite

# Marker types for schemas. NUMERIC_TEXT_TYPE accepts a JSON string or number and reads it as a STRING.
# SKIPPED_TYPE accepts any value, for values that are only counted.
NUMERIC_TEXT_TYPE = "VARCHAR(1)"
SKIPPED_TYPE = "VOID"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_PLAIN_DECIMAL_FORMAT = f"0.{'#' * 340}"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _variant_leaf_schema(kind: DataType, extra_fields: tuple[str, ...] = ()) -> str:
    """Return the DDL for `kind` with VARIANT leaves and with `extra_fields` appended to its outermost struct."""
    match kind:
        case StructType():
            return f"STRUCT<{', '.join([*(f'`{field.name}`: {_variant_leaf_schema(field.dataType)}' for field in kind), *extra_fields])}>"
        case ArrayType():
            return f"ARRAY<{_variant_leaf_schema(kind.elementType, extra_fields)}>"
        case MapType():
            return f"MAP<STRING, {_variant_leaf_schema(kind.valueType)}>"
    return "STRING" if kind == NullType() else "VARIANT"


def _cast_leaves(value: str, kind: DataType, depth: int = 0) -> str:
    """Cast a value of type `_variant_leaf_schema(kind)` to `kind`, nulling leaves that have the wrong JSON type."""
    element = f"part{depth}"
    json_type = f"schema_of_variant({value})"
    match kind:
        case StructType():
            fields = (
                f"'{field.name}', {_cast_leaves(f'{value}.`{field.name}`', field.dataType, depth)}"
                for field in kind
            )
            return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
        case ArrayType():
            return f"transform({value}, {element} -> {_cast_leaves(element, kind.elementType, depth + 1)})"
        case MapType():
            return f"transform_values({value}, (key{depth}, {element}) -> {_cast_leaves(element, kind.valueType, depth + 1)})"
        case StringType():
            return f"if({json_type} = 'STRING', string({value}), NULL)"
        case IntegralType():
            return f"if({json_type} = 'BIGINT', try_cast({value} AS {kind.simpleString()}), NULL)"
        case FractionalType():
            return f"if({json_type} IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS {kind.simpleString()}))"
        case VarcharType():
            number = _cast_leaves(value, DoubleType())
            formatted = f"if({finite(number)}, format_number({number}, '{_PLAIN_DECIMAL_FORMAT}'), NULL)"
            return f"if({json_type} RLIKE '^(STRING|BIGINT|DECIMAL)', try_cast({value} AS STRING), {formatted})"
        case VariantType() | NullType():
            return value
    raise ValueError(f"JSON has no values of type {kind.simpleString()}")


def _restore_key_order(value: str, text: str, kind: DataType, depth: int = 0) -> str:
    """Reorder the map entries in `value` to match the source JSON text, because VARIANT sorts keys."""
    if "map<" not in kind.simpleString():
        return value
    key = f"key{depth}"
    element = f"part{depth}"
    element_json = f"piece{depth}"
    recurse = partial(_restore_key_order, depth=depth + 1)
    match kind:
        case ArrayType():
            item = recurse(element, element_json, kind.elementType)
            ordered = f"zip_with({value}, from_json({text}, 'ARRAY<STRING>'), ({element}, {element_json}) -> {item})"
        case MapType():
            entry = recurse(f"{value}[{key}]", element_json, kind.valueType)
            ordered = f"transform_values(from_json({text}, 'MAP<STRING, STRING>'), ({key}, {element_json}) -> {entry})"
        case _:
            field_json = {
                name: f"from_json({text}, '`{name}` STRING').`{name}`"
                for name in kind.names
            }
            fields = (
                f"'{name}', {recurse(f'{value}.`{name}`', field_json[name], kind[name].dataType)}"
                for name in field_json
            )
            ordered = f"named_struct({', '.join(fields)})"
    return f"if({value} IS NULL, NULL, {ordered})"


def _parse_with_sentinels(
    text: str, sentinel_format: str, ddl: str, digest_accessor: str
) -> str:
    """Parse `text` as exactly one JSON value of type `ddl`, or return null.

    The text is parsed as the middle element of a three-element array. The outer two are sentinels holding the text's
    own digest, which it cannot forge, so input that closes the array early or adds elements is detected.
    """
    sentinel = f"format_string('{sentinel_format}', digest)"
    wrapped = (
        f"""concat('{{"value":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    parsed = f"from_json({wrapped}, 'value ARRAY<{ddl}>, fault STRING', {_STRICT_JSON_OPTIONS})"
    sentinels_match = " AND ".join(
        f"{digest_accessor.format(f'get(parsed.value, {position})')} = digest"
        for position in (0, 2)
    )
    payload = f"if(parsed.fault IS NULL AND array_size(parsed.value) = 3 AND {sentinels_match}, parsed.value[1], NULL)"
    return _let("digest", f"sha1({text})", _let("parsed", parsed, payload))


def read_variant(variant: str, schema: str) -> str:
    """Cast a VARIANT to a struct, array or map. Undeclared fields are ignored and mistyped values become null."""
    data_type = DataType.fromDDL(schema)
    return _let(
        "shaped",
        f"try_cast({variant} AS {_variant_leaf_schema(data_type)})",
        _cast_leaves("shaped", data_type),
    )


@cache
def read_json(text: str, schema: str) -> str:
    """Parse `text` as a struct or array of structs; null unless it is exactly one valid JSON object or array.

    Undeclared fields are ignored. Mistyped values become null: `7` is not a STRING, `"7"` is not a number, and a
    string is never parsed as an object or array, whatever it contains. Input whose nesting matches the schema is
    validated and read in a single parse. Other input falls back to VARIANT parsing, which rejects duplicate keys.
    """
    data_type = DataType.fromDDL(schema)
    ddl = _variant_leaf_schema(data_type, ("seal: STRING",))
    sentinel_format = '{"seal":"%s"}'
    digest_accessor = "{}.seal"
    if isinstance(data_type, ArrayType):
        sentinel_format = f"[{sentinel_format}]"
        digest_accessor = "get({}, 0).seal"
    variant = f"""if({_parse_with_sentinels(text, '"%s"', "STRING", "{}")} IS NULL, NULL, try_parse_json({text}))"""
    fallback = _let(
        "sorted",
        read_variant(variant, schema),
        _restore_key_order("sorted", text, data_type),
    )
    result = f"if(declared IS NULL, {fallback}, {_cast_leaves('declared', data_type)})"
    return _let(
        "declared",
        _parse_with_sentinels(text, sentinel_format, ddl, digest_accessor),
        result,
    )
