"""Expressions for parsing and serializing the records in published JSON documents."""

from erario.functions.text import sql_literal
from erario.schemas import RECORD, Schema

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_TEXT_FIELD = "|".join(
    f'"{name}":' for name, data_type in RECORD.items() if data_type == "STRING"
)
_NUMBER_FIELD = "|".join(
    f'"{name}":' for name, data_type in RECORD.items() if data_type == "DOUBLE"
)

# Matches the colon after any key, except a known, unescaped key whose value starts like its expected type or null.
_POSSIBLE_TYPE_MISMATCH = (
    rf':(?!(?=\s*+["n])(?<={_TEXT_FIELD})|(?<={_NUMBER_FIELD})\s*+[-0-9n])(?<=["\s]:)'
)


def parse_records(body: str) -> str:
    """Parse the body into an array of ``RECORD`` structs. Return null unless it is a JSON array of objects.

    Missing fields and fields of the wrong type become null. Spark's typed reader would coerce mismatched
    values instead, so bodies that may contain one fall back to slower VARIANT parsing.
    """
    typed_fields = ", ".join(
        f"'{name}', {_cast_variant(f'record.{name}', dtype)}"
        for name, dtype in RECORD.items()
    )
    variant_records = _parse_object_array(body, dict.fromkeys(RECORD, "VARIANT"))
    return f"""CASE WHEN {body} RLIKE {sql_literal(_POSSIBLE_TYPE_MISMATCH)}
        THEN transform({variant_records}, record -> named_struct({typed_fields}))
        ELSE {_parse_object_array(body, RECORD)} END"""


def split_records(body: str) -> str:
    """Split a JSON array into one JSON string per element, preserving all fields."""
    return f"from_json({body}, 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})"


def parse_mapping(body: str) -> str:
    """Parse the body into a map of strings. Return null unless it is a JSON object."""
    return f"from_json({body}, 'MAP<STRING, STRING>', {_STRICT_JSON_OPTIONS})"


def record_to_json() -> str:
    """Serialize a row's ``RECORD`` columns as a JSON object, with explicit nulls and whole amounts as integers."""
    fields = ", ".join(
        f"'{name}', {_format_amount(name) if dtype == 'DOUBLE' else name}"
        for name, dtype in RECORD.items()
    )
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"


def _format_amount(amount: str) -> str:
    """Cast whole amounts to integers to avoid scientific notation, such as 1.0E7 for ten million."""
    as_bigint = f"try_cast({amount} AS BIGINT)"
    return f"if({as_bigint} = {amount}, CAST({as_bigint} AS VARIANT), CAST({amount} AS VARIANT))"


def _parse_object_array(body: str, schema: Schema) -> str:
    # from_json accepts a single object as an array and ignores trailing text. Wrapping the body
    # as the first of exactly two nested arrays rejects both cases.
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in schema.items())
    pair = f"from_json(concat('[', {body}, ',[]]'), 'ARRAY<ARRAY<STRUCT<{fields_ddl}>>>', {_STRICT_JSON_OPTIONS})"
    is_valid = "size(pair) = 2 AND forall(pair[0], element -> element IS NOT NULL)"
    return f"transform(array({pair}), pair -> CASE WHEN {is_valid} THEN pair[0] END)[0]"


def _cast_variant(variant: str, dtype: str) -> str:
    type_pattern = "^STRING" if dtype == "STRING" else "^(BIGINT|DECIMAL|DOUBLE)"
    return f"CASE WHEN schema_of_variant({variant}) RLIKE '{type_pattern}' THEN CAST({variant} AS {dtype}) END"
