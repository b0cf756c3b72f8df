"""Parse a change feed of raw JSON lines with much stricter validation than Spark's JSON reader.

Each line is parsed once, in the JVM, into a variant. Unlike `from_json`, this rejects duplicate field
names and non-standard syntax, and preserves the original JSON type of each value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from stratalog.functions.rows import (
    METADATA_COLUMNS,
    OPS,
    POSITION_COLUMNS,
    ColumnNames,
    SchemaMismatchError,
)

# Regex patterns for the type names that `schema_of_variant` returns for JSON values.
_NULL_TYPE = "VOID"
_NUMBER_TYPE_PATTERN = "BIGINT|DOUBLE|DECIMAL[(][0-9,]+[)]"
_LITERAL_TYPE_PATTERNS = {
    LongType(): "BIGINT",
    DoubleType(): _NUMBER_TYPE_PATTERN,
    StringType(): "STRING",
    BooleanType(): "BOOLEAN",
}
_JSON_TYPE_PATTERNS = {
    "null": _NULL_TYPE,
    "string": "STRING",
    "number": _NUMBER_TYPE_PATTERN,
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}
_SPARK_TO_JSON_TYPE = {
    "long": "number",
    "double": "number",
    "string": "string",
    "boolean": "boolean",
    "array": "array",
}


def _literal_pattern(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"ARRAY<({_NULL_TYPE}|{_literal_pattern(data_type.elementType)})>"
    if data_type not in _LITERAL_TYPE_PATTERNS:
        raise SchemaMismatchError(
            f"JSON has no exact form for {data_type.simpleString()}"
        )
    return _LITERAL_TYPE_PATTERNS[data_type]


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _variant_type(variant: str) -> str:
    return f"coalesce(schema_of_variant({variant}), '{_NULL_TYPE}')"


def _type_matches(type_name: str, pattern: str) -> str:
    return f"{type_name} RLIKE '(?s)^({pattern})$'"


def _parse_json_fields(lines: DataFrame) -> DataFrame:
    """Add `_fields`, a map from field name to variant, which is null unless the line is exactly one JSON object.

    The parser ignores trailing content after a complete value. To detect it, the line is wrapped in an
    array (`_pair`) with its own hash and accepted only if that hash is parsed as the second element.
    """
    pair_expr = "try_parse_json(concat('[', line, ',', xxhash64(line), ']'))"
    fields_expr = """CASE WHEN try_variant_get(_pair, '$[1]', 'bigint') = xxhash64(line)
                     THEN try_variant_get(_pair, '$[0]', 'map<string, variant>') END"""
    # Spark never inlines a generator's output, so downstream filters can't cause a line to be parsed again.
    for name, expr in (("_pair", pair_expr), ("_fields", fields_expr)):
        lines = lines.withColumn(name, F.expr(f"stack(1, {expr})"))
    return lines


def parse_feed(lines: DataFrame, schema: StructType, keys: ColumnNames) -> DataFrame:
    """Parse each `line` into the columns of the change log `schema`, or set its rejection `reason`.

    The reason is the first match among `malformed`, `bad_key` (a key or position column is missing or
    has the wrong type), `bad_op` and `bad_payload` (an unknown field, or a value of the wrong type).
    """
    field_exprs = {field.name: f"_fields[{_text(field.name)}]" for field in schema}

    def build_type_check(names: ColumnNames, pattern_suffix: str = "") -> str:
        patterns = {
            name: _literal_pattern(schema[name].dataType) + pattern_suffix
            for name in names
        }
        return (
            " AND ".join(
                _type_matches(_variant_type(field_exprs[name]), pattern)
                for name, pattern in patterns.items()
            )
            or "true"
        )

    payload_columns = [
        name for name in schema.names if name not in (*keys, *METADATA_COLUMNS)
    ]
    known_field_count = " + ".join(
        f"int({expr} IS NOT NULL)" for expr in field_exprs.values()
    )
    reason_expr = f"""CASE WHEN _fields IS NULL THEN 'malformed'
                      WHEN NOT ({build_type_check([*keys, *POSITION_COLUMNS])}) THEN 'bad_key'
                      WHEN coalesce(CAST({field_exprs["_op"]} AS string), '') NOT IN {OPS} THEN 'bad_op'
                      WHEN size(_fields) > {known_field_count} THEN 'bad_payload'
                      WHEN NOT ({build_type_check(payload_columns, f"|{_NULL_TYPE}")}) THEN 'bad_payload' END"""
    change_expr = f"try_variant_get(_pair, '$[0]', {_text(schema.toDDL())})"
    return (
        _parse_json_fields(lines)
        .withColumn("reason", F.expr(reason_expr))
        .withColumn("_change", F.expr(f"IF(reason IS NULL, {change_expr}, NULL)"))
        .select(*lines.columns, "reason", "_change.*")
    )


def feed_schema_drift(
    lines: DataFrame, schema: StructType, keys: ColumnNames
) -> DataFrame:
    """Report the line count and time range per sender, field and JSON type, and whether `schema` allows that type."""
    allowed_types = [
        (field.name, _SPARK_TO_JSON_TYPE[field.dataType.typeName()]) for field in schema
    ]
    allowed_types += [
        (name, "null")
        for name in schema.names
        if name not in (*keys, *METADATA_COLUMNS)
    ]
    is_expected = " OR ".join(
        f"(field_name = {_text(name)} AND json_type = '{json_type}')"
        for name, json_type in allowed_types
    )
    json_type_cases = " ".join(
        f"WHEN {_type_matches('_type', pattern)} THEN '{name}'"
        for name, pattern in _JSON_TYPE_PATTERNS.items()
    )
    return (
        _parse_json_fields(lines)
        .selectExpr("sender", "received_at", "explode(_fields) AS (field_name, _value)")
        .withColumn("_type", F.expr(_variant_type("_value")))
        .groupBy(
            "sender", "field_name", F.expr(f"CASE {json_type_cases} END AS json_type")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .withColumn("expected", F.expr(is_expected))
    )
