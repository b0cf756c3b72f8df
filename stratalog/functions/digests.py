"""Content hashes for rows, sets of rows and tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from stratalog.functions.rows import ColumnNames, quote_columns

# By default, to_json truncates timestamps to milliseconds and formats them in the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_HEX_DIGITS_PER_WORD = 15
_DIGEST_WORDS = 3


def serialize_row(df: DataFrame, columns: ColumnNames) -> Column:
    """Serialize `columns` to canonical JSON that matches only for equal rows, regardless of column order."""
    values = [
        _normalize_negative_zeros(F.expr(quote_columns(name)), df.schema[name].dataType)
        for name in sorted(columns)
    ]
    return F.to_json(
        F.struct(*[value.alias(str(index)) for index, value in enumerate(values)]),
        _LOSSLESS_JSON_OPTIONS,
    )


def _normalize_negative_zeros(value: Column, data_type: DataType) -> Column:
    """Recursively replace -0.0 with 0.0, because the two compare equal but serialize differently."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return value + 0.0
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, (StringType, IntegralType)
    ):
        return F.transform(
            value,
            lambda element: _normalize_negative_zeros(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        fields = [
            _normalize_negative_zeros(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def row_digest(df: DataFrame, columns: ColumnNames) -> Column:
    return F.sha2(serialize_row(df, columns), 256)


def set_digest(digest_col: str) -> Column:
    """Aggregate the digests of distinct rows into a single 180-bit digest.

    XOR is order-independent and supports partial aggregation before the shuffle, so a group's rows are never
    collected in one task.
    """
    words = [
        f"CAST(conv(substr({digest_col}, {1 + index * _HEX_DIGITS_PER_WORD}, {_HEX_DIGITS_PER_WORD}), 16, 10) AS bigint)"
        for index in range(_DIGEST_WORDS)
    ]
    return F.expr(
        " || ".join(
            f"lpad(hex(bit_xor({word})), {_HEX_DIGITS_PER_WORD}, '0')" for word in words
        )
    )


def table_fingerprint(df: DataFrame, observation: Observation | None = None) -> str:
    """Return a short content fingerprint that ignores row order, using one scan and no shuffle of rows.

    The scan is skipped if `observation` already holds the table's `fingerprint_aggregates` from a write.
    """
    metrics = (
        observation.get if observation else df.agg(*fingerprint_aggregates(df)).first()
    )
    return f"{metrics['rows'] or 0}-{int(metrics['total'] or 0) % 2**64:016x}"


def fingerprint_aggregates(
    df: DataFrame, copies: str | None = None
) -> tuple[Column, Column]:
    """Return the row count and hash sum aggregates that make up a table fingerprint.

    If `df` holds distinct rows with occurrence counts, `copies` names the count column to weight them by.
    """
    # Spark's hash ignores nulls and array boundaries, so add null flags and serialize nested values to JSON.
    atomic_cols = sorted(
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    values = [
        _normalize_negative_zeros(F.expr(quote_columns(name)), df.schema[name].dataType)
        for name in atomic_cols
    ]
    nested_json = [
        serialize_row(df, [name])
        for name in sorted(set(df.columns).difference(atomic_cols))
    ]
    row_hash = F.xxhash64(*values, *map(F.isnull, values), *nested_json).cast(
        "decimal(38, 0)"
    )
    row_count, hash_sum = (
        (F.sum(copies), F.sum(row_hash * F.col(copies)))
        if copies
        else (F.count("*"), F.sum(row_hash))
    )
    return row_count.alias("rows"), hash_sum.alias("total")
