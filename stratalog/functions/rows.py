"""The row model: keys, payloads and states.

A record's state is its payload as a single struct, or null if the record does not exist. This distinguishes an
all-null record from a missing one and lets null-safe equality (`<=>`) define all comparisons: null equals
null, NaN equals NaN, strings compare exactly, and array order matters.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnNames = Sequence[str]

OPS = ("insert", "update", "upsert", "delete")
POSITION_COLUMNS = ("_version", "_seq")
METADATA_COLUMNS = (*POSITION_COLUMNS, "_op")


class SchemaMismatchError(ValueError):
    """Raised when a table lacks the columns or types that a job requires."""


def escape_columns(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that Spark doesn't parse dots as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def quote_columns(*names: str) -> str:
    """Return a comma-separated list of quoted column names that is safe to use in a SQL expression."""
    return ", ".join(escape_columns(names))


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"{quote_columns(name)} {dtype}" for name, dtype in column_types.items()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_payload_columns(df: DataFrame, keys: ColumnNames) -> list[str]:
    """Return the columns that are neither keys nor change log metadata."""
    if not keys or not set(keys) <= set(df.columns):
        raise SchemaMismatchError(
            f"keys must be a list of some of {df.columns}, not {keys!r}"
        )
    return [name for name in df.columns if name not in (*keys, *METADATA_COLUMNS)]


def get_common_payload_columns(
    keys: ColumnNames, first_df: DataFrame, *other_dfs: DataFrame
) -> list[str]:
    """Return the payload columns of tables to be compared. Key and payload columns must match in name and type."""

    def get_fields(df: DataFrame) -> set[tuple[str, str]]:
        return {
            (name, dtype) for name, dtype in df.dtypes if name not in METADATA_COLUMNS
        }

    for other_df in other_dfs:
        if get_fields(other_df) != get_fields(first_df):
            raise SchemaMismatchError(
                f"the inputs differ in {sorted(get_fields(first_df) ^ get_fields(other_df))}"
            )
    for name, dtype in get_fields(first_df):
        if "map<" in dtype:
            raise SchemaMismatchError(
                f"Spark can't compare the map in {name}; pass array_sort(map_entries(...)) instead"
            )
    return get_payload_columns(first_df, keys)


def to_struct(columns: ColumnNames) -> Column:
    """Pack the columns into a single non-null struct."""
    return F.expr(f"struct({quote_columns(*columns)})")


def state_after(payload_cols: ColumnNames) -> Column:
    """Return a record's state after a change: null for a delete, otherwise the payload struct."""
    return F.expr(f"IF(_op = 'delete', NULL, struct({quote_columns(*payload_cols)}))")


def infer_operation(old_state: str, new_state: str) -> Column:
    """Classify a state change as an insert, update or delete. Returns null if the states are equal."""
    return F.expr(f"""
        CASE WHEN {old_state} <=> {new_state} THEN NULL
             WHEN {old_state} IS NULL THEN 'insert'
             WHEN {new_state} IS NULL THEN 'delete'
             ELSE 'update' END""")


def merge_status(base: str, ours: str, theirs: str) -> Column:
    """Classify a value in a three-way merge: unchanged, changed identically, changed by one side, or conflicting."""
    return F.expr(f"""
        CASE WHEN {ours} <=> {theirs} THEN IF({ours} <=> {base}, 'unchanged', 'both')
             WHEN {theirs} <=> {base} THEN 'ours'
             WHEN {ours} <=> {base} THEN 'theirs'
             ELSE 'conflict' END""")
