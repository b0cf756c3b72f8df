"""Compare snapshots across schema changes."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    ColumnNames,
    SchemaMismatchError,
    get_payload_columns,
    escape_columns,
)
from stratalog.operators.snapshots import align_snapshots, to_change_set

_log = logging.getLogger(__name__)


class ColumnChange(NamedTuple):
    """A column that was `added`, `dropped` or `renamed`. `old_name` is None if added, `new_name` if dropped."""

    change: str
    old_name: str | None
    new_name: str | None
    data_type: str


def get_schema_changes(
    old: DataFrame, new: DataFrame, renames: Mapping[str, str]
) -> list[ColumnChange]:
    """List the added, dropped and renamed columns. Renames can't be inferred, so `renames` maps old names to new."""
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    for source, target in renames.items():
        if source not in old_types or target not in new_types:
            raise SchemaMismatchError(
                f"the rename of {source} to {target} names a missing column"
            )
    column_mapping = {name: renames.get(name, name) for name in old_types}
    if len(set(column_mapping.values())) < len(column_mapping):
        raise SchemaMismatchError(
            f"the renames {dict(renames)} give two columns one name"
        )
    return [
        *(
            ColumnChange("added", None, name, new_types[name])
            for name in new_types
            if name not in column_mapping.values()
        ),
        *(
            ColumnChange("dropped", name, None, old_types[name])
            for name in old_types
            if column_mapping[name] not in new_types
        ),
        *(
            ColumnChange("renamed", source, target, new_types[target])
            for source, target in renames.items()
        ),
    ]


def migrate(old: DataFrame, new: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Project `old` onto the columns of `new`, filling added columns with nulls. Each schema change is logged."""
    changes = get_schema_changes(old, new, renames)
    for change in changes:
        _log.info("column %s: %s -> %s (%s)", *change)
    added_columns = [column.new_name for column in changes if column.change == "added"]
    renamed = old.toDF(*[renames.get(name, name) for name in old.columns])
    padded = renamed.withColumns(
        {name: F.lit(None).cast(new.schema[name].dataType) for name in added_columns}
    )
    return padded.select(*escape_columns(new.columns))


def diff_across_schemas(
    old: DataFrame, new: DataFrame, keys: ColumnNames, renames: Mapping[str, str]
) -> DataFrame:
    """Return the change set from the migrated `old` snapshot to `new`, with the `changed_columns` of each update.

    A schema change alone produces no rows. Changing a column's data type raises an error.
    """
    states = align_snapshots(keys, _old=migrate(old, new, renames), _new=new)
    payload = sorted(get_payload_columns(new, keys))
    names_if_changed = [
        F.when(~F.col("_old")[name].eqNullSafe(F.col("_new")[name]), name)
        for name in payload
    ]
    is_update = F.isnotnull("_old") & F.isnotnull("_new")
    changed_columns = F.when(
        is_update, F.array_compact(F.array(*names_if_changed))
    ).otherwise(F.array())
    return to_change_set(
        states.withColumn("changed_columns", changed_columns),
        keys,
        "_old",
        "_new",
        "changed_columns",
    )
