"""Intermediate tables on shared storage. They truncate lineage, survive executor loss and collect metrics on write."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from stratalog.functions.rows import union_by_name
from stratalog.operators.skew import salted_join
from stratalog.sources.workspace import WorkFolder, write_out

_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class Stored:
    """A materialised table with its row count, estimated in-memory size and custom aggregates."""

    rows: DataFrame
    count: int
    n_bytes: int
    totals: dict[str, Any]

    @classmethod
    def union(cls, tables: Sequence["Stored"]) -> "Stored":
        """Union several tables without rewriting them. Custom aggregates in `totals` are dropped."""
        rows = union_by_name(*(table.rows for table in tables))
        return cls(
            rows,
            sum(table.count for table in tables),
            sum(table.n_bytes for table in tables),
            {},
        )

    def select(self, *columns: Column | str) -> "Stored":
        """Select and optionally rename columns. The recorded size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Stored":
        """Filter rows. The recorded size and row count remain upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def join_from(
        self,
        left: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `left` to this table. If `left` may have skewed join keys, pass the columns to salt by in `spread_by`.

        This table is broadcast only if its recorded size is within the session's auto-broadcast threshold.
        """
        if (
            self.n_bytes
            <= left.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        ):
            return left.join(F.broadcast(self.rows), list(on), how)
        if spread_by:
            return salted_join(left, self.rows, on, spread_by, how)
        return left.join(self.rows, list(on), how)


def store(rows: DataFrame, label: str, **totals: Column) -> Stored:
    """Write a table that is not cleaned up with the scratch space, because a lazily evaluated result still reads it."""
    return _write_with_metrics(rows, partial(write_out, label=label), totals)


class ScratchSpace(WorkFolder):
    """A work folder that collects metrics for each table as it is written."""

    def write(self, rows: DataFrame, **totals: Column) -> Stored:
        """Write `rows` and compute the aggregates in `totals` in the same pass."""
        return _write_with_metrics(rows, self.write_out, totals)


def _write_with_metrics(
    rows: DataFrame, write_fn: Callable[..., DataFrame], totals: dict[str, Column]
) -> Stored:
    observation = Observation()
    row_size_sql = " + ".join(["8L", *map(_field_size_sql, rows.schema)])
    metric_exprs = {
        "_count": F.count("*"),
        "_bytes": F.expr(f"coalesce(sum({row_size_sql}), 0)"),
        **totals,
    }
    written = write_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        ),
        **_WRITE_OPTIONS,
    )
    metrics = dict(observation.get)
    n_rows = metrics.pop("_count")
    n_bytes = metrics.pop("_bytes")
    return Stored(written, n_rows, n_bytes, metrics)


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return "8"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size(`{field.name}`), 0)"
    return f"16 + coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
