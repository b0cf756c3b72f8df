"""Parquet tables with atomic multi-table transactions.

Spark writes each batch of rows to a new directory. A transaction commits by publishing a small numbered
manifest that lists the directories of all tables, and readers use the latest manifest. A failed job
leaves only unreferenced directories, and the manifest's `notes` record progress for a restart.
Files are never overwritten or deleted, so previously read DataFrames remain valid.

Rows that are looked up by key are sorted by that key on write, so Parquet statistics let a
small batch skip most of a large table.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    ColumnNames,
    SchemaMismatchError,
    to_ddl,
    union_by_name,
    escape_columns,
)
from stratalog.operators.skew import (
    build_key_range_filter,
    get_latest_per_group,
    narrow_to,
)
from stratalog.sources.files import FileSystem

MAX_PARTS = 8

# Below this size, a full scan is faster than computing key ranges for data skipping.
_SKIPPABLE_BYTES = 4 << 20


@dataclass
class _Table:
    """Table metadata. `parts` maps each data directory, oldest first, to its size in bytes.

    If `keys` is set, rows in newer parts override older rows with the same key.
    `base` is an external Parquet table whose rows precede all parts.
    """

    columns: dict[str, str]
    keys: list[str] = field(default_factory=list)
    parts: dict[str, int] = field(default_factory=dict)
    base: str | None = None

    def only(self, part_dirs: list[str]) -> "_Table":
        return _Table(
            self.columns,
            self.keys,
            {part_dir: self.parts[part_dir] for part_dir in part_dirs},
        )

    def read(
        self,
        spark: SparkSession,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        schema = to_ddl(self.columns)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        if self.keys and len(self.parts) > 1:
            part_dfs = [
                reader.parquet(part_dir).withColumn("_part", F.lit(index))
                for index, part_dir in enumerate(self.parts)
            ]
            return get_latest_per_group(
                narrow(union_by_name(*part_dfs)), self.keys, ["_part"]
            ).drop("_part")
        dfs = [reader.parquet(*self.parts)] if self.parts else []
        if self.base:
            dfs.append(
                spark.read.schema(schema)
                .parquet(self.base)
                .select(*escape_columns(self.columns))
            )
        return narrow(union_by_name(*dfs))


class Store:
    """A snapshot of the tables under `root`, as of the latest manifest when the store was opened or last written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, str(root))
        self.root = self.files.root
        manifest_names = [
            name
            for name in self.files.names(f"{self.root}/_manifests")
            if name.endswith(".json")
        ]
        self._number = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )
        manifest = (
            json.loads(self.files.read_text(self._manifest(self._number)))
            if manifest_names
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_manifests/{number:012d}.json"

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the table's current data directories. Its other directories can be vacuumed."""
        return list(self._tables[name].parts)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it doesn't exist yet and `like` is given, return an empty DataFrame with that schema."""
        if like is not None and name not in self:
            return like.limit(0)
        return self._tables[name].read(self.spark)

    def read_around(
        self, name: str, lookup_df: DataFrame, keys: ColumnNames, exactly: bool = False
    ) -> DataFrame:
        """Read the rows whose keys appear in `lookup_df`, possibly with false positives (see `narrow_to`).

        Files and pages outside the requested ranges of the first key are skipped, and other non-matching rows
        are filtered during the scan, so a small batch avoids a full scan or shuffle of a large table.
        """
        table = self._tables[name]
        range_filter = (
            build_key_range_filter(lookup_df, keys[0])
            if sum(table.parts.values()) > _SKIPPABLE_BYTES
            else "true"
        )
        return table.read(
            self.spark,
            lambda rows: narrow_to(rows.where(range_filter), lookup_df, keys, exactly),
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit all writes in the block atomically if it exits without an error.

        Raises `FileExistsError`, and commits nothing, if a concurrent writer committed first.
        """
        pending = Transaction(
            self, copy.deepcopy(self._tables), copy.deepcopy(self.notes)
        )
        yield pending
        manifest = {
            "notes": pending.notes,
            "tables": {name: asdict(table) for name, table in pending.tables.items()},
        }
        self.files.publish_text(
            self._manifest(self._number + 1), json.dumps(manifest, indent=1)
        )
        self._number, self._tables, self.notes = (
            self._number + 1,
            pending.tables,
            pending.notes,
        )


@dataclass
class Transaction:
    """A set of uncommitted writes. Each write returns its rows read back from storage, to avoid recomputation."""

    store: Store
    tables: dict[str, _Table]
    notes: dict[str, Any]

    def append(
        self,
        name: str,
        rows: DataFrame,
        folder_per: str | None = None,
        order: ColumnNames = (),
    ) -> DataFrame:
        """Append rows, either sorted by the `order` columns or partitioned by the `folder_per` column."""
        table = self._table_for(name, rows, keys=[])
        if not folder_per:
            self._fold_newest(name, table, order)
        return self._write(name, table, rows, order, folder_per)

    def upsert(self, name: str, rows: DataFrame, keys: ColumnNames) -> DataFrame:
        """Upsert one row per key. Only these rows are written, sorted by key, regardless of the table's size."""
        table = self._table_for(name, rows, list(keys))
        self._fold_newest(name, table, keys)
        return self._write(name, table, rows, keys)

    def replace(
        self, name: str, rows: DataFrame, folder_per: str | None = None
    ) -> DataFrame:
        self.tables.pop(name, None)
        return self.append(name, rows, folder_per)

    def link(self, name: str, path: str, like: DataFrame) -> None:
        """Create a table from existing Parquet files without copying them. The files must not change afterwards."""
        self.tables[name] = _Table(
            dict(like.dtypes), base=FileSystem(self.store.spark, path).root
        )

    def _table_for(self, name: str, rows: DataFrame, keys: list[str]) -> _Table:
        table = self.tables.setdefault(name, _Table(dict(rows.dtypes), keys))
        if (table.columns, table.keys) != (dict(rows.dtypes), keys):
            raise SchemaMismatchError(
                f"{name} holds {table.columns} by {table.keys}, not {dict(rows.dtypes)} by {keys}"
            )
        return table

    def _fold_newest(self, name: str, table: _Table, order: ColumnNames) -> None:
        """Compact the newest parts once there are `MAX_PARTS`, stopping at a part over twice their combined size."""
        part_dirs = list(table.parts)
        sizes = list(table.parts.values())
        start = len(part_dirs) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(part_dirs) >= MAX_PARTS and start < len(part_dirs) - 1:
            compacted = table.only(part_dirs[start:]).read(self.store.spark)
            table.parts = table.only(part_dirs[:start]).parts
            self._write(name, table, compacted, order)

    def _write(
        self,
        name: str,
        table: _Table,
        rows: DataFrame,
        order: ColumnNames,
        folder_per: str | None = None,
    ) -> DataFrame:
        part_dir = f"{self.store.root}/{name}/{uuid.uuid4().hex}"
        writer = (rows.orderBy(*order) if order else rows).write
        if folder_per:
            # Partition by a copy of the column, because directory names preserve neither its type nor empty strings.
            writer = rows.withColumn(
                f"for_{folder_per}", F.col(folder_per)
            ).write.partitionBy(f"for_{folder_per}")
        writer.parquet(part_dir)
        table.parts[part_dir] = self.store.files.size(part_dir)
        return table.only([part_dir]).read(self.store.spark)
