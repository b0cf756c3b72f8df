"""Shared storage for checkpoints and intermediate results that must survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stratalog.functions.rows import ColumnNames


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stratalog-")
    if not active_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to avoid recomputation or to truncate a growing lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_out(rows: DataFrame, label: str = "step", **options: str) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use this instead of `materialize` in loops.

    A checkpoint inherits the size estimate of its plan, and repeated self-joins square that estimate
    until query planning stalls. Reading from files resets the estimate to their actual size.
    """
    return _write_and_reload(rows, new_work_path(rows.sparkSession, label), options)


class WorkFolder:
    """Context manager for a temporary directory of intermediate tables. The directory is deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_work_path(spark, label)
        self._tables: dict[str, DataFrame] = {}

    def write_out(
        self, rows: DataFrame, folder_per: ColumnNames = (), **options: str
    ) -> DataFrame:
        """Write `rows` and read them back, partitioned by the `folder_per` columns to enable partition pruning."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        self._tables[path] = _write_and_reload(rows, path, options, folder_per)
        return self._tables[path]

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables except `retained_dfs`, so that disk usage doesn't grow with each loop iteration."""
        for path, rows in list(self._tables.items()):
            if not any(rows is df for df in retained_dfs):
                self._remove(path)
                del self._tables[path]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def _remove(self, directory: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(directory)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def _write_and_reload(
    rows: DataFrame, path: str, options: dict[str, str], folder_per: ColumnNames = ()
) -> DataFrame:
    writer = rows.write.partitionBy(*folder_per) if folder_per else rows.write
    writer.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
