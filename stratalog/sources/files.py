"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. `DataFrame.inputFiles` would fetch each name from the JVM separately."""
    return len(df._jdf.inputFiles())


def is_plain_parquet(df: DataFrame) -> bool:
    """Return whether `df` is a plain Parquet scan, which is deterministic and benefits from column pruning."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`. It never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def names(self, directory: str) -> list[str]:
        entries = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a text file atomically via a rename. Raises `FileExistsError` if `path` already exists."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a fully written file or directory to `path`. Raises `FileExistsError` if `path` already exists."""
        try:
            self._fs.mkdirs(self._path(path).getParent())
            renamed = not self.exists(path) and self._fs.rename(
                self._path(staging_path), self._path(path)
            )
        except Py4JJavaError as error:
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"could not publish {path}")
            ) from error
        if not renamed:
            raise FileExistsError(path)
