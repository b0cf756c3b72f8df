"""Shared constants and helpers for the product catalogue queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratalog.operators.branches import Branch, list_branches
from stratalog.sources.store import Store
from stratalog.sources.tables import CHANGE_DDL, read_changes, read_table
from stratalog.sources.workspace import new_work_path

KEY = "record_id"
KEYS = (KEY,)
LINK_COLUMN = "linked_id"
OPEN_FORK_OF_MAIN = "is_open AND parent_branch_id IS NULL"


def change_schema() -> StructType:
    return StructType.fromDDL(CHANGE_DDL)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def main_log(spark: SparkSession, data_dir: str, *provenance_columns: str) -> DataFrame:
    return read_changes(spark, data_dir, "main_log", *provenance_columns)


def branch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, data_dir, "branch_log")


def read_branches(
    spark: SparkSession, data_dir: str, condition: Column | str
) -> list[Branch]:
    return list_branches(read_table(spark, data_dir, "table_branches").where(condition))


def find_branch_by_name(spark: SparkSession, data_dir: str, name: str) -> Branch | None:
    return next(
        iter(read_branches(spark, data_dir, F.col("branch_name") == name)), None
    )


def open_store(spark: SparkSession, store_dir: str | None, job_name: str) -> Store:
    return Store(spark, store_dir or new_work_path(spark, job_name))
