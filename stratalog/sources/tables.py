"""Schemas and readers for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratalog.functions.rows import SchemaMismatchError, to_ddl, escape_columns
from stratalog.sources.files import count_input_files

PAYLOAD_DDL = "title string, category string, price_cents bigint, weight double, linked_id bigint, tags array<string>"
_EDIT_DDL = f"_version bigint, _seq bigint, _op string, {PAYLOAD_DDL}"
CHANGE_DDL = f"record_id bigint, {_EDIT_DDL}"
PROVENANCE_COLUMNS = ("editor", "edited_at", "received_at")
_PROVENANCE_DDL = "editor string, edited_at timestamp_ntz, received_at timestamp_ntz"
_SNAPSHOT_DDL = f"record_id bigint, {PAYLOAD_DDL}"

SCHEMAS = {
    "main_log": f"{CHANGE_DDL}, {_PROVENANCE_DDL}",
    "branch_log": f"record_id bigint, branch_id bigint, {_EDIT_DDL}, {_PROVENANCE_DDL}",
    "main_versions": "_version bigint, committed_at timestamp_ntz, author string, message string, release_tag string",
    "table_branches": """branch_id bigint, branch_name string, parent_branch_id bigint, fork_version bigint,
        is_open boolean, author string""",
    "snap_base": _SNAPSHOT_DDL,
    "snap_ours": _SNAPSHOT_DDL,
    "snap_theirs": _SNAPSHOT_DDL,
    "staged_edits": f"_seq bigint, record_id bigint, _op string, {PAYLOAD_DDL}, read_version bigint, editor string",
    "feed_lines": "line_id bigint, received_at timestamp_ntz, sender string, line string",
    "file_commits": """commit_id bigint, repo_id bigint, parent_id bigint, merged_id bigint, author string,
        committed_at timestamp_ntz, message string, check_failed boolean""",
    "file_revisions": """revision_id bigint, repo_id bigint, commit_id bigint, file_path string, prior_id bigint,
        _op string, file_text string""",
    "file_refs": "ref_id bigint, repo_id bigint, site string, kind string, ref_name string, commit_id bigint",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table after validating its stored schema against the declared one.

    Applying the schema without validation would silently read a renamed column as nulls.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    stored_types = dict(df.dtypes)
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    if df.dtypes == list(declared_types.items()):
        return df
    # Partition column types are inferred from directory names, so only type-check columns stored in the files.
    file_columns = spark.read.option("recursiveFileLookup", True).parquet(path).columns
    for column, dtype in declared_types.items():
        if column not in stored_types or (
            column in file_columns and stored_types[column] != dtype
        ):
            raise SchemaMismatchError(
                f"{name}.{column} should be {dtype} but is {stored_types.get(column, 'missing')}"
            )
    columns = declared_types | {
        column: dtype
        for column, dtype in stored_types.items()
        if column not in declared_types
    }
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(path)
        .select(*escape_columns(columns))
    )


def read_changes(
    spark: SparkSession, data_dir: str, name: str, *keep_columns: str
) -> DataFrame:
    """Read a change log or the staged edits, dropping provenance columns and `read_version` unless in `keep_columns`.

    Operators treat every unrecognized column as payload, so these are excluded by default.
    """
    drop_columns = {*PROVENANCE_COLUMNS, "read_version"}.difference(keep_columns)
    return read_table(spark, data_dir, name).drop(*drop_columns)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer input files than there are cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if count_input_files(df) < cores else df
