"""Replay a static table as a stream to backfill a streaming job."""

import json
import uuid
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import ColumnNames
from stratalog.sources.store import Store
from stratalog.sources.tables import read_table

_SOURCE_MANIFEST = "_sources.json"


class SourceChangedError(ValueError):
    """An ingested source file was modified or deleted, so the stream's tables no longer match the source."""


def replay_table(
    store: Store,
    data_dir: str,
    name: str,
    num_batches: int,
    columns: ColumnNames = ("*",),
) -> DataFrame:
    """Stream `columns` from the table's files that the store hasn't ingested, in about `num_batches` micro-batches.

    Spark's file source can't split a file across batches or detect modifications, so new files are first copied in
    chunks to the store's inbox directory, which the stream reads. Each load is published by an atomic rename,
    together with a manifest of the sizes and modification times of its source files.
    """
    source_df = read_table(store.spark, data_dir, name)
    fs = store.files
    inbox_dir = f"{store.root}/inbox/{name}"
    load_dirs = [
        f"{inbox_dir}/{load_name}" for load_name in sorted(fs.names(inbox_dir))
    ]
    ingested_files = {}
    for load_dir in load_dirs:
        ingested_files |= json.loads(fs.read_text(f"{load_dir}/{_SOURCE_MANIFEST}"))
    fingerprint = F.expr(
        "array(_metadata.file_size, unix_millis(_metadata.file_modification_time)) AS stamp"
    )
    source_files = {
        row.file_path: row
        for row in source_df.groupBy("_metadata.file_path", fingerprint)
        .count()
        .collect()
    }
    if changed_paths := [
        path
        for path in ingested_files
        if path not in source_files or source_files[path].stamp != ingested_files[path]
    ]:
        raise SourceChangedError(
            f"{changed_paths[0]} changed after it was streamed; add new files instead, or use a new store"
        )
    new_files = [
        row for path, row in source_files.items() if path not in ingested_files
    ]
    if new_files or not load_dirs:
        staging_dir = f"{store.root}/_drafts/{uuid.uuid4().hex}"
        new_rows = source_df.where(
            F.col("_metadata.file_path").isin([row.file_path for row in new_files])
        ).select(*columns)
        new_rows.write.option(
            "maxRecordsPerFile",
            ceil(sum(row["count"] for row in new_files) / num_batches),
        ).parquet(staging_dir)
        fs.publish_text(
            f"{staging_dir}/{_SOURCE_MANIFEST}",
            json.dumps({row.file_path: row.stamp for row in new_files}),
        )
        load_dirs.append(f"{inbox_dir}/{len(load_dirs):012d}")
        fs.publish(staging_dir, load_dirs[-1])
    num_files = sum(
        file_name.endswith(".parquet") for file_name in fs.names(load_dirs[-1])
    )
    reader = store.spark.readStream.schema(source_df.select(*columns).schema)
    return reader.option("maxFilesPerTrigger", ceil(num_files / num_batches)).parquet(
        f"{inbox_dir}/*"
    )
