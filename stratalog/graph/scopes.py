"""Routing of each graph scope to an in-memory or join-based solver, depending on its measured size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratalog import settings
from stratalog.graph import walks
from stratalog.operators.skew import LookupTable


def apply_by_scope(
    graph: DataFrame,
    schema: str,
    local_solver: Callable[[pa.Table], Iterator[dict]],
    join_solver: Callable[[DataFrame], DataFrame],
    size: str = "1",
    limit: settings.Setting = settings.MAX_TASK_NODES,
) -> DataFrame:
    """Apply `local_solver` to scopes whose total `size` is within `limit`, and `join_solver` to the rest.

    Both solvers must produce the same result. A task holds one Arrow batch and one scope at a time, so the
    limit bounds its input no matter how skewed the scope sizes are.
    """
    is_large = F.expr(f"sum({size}) > {limit.get(graph.sparkSession)} AS _large")
    large_scopes = graph.groupBy("scope").agg(is_large).where("_large")
    if large_scopes.isEmpty():
        return _apply_in_partitions(graph, schema, local_solver)
    flagged_df = LookupTable(large_scopes).join_from(
        graph, ["scope"], spread_by=["node"], how="left"
    )
    local_df = _apply_in_partitions(
        flagged_df.where("_large IS NULL").select(*graph.columns), schema, local_solver
    )
    return local_df.unionByName(
        join_solver(flagged_df.where("_large").select(*graph.columns)).select(
            *local_df.columns
        )
    )


def _apply_in_partitions(
    graph: DataFrame, schema: str, local_solver: Callable[[pa.Table], Iterator[dict]]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for scope_batch in walks.rebatch_by_scope(batches):
            for result in local_solver(scope_batch):
                yield from pa.table(result, arrow_schema).to_batches()

    return (
        graph.repartition("scope")
        .sortWithinPartitions("scope")
        .mapInArrow(process_partition, schema)
    )
