"""A suffix array with longest common prefixes (LCP), built by prefix doubling using only DataFrame operations.

All sequences share one position space: `at` is a symbol's position and `end` is the exclusive end of its sequence.
A suffix's `rank` is the number of suffixes that sort before it, so equal suffixes share a rank, and refining a group
of tied ranks leaves all other ranks unchanged. Fully ranked sequences can therefore be skipped in later passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.llm.scratch import ScratchSpace, Stored


def with_prefix_sum(
    scratch: ScratchSpace,
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group. The ordering must have no ties.

    Rows are range-partitioned into evenly sized slices, so a large group is summed in parallel by many tasks.
    """

    def exclusive_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col(value_col)

    slice_keys = [*group, "_slice"]
    partitioned = scratch.write(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).rows
    slice_totals = partitioned.groupBy(slice_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    slice_offsets = slice_totals.select(
        *slice_keys, exclusive_sum(group, ["_slice"]).alias("_shift")
    )
    return partitioned.join(slice_offsets, slice_keys).withColumn(
        "before", exclusive_sum(slice_keys, order_by) + F.col("_shift")
    )


@dataclass(frozen=True)
class SuffixArray:
    """`suffixes` holds the input rows with their final `rank`. `passes` maps each pass's block width to its `blocks` table."""

    suffixes: Stored
    passes: dict[int, Stored]

    def with_common_prefixes(self, *aggregates: Column) -> DataFrame:
        """Return one row per distinct suffix with `rank`, `copies`, `length`, `lcp` and the `aggregates` over its copies.

        `lcp` is the length of the longest common prefix with the previous distinct suffix. It is computed by
        skipping blocks of equal rank, widest first, so the cost does not depend on the match length.
        """
        distinct = self.suffixes.rows.groupBy("rank").agg(
            F.count("*").alias("copies"),
            F.min("at").alias("at"),
            F.min(F.expr("end - at")).alias("length"),
            *aggregates,
        )
        previous = distinct.selectExpr(
            "rank + copies AS rank", "at AS other_at", "length AS other_length"
        )
        pairs = distinct.join(previous, "rank", "left").withColumn("lcp", F.lit(0))
        for width, table in reversed(self.passes.items()):
            for position_col in ("at", "other_at"):
                blocks = table.select(
                    F.col("at").alias("_from"),
                    F.col("blocks").alias(f"{position_col}_blocks"),
                )
                pairs = blocks.join_from(
                    pairs.withColumn("_from", F.col(position_col) + F.col("lcp")),
                    ["_from"],
                    "left",
                )
            block_matches = F.zip_with(
                "at_blocks",
                "other_at_blocks",
                lambda left, right: left.eqNullSafe(right),
            )
            n_equal = F.coalesce(
                F.array_position(F.array_append(block_matches, False), False) - 1,
                F.lit(0),
            )
            pairs = pairs.withColumn(
                "lcp", F.least(F.col("lcp") + width * n_equal, "length", "other_length")
            )
            pairs = pairs.drop("_from", "at_blocks", "other_at_blocks")
        return pairs.drop("other_at", "other_length")


def build_suffix_array(
    scratch: ScratchSpace, symbols: DataFrame, doublings_per_pass: int = 4
) -> SuffixArray:
    """Rank the suffixes of `symbols`, which has `at`, `end` and an initial `rank` (the count of rows with a smaller symbol).

    Each doubling step ranks a prefix by the ranks of its two halves. Several steps share one shuffle by comparing
    the ranks of four, eight or more consecutive blocks at once.
    """
    n_blocks = 2**doublings_per_pass
    sequence_window = Window.partitionBy("end")
    active = symbols.withColumn("_length", F.count("*").over(sequence_window))
    width, passes, finished = 1, {}, []
    while True:
        lead_ranks = [
            F.lead("rank", block * width).over(sequence_window.orderBy("at"))
            for block in range(1, n_blocks)
        ]
        with_blocks = active.withColumn(
            "blocks", F.array_compact(F.array("rank", *lead_ranks))
        ).drop("rank")
        passes[width] = table = scratch.write(with_blocks, longest=F.max("_length"))
        ranks = scratch.write(_refine_ranks(scratch, table.rows))
        width *= n_blocks
        needs_next_pass = (table.totals["longest"] or 0) > width
        is_active = F.lit(needs_next_pass) & (F.col("_length") >= width)
        finished.append(
            ranks.join_from(table.rows.where(~is_active), ["blocks"], spread_by=["at"])
        )
        if not needs_next_pass:
            return SuffixArray(
                scratch.write(union_by_name(*finished).drop("blocks", "_length")),
                passes,
            )
        active = ranks.join_from(
            table.rows.where(is_active), ["blocks"], spread_by=["at"]
        )


def _refine_ranks(scratch: ScratchSpace, suffixes: DataFrame) -> DataFrame:
    block_counts = (
        suffixes.groupBy("blocks").count().withColumn("rank", F.get("blocks", 0))
    )
    prefix_sums = with_prefix_sum(
        scratch, block_counts, "count", ["blocks"], group=["rank"]
    )
    return prefix_sums.selectExpr("blocks", "rank + before AS rank")
