"""Skew-tolerant operators that stay parallel when one key accounts for a large fraction of the rows."""

from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from stratalog import settings
from stratalog.functions.rows import POSITION_COLUMNS, ColumnNames, quote_columns
from stratalog.sources.workspace import materialize

_RANGE_BUCKETS = 4096
_MAX_RANGES = 128
_KEY_BUCKETS = 4096


def get_first_per_group(
    rows: DataFrame, group_by: ColumnNames, *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group in the given sort order.

    Spark plans this as a partial `WindowGroupLimit`: every task reduces each group to one row before
    the shuffle. A hot key therefore shuffles one row per task, as with an aggregate, and this is
    faster than `max_by` for wide rows.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def get_latest_per_group(
    rows: DataFrame, group_by: ColumnNames, order_by: ColumnNames = POSITION_COLUMNS
) -> DataFrame:
    """Return the row of each group with the highest values in the `order_by` columns."""
    return get_first_per_group(rows, group_by, *map(F.desc, order_by))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    spread_by: ColumnNames,
    how: str = "inner",
) -> DataFrame:
    """Join a left side with hot keys to a right side that has few rows per key.

    Left rows are salted with a hash of `spread_by`, so salts are deterministic across task retries. Right
    rows are replicated only for the salts their key has on the left: many for hot keys, one for ordinary keys.
    Finding those salts scans the left side's keys a second time, so materialize it if it is expensive.
    """
    salted = left.withColumn("_salt", salt_column(left, spread_by))
    key_salts = salted.select(*on, "_salt").distinct()
    return salted.join(right.join(key_salts, list(on)), [*on, "_salt"], how).drop(
        "_salt"
    )


def salt_column(rows: DataFrame, spread_by: ColumnNames) -> Column:
    return F.expr(
        f"pmod(xxhash64({quote_columns(*spread_by)}), {settings.SALT_BUCKETS.get(rows.sparkSession)})"
    )


def detect_hot_keys(
    rows: DataFrame, keys: ColumnNames, max_excess_rows: int
) -> tuple[Column | None, int]:
    """Return a predicate matching all rows with hot keys (None if there are none) and the count of remaining rows.

    Rows are counted in a fixed number of hash buckets, so no keys are shuffled. All keys in a bucket are treated
    as hot if its row count exceeds the mean by more than `max_excess_rows`.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > total / _KEY_BUCKETS + max_excess_rows
    }
    return bucket.isin(*hot_buckets) if hot_buckets else None, total - sum(
        hot_buckets.values()
    )


class LookupTable:
    """A table with few rows per key, materialized and sized once for use as the right side of joins."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.is_small = self.rows.agg(_fits_broadcast(rows)).first()[0]

    def join_from(
        self,
        left: DataFrame,
        on: ColumnNames,
        spread_by: ColumnNames,
        how: str = "inner",
        renamed: dict[str, str] | None = None,
    ) -> DataFrame:
        """Join `left` to this table, using a broadcast join if the table is small enough and a salted join otherwise."""
        right = self.rows.withColumnsRenamed(renamed or {})
        if self.is_small:
            return left.join(F.broadcast(right), list(on), how)
        return salted_join(left, right, on, spread_by, how)


def narrow_to(
    table: DataFrame, filter_keys: DataFrame, keys: ColumnNames, exactly: bool = False
) -> DataFrame:
    """Prune rows of `table` whose keys are not in `filter_keys`, as far as possible without shuffling `table`.

    Integer keys get a min/max range filter, which lets Parquet skip row groups. If `filter_keys` is small
    enough, a broadcast semi join is applied too. Otherwise non-matching rows may remain, unless `exactly`
    forces a shuffle semi join, which is only suitable for a table without hot keys.
    """
    filter_keys = filter_keys.select(*keys).distinct()
    integer_keys = [
        quote_columns(field.name)
        for field in filter_keys.schema
        if isinstance(field.dataType, IntegralType)
    ]
    ranges = [F.expr(f"array(min({name}), max({name}))") for name in integer_keys]
    can_broadcast, *bounds = filter_keys.agg(
        _fits_broadcast(filter_keys), *ranges
    ).first()
    for name, (low, high) in zip(integer_keys, bounds):
        table = table.where(
            "false" if low is None else f"{name} >= {low} AND {name} <= {high}"
        )
    if can_broadcast:
        return table.join(F.broadcast(filter_keys), list(keys), "left_semi")
    return table.join(filter_keys, list(keys), "left_semi") if exactly else table


def build_key_range_filter(filter_keys: DataFrame, key: str) -> str:
    """Build a SQL range predicate that covers every value of an integer `key` in `filter_keys`.

    The key range is split into a fixed number of buckets, and the widest gaps between non-empty buckets are
    excluded. The predicate can be pushed down to Parquet to skip row groups in sorted data.
    """
    if not isinstance(filter_keys.schema[key].dataType, IntegralType):
        return "true"
    name = quote_columns(key)
    bucket_width = filter_keys.selectExpr(
        f"max({name}) div {_RANGE_BUCKETS} - min({name}) div {_RANGE_BUCKETS} + 1"
    ).first()[0]
    if bucket_width is None:
        return "false"
    bucket_bounds = (
        filter_keys.dropna(subset=[name])
        .groupBy(F.expr(f"{name} div {bucket_width}"))
        .agg(F.min(name), F.max(name))
    )
    _, lows, highs = zip(*sorted(bucket_bounds.collect()))
    gaps = sorted(
        sorted(zip(highs, lows[1:]), key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [lows[0], *chain(*gaps), highs[-1]]
    return " OR ".join(
        f"({name} >= {low} AND {name} <= {high})" for low, high in batched(bounds, 2)
    )


def _fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate expression that checks whether the estimated total size is within the broadcast threshold."""
    variable_width_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    size_exprs = [
        f"coalesce(octet_length(CAST({quote_columns(name)} AS string)), 0)"
        for name in variable_width_columns
    ]
    row_bytes = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *size_exprs])
    return F.expr(
        f"coalesce(sum({row_bytes}), 0) <= {settings.BROADCAST_BYTES.get(rows.sparkSession)}"
    )


def with_range_slices(rows: DataFrame, order_by: ColumnNames) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `_slice`.

    Slices follow the sort order and have roughly equal row counts, regardless of the value distribution.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def rank_within_group(
    rows: DataFrame, group_by: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Add each row's 1-based `_rank` within its group, and the group's `_size`.

    Rows are range-partitioned into equally sized slices, so a hot group spans many partitions. Ranks are computed
    within each slice and offset by the group's row count in earlier slices. Grouping columns must not be null.
    """
    sliced = with_range_slices(rows, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    offsets = (
        sliced.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_count"))
        .select(
            *group_by,
            "_slice",
            (
                F.sum("_count").over(group_window.orderBy("_slice")) - F.col("_count")
            ).alias("_shift"),
            F.sum("_count").over(group_window).alias("_size"),
        )
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    )
    ranked = sliced.join(offsets, [*group_by, "_slice"]).withColumn(
        "_rank", rank_in_slice + F.col("_shift")
    )
    return ranked.drop("_slice", "_shift")
