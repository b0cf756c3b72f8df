"""Expressions for points in a table's history: short version lists and timestamps."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def bigint_array_sql(values: Iterable[int]) -> str:
    """Return SQL for a bigint array literal that keeps its type even when empty."""
    return f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<bigint>)"


def timestamp_sql(timestamp: datetime) -> str:
    """Return SQL for a TIMESTAMP_NTZ literal. A Python datetime literal would be shifted by the local time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def version_bucket_index(versions: Sequence[int]) -> Column:
    """Return the index of the first of the ascending `versions` that is >= `_version`, or `len(versions)` if none."""

    def binary_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF(_version <= {int(versions[mid])}, {binary_search_sql(low, mid)}, {binary_search_sql(mid + 1, high)})"

    return F.expr(binary_search_sql(0, len(versions)))
