"""Interval arithmetic on spans, the position ranges that an `AncestryIndex` uses to represent sets of nodes.

Spark executes range joins by comparing all pairs. To get an equi-join instead, both ranges and positions are
mapped to cells, which are aligned blocks of 1, 4, 16, ... positions. A range contains a position if and only
if they share a cell, and they never share more than one. Ranges can be pre-aggregated per cell before the join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS_PER_LEVEL = 2
_LEVEL_MASK = (1 << _BITS_PER_LEVEL) - 1


def _cell_shifts_sql(length: str) -> str:
    """Return SQL for the log2 of each cell size that fits within `length` positions."""
    return f"sequence(0, length(bin({length})) - 1, {_BITS_PER_LEVEL})"


def _cell_id_sql(index: str) -> str:
    return f"shiftleft({index}, 6) + shift"


def cells_containing(position: str, size: str) -> Column:
    """Return the cells that contain `position` (from 0 to `size` - 1), one per cell size."""
    return F.expr(
        f"transform({_cell_shifts_sql(size)}, shift -> {_cell_id_sql(f'shiftright({position}, shift)')})"
    )


def cells_covering(first: str, last: str) -> Column:
    """Return the minimal set of cells that exactly covers `first` to `last` inclusive, at most a few per size."""
    low = f"(shiftright({first} - 1, shift) + 1)"
    high = f"shiftright({last} + 1, shift)"
    left_end = f"least({high}, ({low} + {_LEVEL_MASK}) & ~{_LEVEL_MASK})"
    right_start = f"greatest({left_end}, {high} & ~{_LEVEL_MASK})"

    def cell_range_sql(start: str, end: str) -> str:
        return f"IF({start} < {end}, sequence({_cell_id_sql(start)}, {_cell_id_sql(f'{end} - 1')}, 64), array())"

    boundary_cells = (
        f"concat({cell_range_sql(low, left_end)}, {cell_range_sql(right_start, high)})"
    )
    return F.expr(
        f"flatten(transform({_cell_shifts_sql(f'{last} - {first} + 1')}, shift -> {boundary_cells}))"
    )


def count_span_nodes_sql(spans: str) -> str:
    """Return SQL that counts the nodes in an array of spans."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.position - span.start + 1)"


def intersect_spans_sql(left_spans: str, right_spans: str) -> str:
    """Return SQL that intersects two span arrays, producing structs of `tree`, `start`, `position` and `node`.

    Spans within one array are disjoint. With all starts and all ends sorted separately, the arrays therefore
    overlap exactly where start i + 1 is at or before end i.
    """
    spans = f"concat({left_spans}, {right_spans})"
    next_starts = f"slice(sort_array(transform({spans}, span -> struct(span.tree, span.start))), 2, size({spans}))"
    ends = f"sort_array(transform({spans}, span -> struct(span.tree, span.position, span.node)))"
    overlap = "IF(s.tree = e.tree AND s.start <= e.position, struct(s.tree, s.start, e.position, e.node), NULL)"
    return f"filter(zip_with({next_starts}, {ends}, (s, e) -> {overlap}), span -> span IS NOT NULL)"
