"""The parts of the graph algorithms that run inside tasks, on Arrow tables of bounded size."""

import sys
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# This code travels with its tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100
_SPANS_PER_NODE = 8
_SPANS_PER_PART = 1 << 18


def compress_paths(
    batches: Iterable[pa.RecordBatch], sums: list[str]
) -> Iterator[pa.RecordBatch]:
    """Move the pointers of `doubling.climb` as far as the rows of their own chunk lead."""
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        ahead = pc.index_in(chunk["_root"], chunk["_node"]).fill_null(-1).to_numpy()
        moves = (ahead >= 0) & ~chunk["done"].to_numpy()
        last = np.where(moves, ahead, np.arange(len(chunk)))
        passed = {name: chunk[name].to_numpy() * moves for name in sums}
        for _ in range(len(chunk).bit_length()):
            passed, last = {
                name: total + total[last] for name, total in passed.items()
            }, last[last]
        moved = {name: chunk[name].take(last) for name in ("root", "done")}
        moved |= {
            name: total + chunk[name].to_numpy()[last] for name, total in passed.items()
        }
        yield from pa.table(
            {"node": chunk["node"], "near": chunk["near"]} | moved
        ).to_batches()


def rebatch_by_scope(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by scope so that no scope is cut in two."""
    pending, pending_scope = [], None
    for batch in filter(len, batches):
        scopes = batch["scope"].to_numpy()
        if scopes[-1] != pending_scope:
            cut = int(np.searchsorted(scopes, scopes[-1]))
            if pending or cut:
                yield pa.Table.from_batches([*pending, batch.slice(0, cut)])
            pending = []
            pending_scope = scopes[-1]
            batch = batch.slice(cut)
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _index_and_sort_nodes(
    graph: pa.Table,
) -> tuple[pa.Table, list[int], list[list[int]], list[int]]:
    """The distinct rows by id and, as row numbers: first parents or -1, all parents, and a parents-first order."""
    graph = graph.take(np.unique(graph["node"].to_numpy(), return_index=True)[1])
    first, second = (
        pc.index_in(graph[link], graph["node"]).fill_null(-1).to_numpy().tolist()
        for link in ("first", "second")
    )
    parents = [
        [parent for parent in pair if parent >= 0] for pair in zip(first, second)
    ]
    waiting = np.bincount(
        np.fromiter(chain.from_iterable(parents), int), minlength=len(graph)
    ).tolist()
    order = [node for node, children in enumerate(waiting) if not children]
    for node in order:
        for parent in parents[node]:
            waiting[parent] -= 1
            if not waiting[parent]:
                order.append(parent)
    if len(order) < len(graph):
        raise ValueError("the parent links form a cycle")
    return graph, first, parents, order[::-1]


def _first_parent_depths(first: list[int], order: list[int]) -> list[int]:
    depth = [0] * len(order)
    for node in order:
        if first[node] >= 0:
            depth[node] = depth[first[node]] + 1
    return depth


def depths(graph: pa.Table) -> Iterator[dict]:
    """The columns of `depths.depths`."""
    graph, first, parents, order = _index_and_sort_nodes(graph)
    weight = graph["weight"].to_numpy().tolist()
    root = list(range(len(graph)))
    generation = [1] * len(graph)
    distance = [0] * len(graph)
    for node in order:
        for parent in parents[node]:
            generation[node] = max(generation[node], generation[parent] + 1)
        if first[node] >= 0:
            root[node], distance[node] = (
                root[first[node]],
                distance[first[node]] + weight[node],
            )
    yield {
        "node": graph["node"],
        "scope": graph["scope"],
        "generation": generation,
        "root": graph["node"].take(root),
        "depth": _first_parent_depths(first, order),
        "distance": distance,
    }


def marks(graph: pa.Table, from_children: bool) -> Iterator[dict]:
    """The columns of `marks.pass_marks`."""
    graph, _, parents, order = _index_and_sort_nodes(graph)
    own = graph["mark"].to_pylist()
    received = [None] * len(graph)
    links = [(parent, node) for node in order for parent in parents[node]]
    for giver, taker in (
        (link[::-1] for link in reversed(links)) if from_children else links
    ):
        mark = received[giver] if own[giver] is None else own[giver]
        if mark is not None and (received[taker] is None or mark > received[taker]):
            received[taker] = mark
    yield {
        "node": graph["node"],
        "scope": graph["scope"],
        "mark": graph["mark"],
        "received": received,
    }


def ancestry(graph: pa.Table) -> Iterator[dict]:
    """The columns of `ancestry.Ancestry.nodes`, in parts with a bounded number of spans."""
    graph, first, parents, order = _index_and_sort_nodes(graph)
    depth = _first_parent_depths(first, order)
    tree, owner = _assign_trees(first, parents, order, depth)
    start, size = _compute_subtree_ranges(owner, order)
    reach = _ReachabilityIndex(parents, order, tree, owner, start, size)

    ids = graph["node"].to_numpy()
    starts = np.array(start)
    sizes = np.array(size)
    own = {
        "tree": ids[tree],
        "start": starts,
        "position": starts + sizes - 1,
        "node": ids,
        "depth": np.array(depth),
    }
    own_spans = pa.StructArray.from_arrays(list(own.values()), list(own))
    columns = own | {"scope": graph["scope"], "tree_size": sizes[tree]}
    done, ends, offsets = 0, [], [0]
    for node, is_asked in enumerate(graph["asked"].to_numpy()):
        ends += reach.span_ends(node) if is_asked else ()
        offsets.append(len(ends))
        if len(ends) >= _SPANS_PER_PART or node == len(graph) - 1:
            spans = pa.ListArray.from_arrays(
                offsets, own_spans.take(np.array(ends, int))
            )
            yield {
                name: values[done : node + 1] for name, values in columns.items()
            } | {"spans": spans}
            done, ends, offsets = node + 1, [], [0]


class _ReachabilityIndex:
    """Lists the spans of any node, in memory that is linear in the graph.

    A list is gathered by walking back to nodes whose lists were kept. Every node pays for a few spans and hands
    what it doesn't spend to its owner. So short lists are kept everywhere, and a long one only once in so many steps.
    """

    def __init__(
        self,
        parents: list[list[int]],
        order: list[int],
        tree: list[int],
        owner: list[int],
        start: list[int],
        size: list[int],
    ):
        self._parents, self._kept = parents, {}
        self._extent = [
            (tree[node], start[node], -size[node]) for node in range(len(order))
        ]
        savings = [_SPANS_PER_NODE] * len(order)
        expected = [0] * len(order)
        for node in order:
            expected[node] = max(
                (expected[parent] for parent in parents[node]), default=0
            )
            if expected[node] <= savings[node]:
                ends = self.span_ends(node)
                expected[node] = len(ends)
                if len(ends) <= 2 * savings[node]:
                    self._kept[node], savings[node] = ends, 0
            if owner[node] >= 0:
                savings[owner[node]] += savings[node]

    def span_ends(self, node: int) -> list[int]:
        if node in self._kept:
            return self._kept[node]
        reached, visited, waiting = set(), {node}, [node]
        while waiting:
            for parent in set(self._parents[waiting.pop()]) - visited:
                visited.add(parent)
                if parent in self._kept:
                    reached.update(self._kept[parent])
                else:
                    waiting.append(parent)
        ends, covered = [], (-1, 0)
        for end in sorted(reached | visited, key=self._extent.__getitem__):
            tree, start, negative_size = self._extent[end]
            if (tree, start) >= covered:
                ends.append(end)
                covered = (tree, start - negative_size)
        return ends


def _assign_trees(
    first: list[int], parents: list[list[int]], order: list[int], depth: list[int]
) -> tuple[list[int], list[int]]:
    """Each node's tree, which is the deepest tip that reaches it, and the child that owns it or -1."""
    tree = list(range(len(order)))
    owner = [-1] * len(order)
    best_bid = [()] * len(order)
    for node in reversed(order):
        for parent in parents[node]:
            bid = (depth[tree[node]], tree[node], parent == first[node], node)
            if bid > best_bid[parent]:
                tree[parent], owner[parent], best_bid[parent] = tree[node], node, bid
    return tree, owner


def _compute_subtree_ranges(
    owner: list[int], order: list[int]
) -> tuple[list[int], list[int]]:
    """The first position and the size of each node's subtree."""
    start, size = [0] * len(order), [1] * len(order)
    owned = [node for node in order if owner[node] >= 0]
    for node in owned:
        start[node] = size[owner[node]] - 1
        size[owner[node]] += size[node]
    for node in reversed(owned):
        start[node] += start[owner[node]]
    return start, size


def line_origins(graph: pa.Table) -> Iterator[dict]:
    """For each line of each live `text` without a successor, the `origin` of the node that brought it in."""
    graph, first, _, order = _index_and_sort_nodes(graph)
    texts = graph["text"].to_numpy()
    is_live = graph["is_live"].to_numpy()
    last_child = {first[node]: node for node in order}
    held: dict[int, dict[str, list[int]]] = {}
    tips, numbers, origins = [], [], []
    for node in order:
        before = (
            held.pop(first[node], {})
            if last_child[first[node]] == node
            else held.get(first[node], {})
        )
        occurrences, blamed = {}, []
        for line in () if texts[node] is None else texts[node].split("\n"):
            own = occurrences.setdefault(line, [])
            inherited = before.get(line, ())
            own.append(inherited[len(own)] if len(own) < len(inherited) else node)
            blamed.append(own[-1])
        if node in last_child:
            held[node] = occurrences
        elif is_live[node]:
            tips += [node] * len(blamed)
            numbers += range(1, len(blamed) + 1)
            origins += blamed
    yield {
        "node": graph["node"].take(np.array(tips, int)),
        "line_no": numbers,
        "origin": graph["origin"].take(np.array(origins, int)),
    }
