"""Algorithms on history graphs: directed acyclic graphs (DAGs) in which each node has at most two parents.

A graph is a DataFrame with a `node` id, its `first` and `second` parent, a `scope` that no edge crosses (such
as the repository), and a locality hint `near` that tends to be similar for adjacent nodes (such as a timestamp).
`near` only affects performance. Duplicate rows are allowed, and parents missing from the graph are ignored.

None of these algorithms needs one Spark stage per hop. Scopes are measured first: small ones are traversed in
memory, many per task, while larger ones are distributed across the cluster and processed with joins.
"""
