"""DataFrame transformations that are independent of where tables are stored.

Most are lazy and only build a query plan. Those that measure an input to choose a join strategy, or
that reuse an intermediate result, run those steps eagerly.
"""
