"""Predefined queries over a data directory.

Each takes a Spark session and the directory, reads the tables it needs and calls the operators or jobs.
All other arguments have defaults. Queries that write output take a `store_dir`: pass the same one again to
resume, or omit it to use a new directory under `spark.checkpoint.dir`.

Each module has a `_sql` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
