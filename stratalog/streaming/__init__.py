"""Structured Streaming jobs that incrementally maintain stored tables.

Changes may arrive arbitrarily late, so there is no watermark and state is never evicted. The jobs therefore
keep their state in the Parquet tables of a `Store`, where it can grow and be queried, rather than in
executor memory. Each micro-batch reads only the affected rows and writes only those that change;
only small aggregate tables are fully rewritten.
"""
