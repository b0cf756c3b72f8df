"""Version control for large tables and file histories, implemented as Spark jobs."""
