"""Column-expression helpers: all return native Spark expressions (no Python UDFs)."""
