"""Column-level functions (built-in Spark expressions, no Python UDFs)."""
