"""Column-to-column functions built from native Spark expressions."""
