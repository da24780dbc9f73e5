"""Storage layer: Parquet tables with atomic commits, namespaces and scratch space."""
