"""Storage layer: Parquet tables under a warehouse root, and scratch space."""
