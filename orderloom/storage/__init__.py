"""Storage layer: versioned sets of Parquet tables and scratch space for intermediate results."""
