"""Storage layer: Parquet tables in a warehouse directory, and shared scratch space."""
