"""Output tables: partitioned Parquet for sales, JSON Lines for rejected rows."""
