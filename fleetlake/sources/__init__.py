"""Readers for raw feeds, archives, CSV folders and partitioned Parquet."""
