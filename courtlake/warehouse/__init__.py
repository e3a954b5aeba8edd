"""Declared warehouse tables, the Parquet store, initial loads and incremental refresh."""
