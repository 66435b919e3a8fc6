"""Table readers: Parquet tables of return lines, registry and uploads."""

from wellcast.sources.tables import read_table, readings

__all__ = ["read_table", "readings"]
