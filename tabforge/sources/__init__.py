"""Reading and writing tables: Parquet inputs, CSV files, ids, weight tables."""

from tabforge.sources.tables import read_table, load_bundle, Bundle
from tabforge.sources.csv import read_csv, write_csv

__all__ = ["read_table", "load_bundle", "Bundle", "read_csv", "write_csv"]
