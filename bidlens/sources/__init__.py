"""Readers and writers: Parquet tables, CSV and gzip log folders, LIBSVM."""

from bidlens.sources.tables import read_named_table, TableSet
