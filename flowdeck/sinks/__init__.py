"""Sinks: write DataFrames to file folders or database tables."""

from flowdeck.sinks.files import write_csv, write_dat, write_file, write_json, write_parquet
from flowdeck.sinks.jdbc import append_jdbc

__all__ = ["append_jdbc", "write_csv", "write_dat", "write_file", "write_json", "write_parquet"]
