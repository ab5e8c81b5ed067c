"""Sources: file datasets and database relations read as DataFrames."""

from flowdeck.sources.files import read_csv, read_dat, read_file, read_json, read_parquet
from flowdeck.sources.jdbc import JdbcProfile, load_profile, read_jdbc

__all__ = [
    "JdbcProfile",
    "load_profile",
    "read_csv",
    "read_dat",
    "read_file",
    "read_jdbc",
    "read_json",
    "read_parquet",
]
