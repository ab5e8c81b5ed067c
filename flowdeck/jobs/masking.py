"""Copies of database tables for test environments, with personal text hidden.

Each value becomes a keyed digest (HMAC-SHA-256).  Equal texts of one kind get
equal pseudonyms in every table, so joins, groups and distinct counts come out
as in the original; without the key nobody can tell which text is behind one,
nor test a guess.

The key travels to the tasks inside the function.  As a SQL literal it would
be faster, but it would then stand in query plans and event logs.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.sinks.files import write_parquet
from flowdeck.sources.files import read_parquet
from flowdeck.workspace import fresh_dir, read_table

#: Personal columns of each table.
PERSONAL = {"users": ["name", "email", "address"], "accounts": ["name"]}
LEAST_KEY_BYTES = 16


def pseudonym(column: Column, kind: str, key: bytes) -> Column:
    """``kind-`` and 64 hex digits for each text, the empty one included; null stays null."""
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the masking key needs at least {LEAST_KEY_BYTES} bytes")
    start = kind.encode() + b"\0"

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else f"{kind}-{hmac.digest(key, start + text.encode(), 'sha256').hex()}" for text in texts], dtype=object)

    return masked(column)


def masked_copy(df: DataFrame, columns: list[str], key: bytes) -> DataFrame:
    """``df`` with pseudonyms in ``columns``, whose names are the kinds; all else is unchanged."""
    return df.withColumns({name: pseudonym(F.col(name), name, key) for name in columns})


def masked_database_copy(spark: SparkSession, data_dir: str, key: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Write masked copies of users and accounts below ``out_dir`` and return their ids with the pseudonyms.

    One key gives the same pseudonyms in every run.  Without one, a random key
    serves this run alone and is then forgotten.
    """
    key, out_dir = key or secrets.token_bytes(32), out_dir or fresh_dir(spark, "masked")
    for table, columns in PERSONAL.items():
        write_parquet(masked_copy(read_table(spark, data_dir, table), columns, key), f"{out_dir}/{table}", mode="errorifexists")
    users, accounts = (read_parquet(spark, f"{out_dir}/{table}") for table in PERSONAL)
    none = F.lit(None).cast("string")
    return users.select(F.lit("users").alias("source"), "id", "name", "email", "address").unionByName(
        accounts.select(F.lit("accounts").alias("source"), "id", "name", none.alias("email"), none.alias("address"))
    )
