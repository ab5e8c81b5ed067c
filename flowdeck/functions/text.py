"""Column expressions over names, addresses, emails and feed file names.

Everything is a built-in Spark expression (codegen, no Python) except
Unicode normalisation, which Spark SQL lacks; ``nfc`` is an Arrow-batched
pandas UDF around the standard library's ``unicodedata``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space as Java regex sees it (\s plus the Unicode separators).
_WS = r"[\s\p{Z}]"


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; null stays null."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else x)


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column) -> Column:
    """Null, empty, or only white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def squeeze_ws(c: Column) -> Column:
    """Trim both ends and replace inner runs of white space by one space."""
    return F.regexp_replace(strip_ws(c), rf"{_WS}+", " ")


def norm_name(c: Column) -> Column:
    """NFC, trimmed, lower-cased: spelling variants of one name compare equal."""
    return F.lower(strip_ws(nfc(c)))


def title_words(c: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest."""
    words = F.split(c, " ")
    cased = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, " "))


def clean_name(c: Column) -> Column:
    """NFC, trimmed, single inner spaces, each word capitalised."""
    return title_words(squeeze_ws(nfc(c)))


def drop_date(source_file: Column) -> Column:
    """Date of a feed drop: the first run of eight digits in the file name read
    as YYYYMMDD; null when there is none or it is not a valid date."""
    digits = F.regexp_extract(source_file, r"([0-9]{8})", 1)
    return F.when(digits != F.lit(""), F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def email_key(email: Column) -> Column:
    """Trimmed, lower-cased email; null unless it contains '@'."""
    e = F.lower(strip_ws(email))
    return F.when(F.instr(e, "@") > 0, e)


def email_local(email: Column) -> Column:
    """Text before the last '@' of the trimmed email; null without '@'."""
    e = strip_ws(email)
    at = F.length(e) - F.locate("@", F.reverse(e)) + 1
    return F.when(F.instr(e, "@") > 0, F.substring(e, F.lit(1), at - 1))


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@' of the trimmed email; null without '@'."""
    e = strip_ws(email)
    return F.when(F.instr(e, "@") > 0, F.lower(F.substring_index(e, "@", -1)))


# LOCAL@DOMAIN.LETTERS, local and domain free of '@' and white space.
VALID_EMAIL = r"^[^@\s]+@[^@\s]+\.[A-Za-z]+$"


def email_ok(email: Column) -> Column:
    """The trimmed email has the form LOCAL@DOMAIN.LETTERS; false when null."""
    return F.coalesce(strip_ws(email).rlike(VALID_EMAIL), F.lit(False))


def house_number(address: Column) -> Column:
    """First token of an address read leniently as a 32-bit integer."""
    token = F.substring_index(address, " ", 1)
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("int"))


def house_digits(address: Column) -> Column:
    """First token of an address when it is only ASCII digits, else null."""
    token = F.substring_index(address, " ", 1)
    return F.when(token.rlike(r"^[0-9]+$"), token)
