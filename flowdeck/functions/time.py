"""Time conversions that do not depend on the session time zone.

Event-time watermarks need ``TIMESTAMP`` (an instant) while the tables hold
``TIMESTAMP_NTZ`` (wall time).  These map wall time to the instant with the
same reading in UTC and back, so windows align to wall-clock midnight in any
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_as_instant(c: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)


def instant_as_ntz(c: Column) -> Column:
    micros = F.unix_micros(c)
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
