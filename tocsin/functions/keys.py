"""Seeded, partition-independent ordering keys.

A row's place in a "random" order is the MD5 of ``seed:salt:id`` (hex) with
the id as tie-break. The key depends only on the row, so samples and splits
are identical whatever the partitioning or cluster size, and the same order
can be written in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(id_col: Column | str, seed: int, salt: str) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), c.cast("string")))


def unix_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def unix_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(unix_day(ts), "month")
