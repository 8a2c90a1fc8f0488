"""Defaults for fields absent on the wire.

The stored tables never hold NULL: an absent string is ``""``, an absent
number ``0``, an absent flag ``false`` and an absent vehicle status ``2``
(in transit, the feed format's default).  So an unknown delay reads as on
time downstream, which is how the stored tables have always behaved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STATUS = 2


def default_string(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def default_int(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("int")


def default_long(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def default_flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def default_status(c: Column) -> Column:
    return F.coalesce(c, F.lit(DEFAULT_STATUS)).cast("int")
