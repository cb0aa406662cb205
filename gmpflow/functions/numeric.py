"""Number coercion: the stored tables use 0 for missing, and NaN sneaks in from scrapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_missing(c: Column | str) -> Column:
    """The value as a double with null, NaN and unreadable values read as 0."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def null_if_nan(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def above_zero(c: Column | str) -> Column:
    """True when the value is a number above 0 (null and NaN are not)."""
    return zero_if_missing(c) > 0
