"""Column functions for raw release dates collected from track searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole years that a nanosecond timestamp can hold; dates outside are rejected.
MIN_YEAR = 1678
MAX_YEAR = 2261

_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH = r"\A[0-9]{4}-[0-9]{2}\z"
_YEAR = r"\A[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(c: Column | str) -> Column:
    """Year of a ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` date as bigint, else null.

    The whole text must have one of those shapes in ASCII digits, the month must
    be 01-12, the day must exist in that month and year, and the year must lie
    in 1678-2261. Anything else, null included, gives null.
    """
    s = _col(c)
    is_day, is_month, is_year = s.rlike(_DAY), s.rlike(_MONTH), s.rlike(_YEAR)
    shaped = is_day | is_month | is_year
    year = F.when(shaped, F.substring(s, 1, 4).cast("int"))
    month = F.when(is_day | is_month, F.substring(s, 6, 2).cast("int")).when(is_year, F.lit(1))
    day = F.when(is_day, F.substring(s, 9, 2).cast("int")).when(is_month | is_year, F.lit(1))
    month_ok = month.between(1, 12)
    year_ok = year.between(MIN_YEAR, MAX_YEAR)
    # The month's last day, computed only once year and month are known to be valid.
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = F.when(year_ok & month_ok, day.between(F.lit(1), last_day)).otherwise(F.lit(False))
    return F.when(shaped & valid, year.cast("long"))


def date_precision(c: Column | str) -> Column:
    """'null', 'day', 'month', 'year' or 'invalid' for a raw release date."""
    s = _col(c)
    ok = release_year(s).isNotNull()
    return (
        F.when(s.isNull(), "null")
        .when(ok & s.rlike(_DAY), "day")
        .when(ok & s.rlike(_MONTH), "month")
        .when(ok & s.rlike(_YEAR), "year")
        .otherwise("invalid")
    )
