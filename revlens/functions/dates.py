"""Date validation for the text dates of the raw extracts.

A date string is valid when it is exactly ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` (24-hour)
and names a real calendar day and time. Everything else (null, empty, ``2016-02-30``,
``0000-00-00 00:00:00``, ``31/12/2016``, ``n/a``) is missing. ANSI mode is on in Spark 4, so
the parsing uses the ``try_`` forms, which give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_day(raw: Column | str) -> Column:
    """The day named by a valid date string, without its time; null when invalid."""
    s = _col(raw)
    return (
        F.when(s.rlike(DATE_ONLY), F.try_to_date(s, "yyyy-MM-dd"))
        .when(
            s.rlike(DATE_TIME),
            F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
    )


def month_end(day: Column | str) -> Column:
    """Last day of the day's month; null stays null."""
    return F.last_day(_col(day))
