"""Reading calendar dates out of free-text sale dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with a 1-2 digit month and day and a 4-digit year.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# ISO year, year-month or year-month-day (1-2 digit month/day), optional 'T...' suffix.
ISO_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}(T.*)?)?)?\z"


def parse_sale_date(text: Column) -> Column:
    """Date read from a free-text sale date, NULL when no valid date can be read.

    Spaces around the text and anything after the first inner space (a time of
    day) are ignored. ``M/d/yyyy`` and ISO ``yyyy-M-d`` (optionally ``T...``) are
    accepted; a bare year or year-month means the first day. Impossible dates,
    two-digit years and other text give NULL; nothing raises under ANSI mode.
    """
    head = F.split_part(F.trim(text), F.lit(" "), F.lit(1))
    iso = F.regexp_replace(head, MDY_PATTERN, "$3-$1-$2")  # other texts stay as they are
    return F.when(iso.rlike(ISO_PATTERN), iso.try_cast("date"))


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` of a date as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
