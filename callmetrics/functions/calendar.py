"""Calendar expressions: reporting weeks run Monday to Sunday and are named
by their Sunday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rates import ColumnOrName, col_

# Origin of the week index used by trend lines: the first Sunday of 2024.
TREND_ORIGIN = dt.date(2024, 1, 7)


def week_ending(date: ColumnOrName) -> Column:
    """The Sunday on or after ``date``. ``weekday`` is 0 for Monday, so a
    Sunday maps to itself (``next_day`` would move it a week on)."""
    d = col_(date)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def as_date(value: ColumnOrName) -> Column:
    """Timestamp or ISO text to a date."""
    return F.to_date(col_(value))


def lag_days(date: ColumnOrName, submitted_at: ColumnOrName) -> Column:
    """Whole days from the activity day to the calendar day a line arrived;
    negative when it arrived before the day."""
    return F.datediff(F.to_date(col_(submitted_at)), col_(date))


def week_index(week: ColumnOrName, origin: dt.date = TREND_ORIGIN) -> Column:
    """Weeks since ``origin`` as a double: ``(week - origin) / 7``."""
    return F.datediff(col_(week), F.lit(origin)).cast("double") / F.lit(7.0)
