"""Calendar fields: English day and month names, seasons, orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.parse import col_

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]


def weekday_name(ts: Column | str) -> Column:
    return F.date_format(col_(ts), "EEEE")


def weekday_order(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(col_(ts)) + 1


def month_name(ts: Column | str) -> Column:
    return F.date_format(col_(ts), "MMMM")


def season(ts: Column | str) -> Column:
    m = F.month(col_(ts))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").when(m.isin(9, 10, 11), "Fall"))


def week_start(ts: Column | str) -> Column:
    """Monday of the week as a DATE."""
    return F.to_date(F.date_trunc("week", col_(ts)))
