"""Calendar columns: integer date keys, day and month names, period boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """A date as the integer ``yyyyMMdd`` (NULL stays NULL)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def with_date_key(df: DataFrame, column: str, name: str = "DateKey") -> DataFrame:
    return df.withColumn(name, date_key(column))


def calendar_columns(c: str | Column, variant: str = "elt") -> dict[str, Column]:
    """Calendar attributes of a date.

    ``elt`` numbers weekdays Sunday = 1 .. Saturday = 7; ``etl`` Monday = 0 ..
    Sunday = 6.  Day and month names are full English names.
    """
    d = _col(c)
    if variant == "elt":
        dow = F.dayofweek(d)
    elif variant == "etl":
        dow = F.weekday(d)
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return {
        "DayName": F.date_format(d, "EEEE"),
        "DayOfWeek": dow.cast("int"),
        "DayOfMonth": F.dayofmonth(d).cast("int"),
        "MonthName": F.date_format(d, "MMMM"),
        "MonthOfYear": F.month(d).cast("int"),
        "Quarter": F.quarter(d).cast("int"),
        "Year": F.year(d).cast("int"),
        "IsWeekend": F.dayofweek(d).isin(1, 7),
    }


def with_calendar_attributes(df: DataFrame, column: str, variant: str = "elt") -> DataFrame:
    return df.withColumns(calendar_columns(column, variant))


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(_col(c), F.weekday(_col(c)))


#: Parts of a day; spines and differences in them are timestamps without time zone.
CLOCK_PARTS = ("hour", "minute", "second")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def month_index(c: str | Column) -> Column:
    """``year * 12 + month`` of a date; differences count month boundaries."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)


def intervals_between(start: str | Column, end: str | Column, datepart: str) -> Column:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end`` (negative when reversed).

    Days count calendar days; weeks start on Monday; months, quarters and
    years count calendar period changes; hours, minutes and seconds count turns
    of the clock, without time zone.  NULL when either side is NULL.
    """
    s, e = _col(start), _col(end)
    part = datepart.lower()
    if part in CLOCK_PARTS:
        s, e = (F.date_trunc(part, c.cast("timestamp_ntz")).cast("timestamp_ntz") for c in (s, e))
        return F.timestamp_diff(part, s, e)
    if part == "day":
        out = F.datediff(e, s)
    elif part == "week":
        out = (F.datediff(week_start(e), week_start(s)) / 7).cast("int")
    elif part == "month":
        out = month_index(e) - month_index(s)
    elif part == "quarter":
        out = (F.year(e) * 4 + F.quarter(e)) - (F.year(s) * 4 + F.quarter(s))
    elif part == "year":
        out = F.year(e) - F.year(s)
    else:
        raise ValueError(f"unsupported datepart {datepart!r}")
    return out.cast("int")


def with_intervals_between(df: DataFrame, start: str, end: str, datepart: str,
                           name: str | None = None) -> DataFrame:
    return df.withColumn(name or f"{datepart}s_between", intervals_between(start, end, datepart))
