"""Row generators: number series, date spines and the bounds they span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import CLOCK_PARTS, intervals_between

def date_range(df: DataFrame, column: str, lo: str = "min_date", hi: str = "max_date") -> DataFrame:
    """Exactly one row with the smallest and largest non-NULL value of ``column``."""
    return df.agg(F.min(column).alias(lo), F.max(column).alias(hi))


def generate_series(spark: SparkSession, upper_bound: int, name: str = "generated_number") -> DataFrame:
    """Numbers 1..upper_bound in a distributed range; upper_bound must be positive."""
    if upper_bound <= 0:
        raise ValueError("generate_series needs a positive upper bound")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias(name))


def _lit_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    return F.lit(str(value)).cast("timestamp_ntz" if ":" in str(value) else "date")


def spine_from_bounds(bounds: DataFrame, start: str, end: str, datepart: str = "day",
                      include_end: bool = False, name: str | None = None) -> DataFrame:
    """``start``, ``start + 1 datepart``, ... from a one-row frame of bounds.

    There are as many rows as period boundaries lie between the bounds, so months from 15 January to
    20 March give 15 January and 15 February; ``include_end`` adds one.  An empty or reversed span gives
    no rows.  Parts of a day give timestamps without time zone, all others dates.
    """
    s, i = F.col(start), F.col("__i")
    last = intervals_between(start, end, datepart).cast("long") - (0 if include_end else 1)
    steps = bounds.select(start, F.explode(F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last))).alias("__i"))
    if datepart in CLOCK_PARTS:
        value = F.timestamp_add(datepart, i, s.cast("timestamp_ntz"))
    elif datepart in ("day", "week"):
        value = F.date_add(s, (i * (7 if datepart == "week" else 1)).cast("int"))
    else:
        value = F.add_months(s, (i * {"month": 1, "quarter": 3, "year": 12}[datepart]).cast("int"))
    return steps.select(value.alias(name or f"date_{datepart}"))


def date_spine(spark: SparkSession, datepart: str, start, end, include_end: bool = False,
               name: str | None = None) -> DataFrame:
    """Date spine between literal bounds (``'2018-01-01'``, dates, or columns of one row)."""
    bounds = spark.range(1).select(_lit_date(start).alias("__s"), _lit_date(end).alias("__e"))
    return spine_from_bounds(bounds, "__s", "__e", datepart, include_end, name)
