"""NULL-safe arithmetic, equal-width buckets and great-circle distance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Earth radius in miles used for great-circle distances, and miles -> kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(fields: Sequence[str | Column]) -> Column:
    """Row-wise sum with NULL counted as 0."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    return reduce(lambda a, b: a + b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_subtract(fields: Sequence[str | Column]) -> Column:
    """First field minus the rest, NULL counted as 0."""
    if len(fields) < 2:
        raise ValueError("safe_subtract needs at least two fields")
    parts = [F.coalesce(_col(f), F.lit(0)) for f in fields]
    return reduce(lambda a, b: a - b, parts)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """True division; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def width_bucket(expr: str | Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket 1..n over ``[min_value, max_value)``; 0 below, n + 1 at or above the top.

    A value on an inner boundary goes to the upper bucket.  The position is
    scaled before dividing so that exact boundaries do not suffer rounding.
    """
    if num_buckets <= 0 or max_value <= min_value:
        raise ValueError("width_bucket needs num_buckets > 0 and max_value > min_value")
    v = _col(expr).cast("double")
    inner = F.floor((v - F.lit(float(min_value))) * F.lit(float(num_buckets))
                    / F.lit(float(max_value - min_value))) + F.lit(1)
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(None))
        .when(v < F.lit(float(min_value)), F.lit(0))
        .when(v >= F.lit(float(max_value)), F.lit(num_buckets + 1))
        .otherwise(F.least(inner, F.lit(num_buckets)))
        .cast("long")
    )


def with_safe_add(df: DataFrame, fields: Sequence[str], name: str = "safe_sum") -> DataFrame:
    return df.withColumn(name, safe_add(fields))


def with_safe_subtract(df: DataFrame, fields: Sequence[str], name: str = "safe_difference") -> DataFrame:
    return df.withColumn(name, safe_subtract(fields))


def with_safe_divide(df: DataFrame, numerator: str, denominator: str, name: str = "safe_ratio") -> DataFrame:
    return df.withColumn(name, safe_divide(numerator, denominator))


def with_width_bucket(df: DataFrame, expr: str, min_value: float, max_value: float,
                      num_buckets: int, name: str = "bucket") -> DataFrame:
    return df.withColumn(name, width_bucket(expr, min_value, max_value, num_buckets))


def haversine_distance(lat1: str | Column, lon1: str | Column, lat2: str | Column,
                       lon2: str | Column, unit: str = "mi") -> Column:
    """Great-circle distance in miles (``mi``) or kilometres (``km``).

    The haversine term is clamped at 1 so rounding never takes ``asin`` past its domain.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def with_haversine_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                            unit: str = "mi", name: str | None = None) -> DataFrame:
    return df.withColumn(name or f"distance_{unit}", haversine_distance(lat1, lon1, lat2, lon2, unit))
