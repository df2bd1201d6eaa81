"""Column functions against known values, including NULL and edge inputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starforge.functions import dates, numeric


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (4, None, 3), (None, None, 2)],
                               "a int, b int, c int")
    out = rows(df.select(numeric.safe_add(["a", "b", "c"]), numeric.safe_subtract(["a", "b", "c"])))
    assert out == [(4, -2), (0, 0), (7, 1), (2, -2)]
    div = spark.createDataFrame([(6, 0), (10, 5), (0, 5), (17, None)], "n int, d int")
    assert [r[0] for r in div.select(numeric.safe_divide("n", "d")).collect()] == [None, 2.0, 0.0, None]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(190000.0,), (399999.99,), (400000.0,), (610000.0,), (None,), (600000.0,)], "v double")
    got = [r[0] for r in df.select(numeric.width_bucket("v", 200000, 600000, 4)).collect()]
    assert got == [0, 2, 3, 5, None, 5]
    lower = spark.createDataFrame([(15.0,), (20000.0,), (60000.0,)], "v double")
    assert [r[0] for r in lower.select(numeric.width_bucket("v", 5, 45, 4)).collect()][0] == 2
    assert [r[0] for r in lower.select(numeric.width_bucket("v", 0, 200000, 10)).collect()][1:] == [2, 4]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    mi, km = df.select(numeric.haversine_distance("a", "b", "c", "d", "mi"),
                       numeric.haversine_distance("a", "b", "c", "d", "km")).first()
    assert round(mi) == 267 and round(km) == 430
    with pytest.raises(ValueError):
        numeric.haversine_distance("a", "b", "c", "d", "ft")


def test_haversine_antipodes_stays_defined(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    mi = df.select(numeric.haversine_distance("a", "b", "c", "d")).first()[0]
    assert math.isclose(mi, math.pi * 3961.0, rel_tol=1e-9)


def test_calendar_variants(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)], "d date")
    elt = rows(df.select(*[c.alias(k) for k, c in dates.calendar_columns("d", "elt").items()]))
    etl = rows(df.select(*[c.alias(k) for k, c in dates.calendar_columns("d", "etl").items()]))
    assert elt[0][:2] == ("Sunday", 1) and elt[0][-1] is True
    assert etl[0][1] == 6 and etl[1][:2] == ("Monday", 0)
    assert rows(df.select(dates.date_key("d"))) == [(20240630,), (20240701,)]


def test_intervals_between(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 5)), (dt.date(2024, 3, 10), dt.date(2024, 3, 1)),
                                (None, dt.date(2024, 1, 1))], "a date, b date")
    got = rows(df.select(*[dates.intervals_between("a", "b", p) for p in ("day", "week", "month")]))
    assert got == [(5, 1, 1), (-9, -1, 0), (None, None, None)]
