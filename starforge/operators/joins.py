"""Lookup joins: dimension keys and attributes fetched onto a larger table.

Which side is broadcast is left to Spark: it compares the bytes of a side with
``spark.sql.autoBroadcastJoinThreshold``, before the run from file sizes and again
while it runs.  A larger side is joined by shuffling, where AQE splits skewed keys.
Building a plan therefore starts no job.  A caller that would have to move a whole
fact for a few columns of a dimension may ask for a broadcast, see :func:`files_are_small`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key columns of a dimension are sent to every executor when its files hold at most so many bytes.
SENT_FILE_BYTES = 256 * 1024 * 1024


def file_bytes(df: DataFrame) -> int:
    """Bytes of the files that ``df`` reads; only the file system is asked, no job is started."""
    context = df.sparkSession.sparkContext
    paths = [context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(p).getLen() for p in paths)


def files_are_small(df: DataFrame, limit: int = SENT_FILE_BYTES) -> bool:
    """Whether ``df`` reads files, and these hold at most ``limit`` bytes."""
    return 0 < file_bytes(df) <= limit


def sent_if_small(dim: DataFrame) -> DataFrame:
    """``dim``, marked to be sent to every executor if its files are small."""
    return F.broadcast(dim) if files_are_small(dim) else dim


def _pairs(on: str | Sequence[str] | Mapping[str, str] | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, Mapping):
        return list(on.items())
    out = []
    for item in on:
        out.append((item, item) if isinstance(item, str) else (item[0], item[1]))
    return out


def _condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
               null_safe: bool) -> Column:
    conds = []
    for lk, rk in pairs:
        conds.append(left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk])
    return reduce(lambda a, b: a & b, conds)


def lookup(df: DataFrame, dim: DataFrame, on, columns: Iterable[str] | Mapping[str, str],
           null_safe: bool = False, how: str = "left") -> DataFrame:
    """Left join ``dim`` onto ``df`` and bring ``columns`` (``{dim_col: new_name}`` or names).

    A miss gives NULLs; repeated dimension keys multiply rows.  With
    ``null_safe`` a NULL key matches a NULL key.
    """
    pairs = _pairs(on)
    cols = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    keyed = dim.select(
        *[F.col(rk).alias(f"__lk{i}") for i, (_, rk) in enumerate(pairs)],
        *[F.col(src).alias(dst) for src, dst in cols.items()],
    )
    renamed = [(lk, f"__lk{i}") for i, (lk, _) in enumerate(pairs)]
    out = df.join(keyed, _condition(df, keyed, renamed, null_safe), how)
    return out.drop(*[f"__lk{i}" for i in range(len(pairs))])


def add_unnumbered(df: DataFrame, dim: DataFrame, key: str, found: str, columns: Sequence[str]) -> DataFrame:
    """Give each row of ``df`` whose ``found`` is NULL every row of ``dim`` whose ``key`` is NULL.

    The second half of a NULL-matching lookup, after one by plain equality.  All NULL keys match each other, so
    rows can multiply here many times over; done last, the copies are never moved.  ``columns`` are those of
    ``dim`` to fill in.  Rows without a match stay as they are.
    """
    unnumbered = dim.where(F.col(key).isNull()).select(F.col(key).isNull().alias("__un"), *[F.col(c).alias(f"__un_{c}") for c in columns])
    out = df.join(F.broadcast(unnumbered), df[found].isNull() == unnumbered["__un"], "left")
    return out.withColumns({c: F.coalesce(c, f"__un_{c}") for c in columns}).drop(*unnumbered.columns)


def lookup_null_matching(df: DataFrame, dim: DataFrame, on, columns, **kw) -> DataFrame:
    """:func:`lookup` where a NULL key also matches a NULL key."""
    return lookup(df, dim, on, columns, null_safe=True, **kw)


def lookup_chain(df: DataFrame, hops: Sequence[dict]) -> DataFrame:
    """Apply lookups in order; each hop may join on a column the previous one added.

    Each hop is a dict of :func:`lookup` keyword arguments (``dim``, ``on``,
    ``columns`` and optionally ``null_safe``).
    """
    for hop in hops:
        df = lookup(df, **hop)
    return df


def lookup_date_keys(df: DataFrame, dim_date: DataFrame, roles: Mapping[str, str],
                     date_col: str = "FullDate", key_col: str = "DateKey",
                     null_safe: bool = False) -> DataFrame:
    """One calendar lookup per role: ``{new_key_column: date_column_of_df}``.

    Both sides are compared as dates; dates outside the calendar give NULL.
    The calendar has one row per day, whatever the number of orders, so it is sent to every executor.
    """
    base = dim_date.select(F.col(date_col).cast("date").alias("d"), F.col(key_col).alias("k"))
    for new_col, src in roles.items():
        # a fresh projection per role keeps the joined calendar copies apart
        cal = base.select(F.col("d").alias("__cal_date"), F.col("k").alias("__cal_key"))
        probe = df.withColumn("__probe_date", F.col(src).cast("date"))
        cond = (probe["__probe_date"].eqNullSafe(cal["__cal_date"]) if null_safe
                else probe["__probe_date"] == cal["__cal_date"])
        df = (probe.join(F.broadcast(cal), cond, "left")
              .withColumnRenamed("__cal_key", new_col)
              .drop("__cal_date", "__probe_date"))
    return df


def join_order_lines(orders: DataFrame, details: DataFrame, key: str = "orderNumber") -> DataFrame:
    """Inner equi-join of order headers and lines; NULL keys never match."""
    return orders.join(details, key, "inner")


def with_scalar(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Attach the first cell of ``query`` to every row, or ``default`` when it has no rows.

    Runs as an uncorrelated scalar subquery; a NULL cell stays NULL, only a
    missing row takes the default.
    """
    first = query.columns[0]
    probe = query.select(F.struct(F.lit(True).alias("present"), F.col(first).alias("v")).alias("s")).limit(1)
    s = probe.scalar()
    value = s.getField("v")
    if default is not None:
        value = F.when(s.isNull(), F.lit(default)).otherwise(value)
    return df.withColumn(name, value)
