"""Data-quality checks.  Each returns its violating rows; no rows means the check passes.

Grouped checks aggregate with partial (map-side) aggregation, so a hot group
costs no more than any other.  Order-based checks use
:mod:`starforge.operators.ordered` and
:func:`starforge.operators.sequence.mark_one_per_group` instead of windows
over whole groups.  :func:`quality_report` turns violation frames into one
summary row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.ordered import neighbour_value
from starforge.operators.sequence import mark_one_per_group


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], rcols: Sequence[str] | None = None) -> Column:
    rcols = rcols or cols
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in zip(cols, rcols)],
                  F.lit(True))


# ---------------------------------------------------------------- row checks

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def check_unique_integers(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """:func:`check_unique` for integers that lie close together, such as issued numbers.

    Each stretch of 32,768 numbers is one bitmap of 4 KB, merged before the shuffle.  Only where a stretch has
    more rows than bits are its numbers grouped one by one.
    """
    keys = df.where(F.col(column).isNotNull()).select(column, F.bitmap_bucket_number(column).alias("__stretch"))
    repeated = (keys.groupBy("__stretch").agg(F.count("*").alias("rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(column))).alias("bits"))
                .where("rows > bits").select("__stretch"))
    return check_unique(keys.join(repeated, "__stretch", "left_semi"), column, count_name)


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``to.field``."""
    parents = to.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    return df.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("__parent"), "left_anti")


def check_relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                              from_condition: str | Column | None = None,
                              to_condition: str | Column | None = None) -> DataFrame:
    """:func:`check_relationships` after filtering each side; one row per orphan row."""
    child = df if from_condition is None else df.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    return check_relationships(child, column, parent, field)


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Combinations of ``columns`` held by more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence, count_name: str = "n_records") -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows outside the bounds (which may be expressions); NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        lo = F.expr(min_value) if isinstance(min_value, str) else F.lit(min_value)
        bad = bad | ~(c >= lo if inclusive else c > lo)
    if max_value is not None:
        hi = F.expr(max_value) if isinstance(max_value, str) else F.lit(max_value)
        bad = bad | ~(c <= hi if inclusive else c < hi)
    return df.where(F.coalesce(bad, F.lit(False)))


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values that occur."""
    return df.where(F.col(column).isin(list(values))).select(column).distinct()


def check_expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows where the predicate is false; NULL passes.  ``column`` is put in front of a text predicate."""
    if isinstance(expression, str):
        pred = F.expr(f"`{column}` {expression}" if column else expression)
    else:
        pred = expression
    return df.where(~F.coalesce(pred, F.lit(True)))


def check_columns_equal(df: DataFrame, actual: str, expected: str) -> DataFrame:
    """Rows where two columns differ; NULL on either side passes."""
    return df.where(F.col(actual) != F.col(expected))


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows equal to '' (after trimming spaces by default); NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == F.lit(""))


# ------------------------------------------------------------ group checks

def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = (),
                       count_name: str = "n_records") -> DataFrame:
    """Groups (or the whole table) without a non-NULL ``column``; an empty ungrouped table fails."""
    if not group_by:
        agg = df.agg(F.count(column).alias("__filled"), F.count(F.lit(1)).alias(count_name))
    else:
        agg = df.groupBy(*group_by).agg(F.count(column).alias("__filled"), F.count(F.lit(1)).alias(count_name))
    return agg.where(F.col("__filled") == 0).drop("__filled")


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = (),
                       value_name: str = "value", count_name: str = "n_records") -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value; all-NULL groups pass.

    Uses min = max, which one partial aggregation answers, instead of a
    distinct count.
    """
    aggs = [F.min(column).alias("__lo"), F.max(column).alias("__hi"), F.count(F.lit(1)).alias(count_name)]
    agg = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return (agg.where(F.col("__lo").isNotNull() & (F.col("__lo") == F.col("__hi")))
            .select(*group_by, F.col("__lo").alias(value_name), count_name))


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                              group_by: Sequence[str] = (), share_name: str = "fill_share") -> DataFrame:
    """Groups whose non-NULL share lies outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double")).alias(share_name)
    agg = df.groupBy(*group_by).agg(share) if group_by else df.agg(share)
    s = F.col(share_name)
    return agg.where((s < F.lit(at_least)) | (s > F.lit(at_most)))


def _side_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Full outer join of per-group row counts; groups match null-safely, absent counts 0."""
    g = list(group_by)
    ca = a.groupBy(*g).agg(F.count(F.lit(1)).alias("a_count"))
    cb = b.groupBy(*g).agg(F.count(F.lit(1)).alias("b_count"))
    cb = cb.select(*[F.col(c).alias(f"__b_{c}") for c in g], "b_count")
    if not g:
        # one aggregate row per side: the full join pairs them
        joined = ca.join(cb, F.lit(True), "full")
        return joined.select(F.coalesce("a_count", F.lit(0)).alias("a_count"),
                             F.coalesce("b_count", F.lit(0)).alias("b_count"))
    joined = ca.join(cb, _null_safe_on(ca, cb, g, [f"__b_{c}" for c in g]), "full")
    keys = [F.when(F.col("a_count").isNotNull(), F.col(c)).otherwise(F.col(f"__b_{c}")).alias(c) for c in g]
    return joined.select(*keys, F.coalesce("a_count", F.lit(0)).cast("long").alias("a_count"),
                         F.coalesce("b_count", F.lit(0)).cast("long").alias("b_count"))


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                         ignore_missing: bool = False) -> DataFrame:
    """Groups whose row counts differ, with ``diff_count`` = |a - b|.

    A group absent on one side counts 0 there; ``ignore_missing`` instead
    passes such groups.
    """
    counts = _side_counts(a, b, group_by)
    if ignore_missing:
        counts = counts.where((F.col("a_count") > 0) & (F.col("b_count") > 0))
    return (counts.withColumn("diff_count", F.abs(F.col("a_count") - F.col("b_count")))
            .where(F.col("diff_count") != 0))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                          ignore_missing: bool = False) -> DataFrame:
    """Groups where ``a`` has no fewer rows than ``b``; ``row_count_delta`` is the excess, or 1 on a tie."""
    counts = _side_counts(a, b, group_by)
    if ignore_missing:
        counts = counts.where((F.col("a_count") > 0) & (F.col("b_count") > 0))
    delta = F.when(F.col("a_count") == F.col("b_count"), F.lit(1)).otherwise(F.col("a_count") - F.col("b_count"))
    return counts.where(F.col("a_count") >= F.col("b_count")).withColumn("row_count_delta", delta.cast("long"))


def check_recency(df: DataFrame, field: str, datepart: str, interval: int,
                  ignore_time_component: bool = False, group_by: Sequence[str] = (),
                  as_of: dt.date | dt.datetime | None = None, newest_name: str = "most_recent",
                  null_fails: bool = True) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus ``interval`` ``datepart``s.

    ``as_of`` fixes "now" for repeatable runs.  Groups without any value fail
    unless ``null_fails`` is false; an empty table has no groups and passes.
    """
    now = F.lit(as_of) if as_of is not None else F.current_timestamp()
    value = F.col(field)
    if ignore_time_component:
        value = F.to_date(value)
        now = F.to_date(now)
    agg = df.groupBy(*group_by).agg(F.max(value).alias(newest_name)) if group_by else \
        df.agg(F.max(value).alias(newest_name), F.count("*").alias("__rows")).where("__rows > 0").drop("__rows")
    unit = datepart.upper()
    threshold = F.timestamp_add(unit, F.lit(-interval), now.cast("timestamp_ntz"))
    newest = F.col(newest_name).cast("timestamp_ntz")
    bad = newest < threshold
    if null_fails:
        bad = bad | F.col(newest_name).isNull()
    return agg.where(bad)


# ---------------------------------------------------------- order checks

def check_sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                            group_by: Sequence[str] = (), previous_name: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``column`` is not the previous row's value plus ``interval``.

    Rows are ordered by ``column`` within each group; the first row of a group
    passes and a repeated value fails.  The previous distinct value comes from
    :func:`neighbour_value`; of rows sharing a value, one compares with it and
    the others with their own value.
    """
    g = list(group_by)
    prev = previous_name or f"previous_{column}"
    rows = df.where(F.col(column).isNotNull())
    distinct = rows.select(*g, column).distinct()
    with_prev = neighbour_value(distinct, g, column, "__sv_prev", "previous")
    picked = mark_one_per_group(rows, g + [column], "__sv_pick")
    pairs = with_prev.select(*[F.col(c).alias(f"__sv_g{i}") for i, c in enumerate(g)],
                             F.col(column).alias("__sv_v"), "__sv_prev")
    cond = _null_safe_on(picked, pairs, g + [column], [f"__sv_g{i}" for i in range(len(g))] + ["__sv_v"])
    joined = picked.join(pairs, cond, "inner")
    previous = F.when(F.col("__sv_pick"), F.col("__sv_prev")).otherwise(F.col(column))
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), previous.cast("timestamp_ntz"))
        current = F.col(column).cast("timestamp_ntz")
    else:
        expected = previous + F.lit(interval)
        current = F.col(column)
    out = joined.withColumn(prev, previous).where(previous.isNotNull() & (current != expected))
    return out.drop("__sv_pick", "__sv_prev", "__sv_v", *[f"__sv_g{i}" for i in range(len(g))])


def check_mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                                    gaps: str = "allowed", zero_length_range_allowed: bool = False,
                                    reason_name: str = "reason") -> DataFrame:
    """Rows whose range is invalid or runs into the next range of its partition.

    Ranges are ordered by ``lower`` then ``upper`` (NULLs first).  A row fails
    with ``null_bound`` when a bound is NULL, ``not_increasing`` when
    ``lower < upper`` (``<=`` with zero-length ranges allowed) is false, and
    ``overlap`` (or ``gap`` / ``no_gap``) when ``upper`` against the next
    range's ``lower`` breaks the ``gaps`` rule (``<=`` allowed, ``=`` not
    allowed, ``<`` required).  The last range needs no successor.

    A range's successor is another range with the same ``lower`` unless it is
    the last of those (largest ``upper``); then it is the next distinct
    ``lower`` of the partition, found by :func:`neighbour_value`.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    p = list(partition_by)
    lo, hi = F.col(lower), F.col(upper)
    dated = df.where(lo.isNotNull())
    # newest upper per (partition, lower) marks the last range among equal lowers
    tops = dated.groupBy(*p, lower).agg(F.max(upper).alias("__mx_top"))
    with_next = neighbour_value(tops.select(*p, lower), p, lower, "__mx_next", "next")
    nxt = with_next.select(*[F.col(c).alias(f"__mx_n{i}") for i, c in enumerate(p)],
                           F.col(lower).alias("__mx_nl"), "__mx_next")
    info = tops.join(nxt, _null_safe_on(tops, nxt, p + [lower],
                                        [f"__mx_n{i}" for i in range(len(p))] + ["__mx_nl"]), "inner")
    info = info.select(*[F.col(c).alias(f"__mx_k{i}") for i, c in enumerate(p)],
                       F.col(lower).alias("__mx_kl"), "__mx_top", "__mx_next")
    picked = mark_one_per_group(dated, p + [lower, upper], "__mx_pick")
    cond = _null_safe_on(picked, info, p + [lower], [f"__mx_k{i}" for i in range(len(p))] + ["__mx_kl"])
    joined = picked.join(info, cond, "inner")
    is_last = F.coalesce(hi == F.col("__mx_top"), F.lit(False)) & F.col("__mx_pick")
    next_lower = F.when(is_last, F.col("__mx_next")).otherwise(lo)
    ops = {"allowed": lambda a, b: a <= b, "not_allowed": lambda a, b: a == b, "required": lambda a, b: a < b}
    follows = ops[gaps](hi, next_lower)
    valid = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    word = {"allowed": "overlap", "not_allowed": "gap_or_overlap", "required": "no_gap"}[gaps]
    reason = (F.when(lo.isNull() | hi.isNull(), F.lit("null_bound"))
              .when(~valid, F.lit("not_increasing"))
              .when(next_lower.isNotNull() & ~follows, F.lit(word)))
    checked = joined.withColumn(reason_name, reason).where(F.col(reason_name).isNotNull())
    checked = checked.drop("__mx_pick", "__mx_top", "__mx_next", "__mx_kl",
                           *[f"__mx_k{i}" for i in range(len(p))])
    undated = df.where(lo.isNull()).withColumn(reason_name, F.lit("null_bound"))
    return checked.unionByName(undated)


# ------------------------------------------------------------ set checks

def check_equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Symmetric set difference tagged ``which_diff``; duplicates ignored, NULL equals NULL."""
    cols = list(compare_columns) if compare_columns else list(a.columns)
    sa, sb = a.select(*cols), b.select(*cols)
    return (sa.subtract(sb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(sb.subtract(sa).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                               count_name: str = "num_rows") -> DataFrame:
    """(value, row count) pairs found on one side only; NULL is a value."""
    ca = a.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    cb = b.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias(count_name))
    return (ca.subtract(cb).select(F.lit("a_minus_b").alias("which_diff"), column, count_name)
            .unionByName(cb.subtract(ca).select(F.lit("b_minus_a").alias("which_diff"), column, count_name)))


# ---------------------------------------------------------------- report

@dataclass(kw_only=True)
class Outcome:
    """What a failure count means: ``severity='warn'`` caps the outcome at warn."""
    severity: str = "error"
    warn_if: Callable[[Column | int], Column | bool] = field(default=lambda n: n != 0)
    error_if: Callable[[Column | int], Column | bool] = field(default=lambda n: n != 0)

    def status(self, failures: int) -> str:
        if self.severity != "warn" and self.error_if(failures):
            return "error"
        return "warn" if self.warn_if(failures) else "pass"


@dataclass
class Check(Outcome):
    """One check: a name and its violations frame.

    ``failures`` turns the violations into the failure count (default: row
    count).  ``where`` narrows the violations that count.
    """
    name: str
    violations: DataFrame
    failures: Callable[[DataFrame], Column] | None = None
    where: str | Column | None = None


@dataclass
class RowChecks(Outcome):
    """Checks that look at one row at a time, for one table: the condition under which each fails.

    A condition that is NULL passes.
    """
    table: str
    rows: DataFrame
    fails_if: Mapping[str, Column]


REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and ``pass`` / ``warn`` / ``error``.

    Every check is one global aggregate over its violations; the small results
    are unioned.
    """
    parts = []
    for chk in checks:
        v = chk.violations if chk.where is None else chk.violations.where(chk.where)
        count = chk.failures(v) if chk.failures else F.count(F.lit(1))
        agg = v.agg(F.coalesce(count, F.lit(0)).cast("long").alias("failures"))
        n = F.col("failures")
        if chk.severity == "warn":
            status = F.when(chk.warn_if(n), F.lit("warn")).otherwise(F.lit("pass"))
        else:
            status = (F.when(chk.error_if(n), F.lit("error"))
                      .when(chk.warn_if(n), F.lit("warn")).otherwise(F.lit("pass")))
        parts.append(agg.select(F.lit(chk.name).alias("check_name"), "failures", status.alias("status")))
    return reduce(DataFrame.unionByName, parts)


def with_failed_checks(rows: DataFrame, fails_if: Mapping[str, Column], column: str = "failed_checks") -> tuple[DataFrame, Observation]:
    """Add the names of the checks each row fails, and an observation that counts them.

    The counts are there once any action has run over all rows, such as storing them: the checks need no
    scan of their own.
    """
    seen = Observation()
    failed = {name: F.coalesce(bad, F.lit(False)) for name, bad in fails_if.items()}
    names = F.array_compact(F.array(*[F.when(bad, name) for name, bad in failed.items()]))
    return rows.withColumn(column, names).observe(seen, *[F.count_if(bad).alias(name) for name, bad in failed.items()]), seen


def store_and_report(checks: Sequence[Check | RowChecks], save: Callable[[str, DataFrame], object]) -> DataFrame:
    """Store the violating rows of all checks and report them like :func:`quality_report`.

    ``save(name, rows)`` stores a table.  Failures are counted while rows are written.  All row checks of a
    table share one scan and one stored table, ``violations_<table>``, where ``failed_checks`` names the checks
    each row fails; any other check has a table ``violations_<check>`` of its own.
    """
    report = []
    for chk in checks:
        if isinstance(chk, RowChecks):
            flagged, seen = with_failed_checks(chk.rows, chk.fails_if)
            save(f"violations_{chk.table}", flagged.where(F.size("failed_checks") > 0))
            counts = {name: seen.get.get(name, 0) for name in chk.fails_if}
        else:
            seen = Observation()
            v = chk.violations if chk.where is None else chk.violations.where(chk.where)
            save(f"violations_{chk.name}", v.observe(seen, (chk.failures(v) if chk.failures else F.count(F.lit(1))).alias("failures")))
            counts = {chk.name: seen.get.get("failures") or 0}
        report += [(name, n, chk.status(n)) for name, n in counts.items()]
    return SparkSession.active().createDataFrame(report, REPORT_SCHEMA)
