"""Dense sequence keys and per-group row picks that stay balanced under skew.

A global ``row_number()`` runs in one task, and a window partitioned by a key
puts a hot key (or a large group of identical rows) into one task.  The
operators here count and number rows per (key, input partition) instead, so no
task ever holds more than one input partition's share of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import ensure_checkpoint_dir

_PID = "__sk_pid"


def _tag_partitions(df: DataFrame) -> DataFrame:
    """Add the input partition id and checkpoint, so every branch that reads the
    tagged rows sees the same ids even when a shuffle upstream is re-planned."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def _null_free_sort_columns(df: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Encode each ascending, NULLs-last sort column as (is_null, value-or-filler).

    The pairs sort like the original columns and hold no NULLs, so grouping,
    range partitioning and equi-joins on them need no null-safe handling.
    """
    names = []
    exprs = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, c in enumerate(order_cols):
        dtype = types[c]
        if isinstance(dtype, T.StringType):
            filler = F.lit("")
        elif isinstance(dtype, (T.DateType,)):
            filler = F.lit("1970-01-01").cast("date")
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            filler = F.lit(0).cast("timestamp").cast(dtype)
        elif isinstance(dtype, T.BooleanType):
            filler = F.lit(False)
        else:
            filler = F.lit(0).cast(dtype)
        exprs[f"__sk_n{i}"] = F.col(c).isNull()
        exprs[f"__sk_v{i}"] = F.coalesce(F.col(c), filler)
        names += [f"__sk_n{i}", f"__sk_v{i}"]
    return df.withColumns(exprs), names


def assign_sequence_keys(df: DataFrame, order_cols: Sequence[str], name: str,
                         start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` without gaps in ascending ``order_cols``, NULLs last.

    Rows with equal sort values take consecutive numbers in no set order.
    Plan: count rows per (sort values, input partition); an exclusive running
    total over those counts, computed per range partition plus the totals of
    earlier ranges, gives each group its first number; rows then number
    themselves within their (sort values, input partition) group.  The tagged
    rows are checkpointed, so the ids agree between the counting and the
    numbering branch.
    """
    enc, keys = _null_free_sort_columns(df, order_cols)
    tagged = _tag_partitions(enc)
    group_keys = keys + [_PID]

    counts = tagged.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("__sk_cnt"))
    ranged = counts.repartitionByRange(*[F.col(k).asc() for k in group_keys])
    # two branches read the range partitions, so they are fixed before
    ranged = ranged.withColumn("__sk_rp", F.spark_partition_id()).checkpoint()
    before_in_range = (
        Window.partitionBy("__sk_rp").orderBy(*group_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranged = ranged.withColumn("__sk_local", F.coalesce(F.sum("__sk_cnt").over(before_in_range), F.lit(0)))
    totals = ranged.groupBy("__sk_rp").agg(F.sum("__sk_cnt").alias("__sk_total"))
    # one row per range partition: a single-task window over it is cheap
    earlier = Window.orderBy("__sk_rp").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__sk_base", F.coalesce(F.sum("__sk_total").over(earlier), F.lit(0)))
    offsets = (
        ranged.join(F.broadcast(totals.select("__sk_rp", "__sk_base")), "__sk_rp")
        .select(*group_keys, (F.col("__sk_base") + F.col("__sk_local")).alias("__sk_first"))
    )

    within = Window.partitionBy(*group_keys).orderBy(F.col(_PID))
    numbered = tagged.withColumn("__sk_rn", F.row_number().over(within))
    out = numbered.join(offsets, group_keys, "inner")
    out = out.withColumn(name, (F.col("__sk_first") + F.col("__sk_rn") + F.lit(start - 1)).cast("long"))
    return out.drop(*keys, _PID, "__sk_rn", "__sk_first")


def dense_rank_keys(df: DataFrame, column: str, name: str, start: int = 1) -> DataFrame:
    """One row per distinct non-NULL ``column`` with its rank ``start..`` in ascending order."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    return assign_sequence_keys(distinct, [column], name, start).select(column, name)


def mark_one_per_group(df: DataFrame, group_cols: Sequence[str], name: str = "is_pick") -> DataFrame:
    """Flag exactly one row of each group (NULL is a group value), in no set order.

    Rows are numbered within (group, input partition), and the pick is the
    first row of the group's lowest input partition, so a hot group is spread
    over as many tasks as it spans input partitions.
    """
    base = _tag_partitions(df)
    w = Window.partitionBy(*group_cols, _PID).orderBy(F.col(_PID))
    tagged = base.withColumn("__mp_rn", F.row_number().over(w))
    lowest = base.groupBy(*group_cols).agg(F.min(_PID).alias("__mp_min"))
    renamed = lowest.select(*[F.col(c).alias(f"__mp_g{i}") for i, c in enumerate(group_cols)], "__mp_min")
    cond = reduce(lambda a, b: a & b,
                  [tagged[c].eqNullSafe(renamed[f"__mp_g{i}"]) for i, c in enumerate(group_cols)])
    out = tagged.join(renamed, cond, "inner")
    out = out.withColumn(name, (F.col(_PID) == F.col("__mp_min")) & (F.col("__mp_rn") == 1))
    return out.drop(_PID, "__mp_rn", "__mp_min", *[f"__mp_g{i}" for i in range(len(group_cols))])


def is_first_row(partition_cols: Sequence[str], order_cols: Sequence[Column]) -> Column:
    """Window flag: first row of its partition in the given order."""
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols)) == 1
