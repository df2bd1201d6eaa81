"""Change sets between nightly copies of a table, from which any night can be restored.

Instead of a full copy per night, only the rows added or removed since the night before are stored, with the
number of copies, one partition per night.  A table is a multiset here: repeated rows count, NULL equals NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.warehouse import StarStore

NIGHT = "night"


def _difference(after: DataFrame, before: DataFrame, night: dt.date, columns: Sequence[str]) -> DataFrame:
    """Distinct rows whose number of copies (``copies``) differs, with the sign of the change as a word."""
    both = after.select(*columns, "copies").unionByName(before.select(*columns, (-F.col("copies")).alias("copies")))
    return (both.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies != 0")
            .select(F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"), F.abs("copies").alias("copies"), *columns,
                    F.lit(night).alias(NIGHT)))


def _counted(store: StarStore, table: str, columns: Sequence[str], until) -> DataFrame:
    """Distinct rows of the table on a night, with their number of copies."""
    sign = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    return store.read(table).where(until).groupBy(*columns).agg(F.sum(sign).alias("copies")).where("copies != 0")


def record_night(store: StarStore, table: str, night: dt.date, rows: DataFrame) -> DataFrame:
    """Store what changed in ``rows`` since the last recorded night before ``night``; return all change sets.

    Recording a night again with the same rows changes nothing.  With other rows, the next night's change set is
    adjusted in the same step, so later nights stay as they were recorded.
    """
    columns = rows.columns
    now = rows.withColumn("copies", F.lit(1).cast("long"))
    if not store.exists(table):
        return store.store_partitions(table, _difference(now, now.limit(0), night, columns), NIGHT)
    changes = _difference(now, _counted(store, table, columns, F.col(NIGHT) < night), night, columns)
    following = store.read(table).where(F.col(NIGHT) > night).agg(F.min(NIGHT)).first()[0]
    nights = [night]
    if following is not None:
        changes = changes.unionByName(_difference(_counted(store, table, columns, F.col(NIGHT) <= following), now, following, columns))
        nights.append(following)
    return store.store_partitions(table, changes, NIGHT, nights)


def restore_night(store: StarStore, table: str, night: dt.date) -> DataFrame:
    """The table as it was recorded on ``night``, or on the last recorded night before it; repeats included."""
    columns = [c for c in store.read(table).columns if c not in (NIGHT, "change", "copies")]
    counted = _counted(store, table, columns, F.col(NIGHT) <= night)
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*columns)
