"""Broadcast a table only after its size is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

BROADCAST_BYTES = 32_000_000


def broadcast_if_small(side: DataFrame, row_bytes: int | Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``side``, stored once, and marked for broadcast if its rows, of ``row_bytes`` each, fit the limit.

    A larger side is joined by shuffling, where Spark splits hot keys.
    """
    ensure_checkpoint_dir(side.sparkSession)
    stored = side.checkpoint()
    size = stored.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(stored) if size <= limit else stored
