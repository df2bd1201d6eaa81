"""Database sources and sinks over JDBC.

Reads are split into ``num_partitions`` ranges of a numeric or date column so
that every executor pulls its own slice; the bounds only set the stride, no
row is filtered out.  Writes are batched and can truncate a table in place,
keeping its definition.  The JDBC driver of the database must be on the
cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def extract_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower_bound=None, upper_bound=None, num_partitions: int = 1,
                  properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table; with ``partition_column`` in ``num_partitions`` parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def extract_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None,
                  **partitioning) -> DataFrame:
    """Read what a query computes in the database (projections, aggregates, key lookups).

    With partitioning arguments the query is wrapped as a subquery so the
    range split can be applied to it.
    """
    if partitioning:
        return extract_table(spark, url, f"({sql}) AS q", properties=properties, **partitioning)
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, truncate: bool = True, batch_size: int = 1000,
                properties: Mapping[str, str] | None = None) -> None:
    """Replace a database table's rows: truncate it in place (keeping its definition) and insert in batches."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
