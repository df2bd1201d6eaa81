"""Landing and nightly warehouse jobs.

Each job stores its tables under a catalog database and shared folder chosen
per job and source folder (see :mod:`starforge.session`), replaces what an
earlier or stopped run left there, and returns a small summary of rows per
table computed from the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import raw_tables, star_store
from starforge.plans.warehouse import build_warehouse, land_raw
from starforge.sources.files import bulk_load_delimited, sanitized_for_bulk
from starforge.sources.schemas import FLOAT_EMPLOYEE_KEYS, RAW_COLUMNS, RAW_TABLES, type_name


def raw_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the eight raw tables whole into the landing schema; rows per table."""
    return land_raw(raw_tables(spark, source_dir), star_store(spark, "landing", source_dir))


def typed_source_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every declared column: table, column, position, type, rows and NULLs.

    Reading fails when a table lacks a declared column or holds it under
    another type.  Each table is profiled in one aggregate pass.
    """
    raw = raw_tables(spark, source_dir)
    parts = []
    for table in RAW_TABLES:
        df = raw[table]
        cols = RAW_COLUMNS[table]
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, (c, _) in enumerate(cols)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                            F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                            F.col(f"__n{i}").alias("null_count"))
                   for i, (c, _) in enumerate(cols)]
        parts.append(agg.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"),
                                F.explode(F.array(*entries)).alias("e")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "e.column_name", F.col("e.ordinal").cast("int").alias("ordinal"),
                      "e.data_type", "row_count", F.col("e.null_count").cast("long").alias("null_count"))


def land_sanitized(spark: SparkSession, raw: dict[str, DataFrame], job: str, source_dir: str):
    """Sanitize each raw table, stage it as delimited text and bulk-load it into an emptied table."""
    store = star_store(spark, job, source_dir)
    for table, df in raw.items():
        clean = sanitized_for_bulk(df, FLOAT_EMPLOYEE_KEYS.get(table, ()))
        bulk_load_delimited(clean, f"{store.location}/_staging/{table}", store.name(table), store.path(table))
    return store


def sanitized_bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw tables through sanitized delimited staging files; rows loaded per table."""
    raw = raw_tables(spark, source_dir)
    store = land_sanitized(spark, raw, "bulk_landing", source_dir)
    return store.row_counts(list(raw))


def warehouse_build_elt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly load-then-transform job: land raw tables unchanged, build and store the SQL-model star."""
    raw = raw_tables(spark, source_dir)
    landing = star_store(spark, "elt_landing", source_dir)
    land_raw(raw, landing)
    landed = {t: landing.read(t) for t in raw}
    return build_warehouse(landed, star_store(spark, "warehouse_elt", source_dir), "elt")


def warehouse_build_elt_sanitized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second load-then-transform entry point: land through the sanitized bulk load, then build the star."""
    raw = raw_tables(spark, source_dir)
    landing = land_sanitized(spark, raw, "elt_bulk_landing", source_dir)
    landed = {t: landing.read(t) for t in raw}
    return build_warehouse(landed, star_store(spark, "warehouse_elt_sanitized", source_dir), "elt")


def warehouse_build_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly transform-first job: build the star from the raw tables and store only the star."""
    raw = raw_tables(spark, source_dir)
    return build_warehouse(raw, star_store(spark, "warehouse_etl", source_dir), "etl")
