"""Readers for the raw tables (one Parquet dataset per table under a location)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema, type_name


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds it under another type."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one table under ``location`` as stored (``<location>/<table>.parquet``)."""
    return spark.read.parquet(table_path(location, table))


def check_declared(df: DataFrame, table: str) -> DataFrame:
    """Fail when ``df`` lacks a declared column of ``table`` or has it under another type.

    Returns the declared columns in declared order, then the others as they are.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    declared = raw_schema(table)
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {type_name(actual[field.name])}, "
                f"declared {type_name(field.dataType)}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*declared.names, *[F.col(f"`{c}`") for c in df.columns if c not in declared.names])


def read_sources(spark: SparkSession, location: str,
                 tables: Iterable[str] = RAW_TABLES, strict: bool = True) -> dict[str, DataFrame]:
    """Scan raw tables under their declared schemas.

    With ``strict`` a table that lacks a declared column or has it under another type is
    rejected (:class:`SchemaMismatch`); otherwise the declared columns are read
    with the declared schema forced on the scan.
    """
    out = {}
    for table in tables:
        if table not in RAW_COLUMNS:
            raise KeyError(f"unknown raw table {table}")
        if strict:
            out[table] = check_declared(read_table(spark, location, table), table)
        else:
            out[table] = spark.read.schema(raw_schema(table)).parquet(table_path(location, table))
    return out
