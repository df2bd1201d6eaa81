"""Shared plumbing of the named jobs: reading sources and choosing where to store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.warehouse import StarStore
from starforge.session import job_database, job_location
from starforge.sources.raw import read_sources
from starforge.sources.schemas import RAW_TABLES


def raw_tables(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    """The raw tables under ``source_dir``, checked against their declared schemas."""
    return read_sources(spark, source_dir, tables or RAW_TABLES)


def star_store(spark: SparkSession, job: str, source_dir: str) -> StarStore:
    """Catalog database and folder for the tables one job stores for one source folder."""
    return StarStore(spark, job_database(job, source_dir), job_location(spark, job, source_dir))
