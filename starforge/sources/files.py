"""File sources and the delimited bulk-load path.

``load_csv`` reads headed seed files with per-column type overrides.
``bulk_load_delimited`` stages a table as headerless pipe-delimited text and
loads it back by position into an emptied table, aborting on a malformed row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.cleaning import blank_to_null, restore_integer_keys, sanitize_text, string_columns
from starforge.sources.sinks import replace_rows

# Delimited staging format: pipe-separated, backtick-quoted, NULL and '' both empty.
STAGE_OPTIONS = {"sep": "|", "quote": "`", "escape": "`", "nullValue": "", "emptyValue": "",
                 "dateFormat": "yyyy-MM-dd", "header": "false",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def load_csv(spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None,
             infer: bool = True, empty_as_null: bool = True) -> DataFrame:
    """Load a headed, comma-separated file with standard double-quote quoting.

    Columns named in ``column_types`` get that type; the others are inferred
    (or read as text when ``infer`` is false).  Empty fields, quoted or not,
    become NULL when ``empty_as_null``.  Leading spaces and case are kept.
    """
    overrides = dict(column_types or {})
    quoting = {"header": "true", "escape": '"', "multiLine": "true"}
    header = spark.read.options(**quoting).csv(path).columns
    if all(c in overrides for c in header):
        ddl = ", ".join(f"`{c}` {overrides[c]}" for c in header)
        df = spark.read.schema(ddl).options(**quoting).option("mode", "FAILFAST").csv(path)
    else:
        df = (spark.read.options(**quoting).option("inferSchema", str(infer).lower())
              .option("mode", "FAILFAST").csv(path))
        df = df.select(*[F.col(f"`{c}`").cast(overrides[c]).alias(c) if c in overrides else F.col(f"`{c}`")
                         for c in df.columns])
    return blank_to_null(df) if empty_as_null else df


def stage_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless pipe-delimited text (one folder of compressed part files)."""
    df.write.mode("overwrite").options(**STAGE_OPTIONS, compression="gzip").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged text by position under ``schema``; any malformed row fails the read."""
    return spark.read.schema(schema).options(**STAGE_OPTIONS).option("mode", "FAILFAST").csv(path)


def bulk_load_delimited(df: DataFrame, stage_path: str, table: str, location: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Stage ``df`` as delimited text, then load it by position into the emptied ``table``.

    The staged text is parsed in full (every column, ``FAILFAST``) before the
    table is touched, so a malformed row aborts the load and leaves the table
    as it was.  Empty strings read back as NULL.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    stage_delimited(df, stage_path)
    loaded = read_delimited(spark, stage_path, schema)
    loaded.write.format("noop").mode("overwrite").save()
    return replace_rows(spark, loaded, table, location)


def sanitized_for_bulk(df: DataFrame, integer_keys: tuple[str, ...] = ()) -> DataFrame:
    """Text made bulk-safe and float keys made integers, ready for :func:`bulk_load_delimited`."""
    out = sanitize_text(df, string_columns(df))
    return restore_integer_keys(out, integer_keys) if integer_keys else out
