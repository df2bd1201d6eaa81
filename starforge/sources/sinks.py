"""Table sinks: store, replace, truncate-and-reload and partition refresh.

Tables are catalog tables whose files live at an explicit shared location, so
a job can find them by name and every executor can write them.  Rows go
to a new folder, and the table is switched to it when they are complete, so a
stopped job leaves the old rows in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES = "100"  # of one task that writes partitions


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; files of its tables go to ``location`` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _writer(df: DataFrame, partition_by: Sequence[str] | None, rebalance: bool):
    if partition_by and rebalance:
        # AQE splits large partition values and merges small ones before the write
        df = df.hint("rebalance", *partition_by)
    return df.write


def _write_version(df: DataFrame, location: str, partition_by: Sequence[str] | None, rebalance: bool) -> str:
    """Write the rows to a new folder under ``location`` and return it.

    A task keeps a file open for each of its partition values; only if there are very many does it sort its rows by them.
    """
    folder = f"{location.rstrip('/')}/version-{uuid.uuid4().hex}"
    w = _writer(df, partition_by, rebalance)
    with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        (w.partitionBy(*partition_by) if partition_by else w).parquet(folder, compression="zstd")
    return folder


def create_or_replace(spark: SparkSession, df: DataFrame, name: str, location: str,
                      partition_by: Sequence[str] | None = None, rebalance: bool = True) -> DataFrame:
    """Fill a new folder under ``location``, then define the table anew on it."""
    folder = _write_version(df, location, partition_by, rebalance)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    # partitions are the folders, so a change of location is one step
    with _setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        _drop(spark, name)
        spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING parquet {parts} LOCATION '{folder}'")
    return spark.table(name)


def replace_rows(spark: SparkSession, df: DataFrame, name: str, location: str,
                 partition_by: Sequence[str] | None = None, rebalance: bool = True) -> DataFrame:
    """Load ``df`` in place of the table's rows, keeping its definition; create it when missing.

    The rows are written to a new folder and the table is switched to it once they are complete:
    readers see the old rows or the new ones, and a failed load leaves the old ones.  Earlier
    folders stay until the owner of the warehouse clears them.  Columns are matched by name.
    """
    if not table_exists(spark, name):
        return create_or_replace(spark, df, name, location, partition_by, rebalance)
    target = spark.table(name).schema.fields
    missing = [f.name for f in target if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows for {name} lack columns {missing}")
    folder = _write_version(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target]),
                            location, partition_by, rebalance)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def store_bucketed(df: DataFrame, name: str, location: str, key: str, buckets: int) -> DataFrame:
    """Store the rows in ``buckets`` hash buckets of ``key``, in a new folder under ``location``.

    Tables with equally many buckets of the same key are joined on it without moving either one.  Choose the number
    so that a bucket of the largest table fits a task.
    """
    spark = df.sparkSession
    _drop(spark, name)
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .option("path", f"{location.rstrip('/')}/version-{uuid.uuid4().hex}").saveAsTable(name))
    return spark.table(name)


def _home(spark: SparkSession, name: str) -> str:
    """The folder that holds the versions of a table."""
    rows = spark.sql(f"DESCRIBE FORMATTED {quote(name)}").where("col_name = 'Location'").collect()
    return rows[0].data_type.rsplit("/version-", 1)[0]


def truncate_reload(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Reload a table in place: its name, column order, types and properties stay.

    The table must exist unless ``location`` is given to create it.
    """
    if not table_exists(spark, name):
        if location is None:
            raise ValueError(f"table {name} does not exist and no location was given")
        return create_or_replace(spark, df, name, location)
    return replace_rows(spark, df, name, location or _home(spark, name))


def _drop(spark: SparkSession, name: str) -> None:
    """Forget a table or view; stored rows stay where they are."""
    if table_exists(spark, name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {quote(name)}")


def _versions(spark: SparkSession, name: str) -> list[int]:
    """Numbers of the versions that the catalog lists for a partitioned table, oldest first."""
    database, table = name.rsplit(".", 1)
    found = spark.sql(f"SHOW TABLES IN {quote(database)} LIKE 'version_*_of_{table.lower()}'").collect()
    return sorted(int(r.tableName.split("_")[1]) for r in found if r.tableName.endswith(f"_of_{table.lower()}"))


def version_name(name: str, number: int) -> str:
    """Catalog name of one version of a partitioned table."""
    database, table = name.rsplit(".", 1)
    return f"{database}.version_{number}_of_{table.lower()}"


def _clause(column: str, value) -> str:
    escaped = None if value is None else str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"`{column}` = " + ("NULL" if value is None else f"'{escaped}'")


def partition_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each partition of a table, by its ``column = value`` clause, for one partition column."""
    out = {}
    for folder in {unquote(file).rsplit("/", 1)[0] for file in spark.table(table).inputFiles()}:
        column, value = folder.rsplit("/", 1)[1].split("=", 1)
        out[_clause(column, None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value))] = folder
    return out


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, location: str, partition_by: str, values: Collection | None = None,
                       rebalance: bool = True) -> DataFrame:
    """Put ``df`` in place of the partitions listed in ``values`` (default: of all), in one step for readers.

    ``name`` is a view on the current version.  A version is a catalog table that maps each partition to the
    folder of the load that wrote it last, so untouched partitions are listed again and not copied.  The view
    moves on when the new version is complete: readers see all old partitions or all new ones, also after a load
    that stopped half way.  A listed partition without rows in ``df`` is gone afterwards, and rows of a stored
    partition that is not listed are an error.  Two loads at once take the same version number, and the later
    one fails.  The version before stays for readers on their way.  ``rebalance=False`` is for rows that already
    lie together by partition.
    """
    kept, known = {}, _versions(spark, name)
    current = _current_version(spark, name)
    if current is not None:
        fields = spark.table(name).schema.fields
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in fields])
        if values is not None:
            gone = {_clause(partition_by, v) for v in values}
            kept = {clause: folder for clause, folder in partition_folders(spark, version_name(name, current)).items() if clause not in gone}
    folder = _write_version(df, location, [partition_by], rebalance)
    number = max(known, default=0) + 1
    table = version_name(name, number)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {quote(table)} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")
    if kept:
        spark.sql(f"ALTER TABLE {quote(table)} ADD " + " ".join(f"PARTITION ({clause}) LOCATION '{at}'" for clause, at in kept.items()))
    if current is None:
        _drop(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT * FROM {quote(table)}")
    for old in known:
        if old != current:
            spark.sql(f"DROP TABLE {quote(version_name(name, old))}")
    return spark.table(name)


def _current_version(spark: SparkSession, name: str) -> int | None:
    """Number of the version that the view reads; None if there is no such view."""
    if not table_exists(spark, name) or spark.catalog.getTable(name).tableType != "VIEW":
        return None
    text = spark.sql(f"DESCRIBE EXTENDED {quote(name)}").where("col_name = 'View Text'").first().data_type
    return int(text.rsplit("version_", 1)[1].split("_")[0])


def write_path(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
               rebalance: bool = True) -> DataFrame:
    """Overwrite a Parquet dataset at ``path`` and return it read back."""
    w = _writer(df, partition_by, rebalance).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table", location: str | None = None) -> DataFrame:
    """Store a model's rows as a table at ``location``, or expose them as a temporary view."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"kind must be 'table' or 'view', got {kind!r}")
    if location is None:
        raise ValueError("a stored table needs a location")
    return replace_rows(spark, df, name, location)
