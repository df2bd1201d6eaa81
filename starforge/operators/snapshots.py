"""Compare large stored tables by digests, reading only the rows that can differ.

A snapshot keeps a table's rows in hash buckets, and beside them digests on two levels: of each bucket and
of each part of a bucket.  Equal rows have equal hashes, so they lie in the same bucket and part of any
snapshot.  Two snapshots are compared by their bucket digests first, then by the part digests of differing
buckets, and only the rows of differing parts are read and subtracted.  A bucket is a folder; inside, rows are
sorted by part, so the statistics of the Parquet files let a scan skip the other parts.

A digest is the number of rows and the sum of their 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.keys import row_hash
from starforge.operators.quality import check_equality

BUCKETS = 64
PARTS = 256
BUCKET, PART = "_bucket", "_part"
PART_DIGESTS = f"{PART} int, rows long, digest decimal(38,0), {BUCKET} int"


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows or part digests of a snapshot; an empty table has no bucket folders to take its columns from."""
    schema = PART_DIGESTS if name == "parts" else f"{spark.read.parquet(f'{path}/columns').schema.toDDL()}, {PART} int, {BUCKET} int"
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def write_snapshot(df: DataFrame, path: str, buckets: int = BUCKETS, parts: int = PARTS) -> None:
    """Store the rows of ``df`` and their digests under ``path``, which must not exist yet."""
    spark = df.sparkSession
    df.limit(0).write.parquet(f"{path}/columns")
    whole = row_hash(df.columns)
    dealt = df.withColumns({BUCKET: F.pmod(whole, F.lit(buckets)).cast("int"), PART: F.pmod(F.shiftright(whole, 32), F.lit(parts)).cast("int")})
    dealt.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, PART).write.partitionBy(BUCKET).parquet(f"{path}/rows")
    digest = F.sum(row_hash(df.columns).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")
    (_read(spark, path, "rows").groupBy(BUCKET, PART).agg(F.count("*").alias("rows"), digest)
     .repartitionByRange(BUCKET, PART).sortWithinPartitions(BUCKET, PART).write.parquet(f"{path}/parts"))
    (_read(spark, path, "parts").groupBy(BUCKET).agg(F.sum("rows").alias("rows"), F.sum("digest").cast("decimal(38,0)").alias("digest"))
     .coalesce(1).write.parquet(f"{path}/buckets"))


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    side = lambda df, sign: df.select(*keys, (F.col("rows") * sign).alias("rows"), (F.col("digest") * sign).alias("digest"))
    return side(a, 1).unionByName(side(b, -1)).groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest")).where("rows != 0 or digest != 0").select(*keys)


def compare_snapshots(spark: SparkSession, a: str, b: str) -> DataFrame:
    """Rows that only one of two snapshots holds, as :func:`~starforge.operators.quality.check_equality` gives them.

    Both must have the same columns and the same numbers of buckets and parts.  Repeated rows count once.
    """
    totals = (spark.read.parquet(f"{side}/buckets") for side in (a, b))
    buckets = [r[0] for r in _differing(*totals, [BUCKET]).collect()]  # at most one row a bucket
    own = lambda side, name: _read(spark, side, name).where(F.col(BUCKET).isin(buckets))
    parts = _differing(own(a, "parts"), own(b, "parts"), [BUCKET, PART]).select(F.struct(BUCKET, PART)).collect()
    wanted = F.lit(False)
    for bucket in buckets:
        wanted |= (F.col(BUCKET) == bucket) & F.col(PART).isin([p[0][PART] for p in parts if p[0][BUCKET] == bucket])
    left, right = (own(side, "rows").where(wanted).drop(BUCKET, PART) for side in (a, b))
    return check_equality(left, right)
