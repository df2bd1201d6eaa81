"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, source_dir) and returns a table; its result is stored and read again
as the next stage's documents.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import decontamination, mixing, repetition, sharding, simhash
from starforge.llm.jobs import SHARDS, table
from starforge.session import job_location, warehouse_root


def drop_repetitive(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return repetition.apply_quality_rules(docs, measures_col="_measures").where("_measures.kept").drop("_measures")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, at most three differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix of weighted sources: documents of a repeated source come more than once."""
    return mixing.mix_sources(docs, shards=SHARDS).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document with its training shard and its place there; the map of shards is kept for the next run."""
    return sharding.with_places(sharding.assign_shards(docs, SHARDS, map_path=job_location(spark, "pipeline_shard_map", source_dir)))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; each run stores its stages in a folder of its own."""
    folder = f"{warehouse_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
