"""Corpus jobs over the tables of a source folder: documents, benchmark, labels and pages.

Each job applies one operator of this package to a whole table and returns its result as a table.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (decontamination, divergence, infilling, inner_products, licenses, mixing, repetition, sharding, simhash, substrings,
                           surrogates, toxicity, warc)
from starforge.session import job_location, warehouse_root

SHARDS = 8


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them: doc_id, item_id and word counts."""
    found = decontamination.benchmark_overlaps(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.drop("text_key")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in documents: doc_id, license, number of the first word, share of the notice found."""
    return licenses.scan_licenses(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes, and into which output shards."""
    planned = mixing.plan_mix(table(spark, source_dir, "documents"), shards=SHARDS)
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                          (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "source", "mix.shards")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each capture's payload and type."""
    path = f"{warehouse_root(spark)}/web-archive/{uuid.uuid4().hex}"
    warc.write_archives(table(spark, source_dir, "pages"), path)
    captures = warc.with_referred_page(warc.read_captures(spark, path, with_payload=False))
    return captures.select(
        F.col("metadata.page_id").cast("long").alias("page_id"), F.col("main.length").alias("payload_bytes"),
        F.col("main.digest").alias("payload_digest"), F.col("main.kind").alias("record_type"),
        F.col("refers_to_page").cast("long").alias("refers_to"), F.col("main.uri").alias("url"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicate_components(table(spark, source_dir, "documents"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold: sizes and a checksum."""
    found = substrings.remove_repeated_strings(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "kept.n_removed", "kept.n_spans",
                        F.sha2("kept.kept", 256).alias("kept_sha256"))


def documents_with_surrogates(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many there were.

    Who knows the key can recompute the surrogates.  Give a secret one to get the same surrogates in every run;
    without it each run draws its own.
    """
    replaced = surrogates.replace_personal_data(table(spark, source_dir, "documents"), key or secrets.token_hex(16))
    return replaced.select("doc_id", "text", "n_replaced")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether the quality rules keep it."""
    found = repetition.apply_quality_rules(table(spark, source_dir, "documents"))
    return found.select("doc_id", "measures.*")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents outside a fifth that is held out."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_toxicity_model(toxicity.labelled_sample(docs, table(spark, source_dir, "labels"), held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training shard of every document, its place there, and its virtual slot; shards weigh nearly the same.

    The map from slots to shards is kept with the warehouse, one for each source folder.
    """
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    placed = sharding.with_places(sharding.assign_shards(docs, SHARDS, map_path=job_location(spark, "shard_map", source_dir)))
    return placed.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that set each one apart."""
    return divergence.source_divergence(table(spark, source_dir, "documents"))


def infilling_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents as compressed frames, rearrange them for infilling, and report cuts and checksums."""
    path = f"{warehouse_root(spark)}/compressed-texts/{uuid.uuid4().hex}"
    infilling.with_frames(table(spark, source_dir, "documents").select("doc_id", "text")).drop("text").write.parquet(path, compression="none")
    done = infilling.with_digests(infilling.with_output(infilling.with_cuts(spark.read.parquet(path))))
    return done.select("doc_id", F.col("stored.chars").alias("n"), "cut.*", "digests.*")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, by exact integer scores."""
    return inner_products.top_products(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
