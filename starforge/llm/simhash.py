"""Near-duplicate texts by SimHash, found through deletion variants of fingerprint halves.

Two 64-bit fingerprints that differ in at most three bits have a 32-bit half that differs
in at most one.  So each fingerprint is indexed under 64 variants, each with one bit of one
half left out; fingerprints that may link meet under an equal variant, and their whole
distance is verified there.  Equal fingerprints are one node, however many texts share them.

A variant shared by more than ``bucket_size`` fingerprints is cut into parts, and each pair
of parts is compared in a task of its own: no task holds more than two parts and no pair is
left out.  A comparison returns links that join what is linked, not all linked pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.session import ensure_checkpoint_dir

SEED = 42
MAX_VARIANT_DISTANCE = 3  # two halves, one of them at most one bit apart


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash: a bit is set if over half the shingle hashes have it; no words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8)
    total, counts = len(hashes) // 8, np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * 2**14):  # counts of a slice fit 16 bits
        counts += np.unpackbits(hashes[at: at + 8 * 2**14]).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a long with the same 64 bits."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "long").asNondeterministic()(text.cast("binary"))


def joining_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within max_distance of each other, one less than each group's size."""
    left, links = np.asarray(members, np.int64), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= max_distance
            links += [(int(node), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _links_udf(max_distance: int):
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def of_batch(groups: pa.Array) -> pa.Array:
        found = (joining_links(g.values.to_numpy(), max_distance) for g in groups)
        return pa.array([[{"a": a, "b": b} for a, b in links] for links in found], kind)

    of_batch.__annotations__ = {"groups": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<a: long, b: long>>")


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 4096) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of the one column of the table."""
    if max_distance > MAX_VARIANT_DISTANCE:
        raise ValueError(f"max_distance is {max_distance}; one-bit variants of halves find at most {MAX_VARIANT_DISTANCE}")
    distinct = fingerprints.toDF("fp")
    half = F.expr("if(bit < 32, fp & 4294967295L, shiftrightunsigned(fp, 32))")
    variants = distinct.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fp", half.bitwiseAND(F.expr("~shiftleft(1L, bit % 32)")).bitwiseOR(F.expr("shiftleft(bigint(bit), 32)")).alias("variant"))
    parts = F.ceil(F.col("n") / bucket_size).cast("int")
    shared = variants.groupBy("variant").agg(F.count("fp").alias("n")).where("n > 1").select("variant", parts.alias("parts"))
    met = variants.join(shared, "variant").withColumn("part", F.expr("pmod(xxhash64(fp), parts)"))
    other = F.explode(F.expr("if(parts = 1, array(0L), filter(sequence(0L, parts - 1L), x -> x <> part))")).alias("other")
    groups = (met.select("fp", "variant", "part", other)
              .groupBy("variant", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
              .agg(F.sort_array(F.collect_list("fp")).alias("members")).where(F.size("members") > 1)
              .select("members").distinct())  # near fingerprints meet under many variants
    links = groups.select(F.explode(_links_udf(max_distance)("members")).alias("link"))
    return links.select("link.a", "link.b")


def _grouped_fingerprints(nodes: DataFrame, max_distance: int, bucket_size: int) -> DataFrame:
    """``nodes``, one row for each fingerprint ``fp``, with the ``root`` that all fingerprints of a group share."""
    roots = connected_components(fingerprint_links(nodes.select("fp"), max_distance, bucket_size))
    return nodes.join(roots, nodes["fp"] == roots["node"], "left").select(*nodes.columns, F.coalesce("component", "fp").alias("root"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 3, max_distance: int = 3, bucket_size: int = 4096) -> DataFrame:
    """(id, fingerprint, component_id) for every row; component_id is the smallest id reachable over links.

    Texts link if their fingerprints differ in at most ``max_distance`` bits.  NULL, empty and
    blank texts have fingerprint 0 and link like any other.  Repeated rows come back as often as
    they came.  Rows with a NULL id belong to their component and never name it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(docs[id_col].alias("id"), simhash(docs[text_col], shingle_words).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    rooted = _grouped_fingerprints(nodes, max_distance, bucket_size)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fp", "component_id"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_distance: int = 3, bucket_size: int = 4096) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows with a NULL id come after all others, and rows that share an id are told apart by their texts,
    so every group keeps a row, whatever ids it has.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_hash = F.xxhash64(docs[text_col])
    prints = docs.select(docs[id_col].alias("_id"), text_hash.alias("_hash"), simhash(docs[text_col], shingle_words).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min(F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_hash")).alias("first")).checkpoint()
    kept = _grouped_fingerprints(nodes, max_distance, bucket_size).groupBy("root").agg(F.min("first").alias("first")).select("first._id", "first._hash")
    is_row = lambda rows: docs[id_col].eqNullSafe(rows["_id"]) & (text_hash == rows["_hash"])
    found = docs.join(kept, is_row(kept), "left_semi")
    repeated = prints.groupBy("_id", "_hash").count().where("count > 1").drop("count")
    once = found.join(repeated, is_row(repeated), "left_anti")
    again = found.join(repeated, is_row(repeated), "left_semi")
    return once.unionByName(again.dropDuplicates([id_col, text_col]))
