"""Remove passages that an earlier document holds already, whatever their place in the text.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a smaller id.

1. Every string of that length contains an anchor: the smallest hash of the 16-byte strings in it, so
   equal strings have equal anchors.  The piece of text around an anchor that holds all strings with this
   anchor is known by hashes: one of the whole piece, and one of each side, the anchor with ``SIDE`` bytes
   before or after it.  Only these hashes are compared between documents.
2. A piece that an earlier document has too is covered.  Two different pieces share a string only if they
   share a side, so a piece whose sides stand in no other document is done.
3. Of the other pieces, one copy each is cut out of the texts.  Pieces that share an anchor meet in one block,
   for which a run-length index is built: the Burrows-Wheeler transform of the block as runs, with a sample of
   the earliest document at the run and match boundaries.  Each piece is streamed backwards through it, one LF
   step per byte, and at each byte the index tells the earliest document with the same ``LENGTH`` bytes.

Anchors with very many different pieces are not indexed: their strings are grouped one by one, which Spark
spreads over all tasks.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.sizes import broadcast_if_small
from starforge.llm.words import TextBlock, mixed, text_blocks
from starforge.session import warehouse_root

LENGTH = 50
ANCHOR = 16
REACH = LENGTH - ANCHOR  # bytes of a string that can stand before or after its anchor
SIDE = REACH // 2  # a string goes on for so many bytes at one side of its anchor at least
PLACE_BITS = np.uint64(28)
BUCKET_BYTES = 16_000_000
BLOCK_PIECES = 20_000
INDEX_PIECES = 1_500
PIECES_PER_ANCHOR = 20_000
ANCHORS_AT_ONCE = 300_000  # of one batch
COMPARED, SPEAKER, WANTED, COVERED = range(4)  # what a task sends an anchor for


def anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 16 bytes at every place, and the places of the anchors of all strings of LENGTH bytes in one text."""
    n = len(block.data)
    if n < LENGTH:
        return np.zeros(n, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate((block.data, np.zeros(16, np.uint8)))
    eight = lambda at: np.ndarray((n,), np.uint64, buffer=padded, offset=at, strides=(1,))
    hashes = mixed(mixed(eight(0)) + eight(8))
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(n, dtype=np.uint64)
    width, step = REACH + 1, 1
    while step * 2 <= width:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step:])
    least = least[: n - LENGTH + 1]
    sizes = np.diff(block.offsets)
    ends = np.repeat(block.offsets[1:], sizes)[: len(least)]
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)[np.arange(len(least)) + LENGTH <= ends]
    return hashes, place[np.diff(place, prepend=-1) != 0]


def piece_hashes(hashes: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """32-bit hashes of both sides of each anchor and of its whole piece, in texts from ``low`` to ``high``.

    A side that the text cuts off is 0.
    """

    def joined(start: list[np.ndarray], value: np.ndarray) -> np.ndarray:
        for at in start:
            value = mixed(value) + hashes[at]
        return np.maximum(mixed(value) >> np.uint64(32), np.uint64(1)).astype(np.uint32)

    none, last = np.zeros(len(place), np.uint64), len(hashes) - 1
    left = joined([np.maximum(place - SIDE, 0), np.maximum(place - 1, 0), place], none)
    right = joined([place, np.minimum(place + SIDE - 1, last), np.minimum(place + SIDE, last)], none)
    start, stop = np.maximum(place - REACH, low), np.minimum(place + LENGTH, high)
    steps = [*range(-REACH, REACH, ANCHOR), REACH]
    whole = joined([np.clip(place + o, start, stop - ANCHOR) for o in steps], ((place - start) * 256 + stop - start).astype(np.uint64))
    return [np.where(place - SIDE >= low, left, 0).astype(np.uint32), np.where(place + ANCHOR + SIDE <= high, right, 0).astype(np.uint32), whole]


def _groups(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(least id, greatest id, first index) of the rows with the same value, for every row."""
    order = np.lexsort((ids, values))
    first = np.flatnonzero(np.concatenate(([True], np.diff(values[order]) != 0)))
    size = np.diff(np.append(first, len(values)))
    out = [np.empty(len(values), np.int64) for _ in range(3)]
    for target, of_group in zip(out, (ids[order[first]], ids[order[first + size - 1]], order[first])):
        target[order] = np.repeat(of_group, size)
    return tuple(out)


def _piece_keys(left: np.ndarray, right: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return mixed((left.astype(np.uint64) << np.uint64(32) | right) + mixed(whole.astype(np.uint64)))


def repeated_pieces(texts: DataFrame, buckets: int) -> DataFrame:
    """(key, id, start, length, at, piece_key) of the pieces that an earlier document has or may share a string with.

    ``piece_key`` is NULL for a piece that an earlier document has.  A batch of texts settles what it sees itself:
    it sends the earliest document of each piece, and where different documents share a side, one of them speaks
    for all.  So a passage in a third of all documents weighs no more in its bucket than a few places a batch.
    """

    def found_in(batch: pa.RecordBatch):
        """Columns (anchor, text, place, text size, three hashes) of the anchors, some blocks of texts at a time."""
        found, count, at = [], 0, 0
        for block in text_blocks(batch["text"]):
            hashes, place = anchors(block)
            text = block.text_of(place)
            low, high = block.offsets[text], block.offsets[text + 1]
            found.append([hashes[place], *(x.astype(np.int32) for x in (at + text, place - low, high - low)), *piece_hashes(hashes, place, low, high)])
            at, count = at + len(block.offsets) - 1, count + len(place)
            if count > ANCHORS_AT_ONCE:
                yield list(map(np.concatenate, zip(*found)))
                found, count = [], 0
        if count:
            yield list(map(np.concatenate, zip(*found)))

    def send(batches):
        for batch in batches:
            keys, numbers = batch["key"].to_numpy(), batch["id"].to_numpy()
            for anchor, text, place, size, *sides in found_in(batch):
                ids = numbers[text]
                role = np.where(ids > _groups(_piece_keys(*sides), ids)[0], COVERED, COMPARED).astype(np.int8)
                speaks = np.zeros(len(role), bool)
                for side in sides[:2]:
                    own = np.flatnonzero((role != COVERED) & (side != 0))
                    if len(own):
                        least, greatest, first = _groups(side[own], ids[own])
                        speaks[own[first[least != greatest]]] = True
                        role[own[least != greatest]] = WANTED
                bucket = (anchor % np.uint64(buckets)).astype(np.int32)
                aside = buckets + int(keys[text[0]]) % buckets
                for kind, chosen in enumerate((role == COMPARED, speaks, role == WANTED, role == COVERED)):
                    own = np.flatnonzero(chosen)
                    if kind in (COMPARED, SPEAKER):
                        own = own[np.argsort(bucket[own], kind="stable")]
                        parts = np.split(own, np.flatnonzero(np.diff(bucket[own])) + 1)
                    else:
                        parts = [own]
                    for part in parts:
                        if not len(part):
                            continue
                        held, index, owner = np.unique(text[part], return_index=True, return_inverse=True)
                        columns = [keys[held], numbers[held], size[part][index], owner.astype(np.int32), place[part],
                                   *[s[part if kind != COVERED else part[:0]].view(np.int32) for s in sides]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(bucket[part[0]]) if kind in (COMPARED, SPEAKER) else aside]), pa.array([kind], pa.int32()),
                             *[pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]],
                            names=["bucket", "kind", "keys", "ids", "sizes", "owners", "places", "lefts", "rights", "wholes"])

    def settle(table: pa.Table) -> pa.Table:
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
        texts, counts = (np.concatenate([c.value_lengths().to_numpy() for c in table[name].chunks]) for name in ("keys", "places"))
        owner = flat("owners") + np.repeat(np.cumsum(texts) - texts, counts)
        key, ids, size, place = flat("keys")[owner], flat("ids")[owner], flat("sizes")[owner], flat("places")
        kind = np.repeat(table["kind"].to_numpy(), counts)
        piece, covered = np.zeros(len(kind), np.uint64), kind == COVERED
        sides = [flat(name).view(np.uint32) for name in ("lefts", "rights", "wholes")]
        piece[~covered] = _piece_keys(*sides)
        chosen = kind >= WANTED
        if table["bucket"][0].as_py() < buckets:
            covered = ids > _groups(piece, ids)[0]
            chosen = covered.copy()
            for side in sides[:2]:
                own = np.flatnonzero(~covered & (side != 0) | (kind == SPEAKER) & (side != 0))
                if len(own):
                    least, greatest, first = _groups(side[own], ids[own])
                    spoken = np.isin(side[own], side[own][kind[own] == SPEAKER])
                    chosen[own[(least != greatest) | spoken]] = True
            chosen &= kind == COMPARED
        key, ids, size, place, piece, covered = (x[chosen] for x in (key, ids, size, place, piece, covered))
        start = np.maximum(place - REACH, 0)
        return pa.table({"key": key, "id": ids, "start": start, "length": np.minimum(place + LENGTH, size) - start, "at": place - start,
                         "piece_key": pa.array(piece.view(np.int64), mask=covered)})

    lists = "keys array<long>, ids array<long>, sizes array<int>, owners array<int>, places array<int>, lefts array<int>, rights array<int>, wholes array<int>"
    sent = texts.mapInArrow(send, f"bucket long, kind int, {lists}")
    return sent.groupBy("bucket").applyInArrow(settle, "key long, id long, start int, length int, at int, piece_key long")


def cut_pieces(texts: DataFrame) -> DataFrame:
    """(piece_key, first, at, piece): the bytes of the ``pieces`` listed with each text."""

    def cut(batches):
        for batch in batches:
            listed = batch["pieces"].combine_chunks() if isinstance(batch["pieces"], pa.ChunkedArray) else batch["pieces"]
            for text, pieces in zip(batch["text"], listed):
                text, fields = text.as_py(), pieces.values
                start, length = (fields.field(name).to_pylist() for name in ("start", "length"))
                yield pa.RecordBatch.from_arrays(
                    [fields.field("piece_key"), fields.field("id"), fields.field("at"), pa.array([text[a: a + n] for a, n in zip(start, length)], pa.binary())],
                    names=["piece_key", "first", "at", "piece"])

    return texts.select("text", "pieces").mapInArrow(cut, "piece_key long, first long, at int, piece binary")


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of pieces, with the earliest document of each match class.

    A match class is a range of suffixes with the same first LENGTH bytes.  The suffix array is only
    needed to build the index and is not kept.
    """

    def __init__(self, pieces: list[bytes], first: np.ndarray):
        sizes = np.array([len(p) for p in pieces])
        self.ends = np.cumsum(sizes + 1) - 1  # place of each piece's end mark
        text = np.frombuffer(b"\0".join(pieces) + b"\0" * 9, np.uint8)
        n = int(self.ends[-1]) + 1
        owner = np.repeat(np.arange(len(pieces)), sizes + 1)
        to_end = self.ends[owner] - np.arange(n)
        # first eight bytes, big-endian, cut at the end mark; then prefix doubling
        key = np.ndarray((n,), ">u8", buffer=text, strides=(1,)).astype(np.uint64)
        cut = np.maximum(8 - to_end, 0).astype(np.uint64) * np.uint64(8)
        key = np.where(cut >= 64, np.uint64(0), key >> np.minimum(cut, np.uint64(63)) << np.minimum(cut, np.uint64(63)))
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([True], np.diff(key[order]) != 0))
        rank = np.empty(n, np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        step, same = 8, None
        while True:
            if step == 32:  # equal first LENGTH bytes: equal first 32 and equal last 32 of them
                same = rank
            tied = np.flatnonzero(~new | np.append(~new[1:], False))
            if not len(tied) and step >= 32:
                break
            at = order[tied]
            ended = to_end[at] < step  # no more bytes: pieces keep their order
            follow = np.where(ended, at, rank[np.minimum(at + step, n - 1)])
            sort = np.lexsort((follow, rank[at]))
            at, follow, ended, old = at[sort], follow[sort], ended[sort], rank[at][sort]
            fresh = np.concatenate(([True], (old[1:] != old[:-1]) | (follow[1:] != follow[:-1]))) if len(at) else np.zeros(0, bool)
            order[tied], new[tied] = at, fresh
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(fresh, tied, 0))
            step *= 2
        # match classes and their earliest document
        left, right = order[:-1], order[1:]
        inside = np.minimum(to_end[left], to_end[right]) >= LENGTH
        equal = inside & (same[left] == same[right]) & (same[np.minimum(left + LENGTH - 32, n - 1)] == same[np.minimum(right + LENGTH - 32, n - 1)])
        self.class_start = np.flatnonzero(np.concatenate(([True], ~equal)))
        self.earliest = np.minimum.reduceat(first[owner[order]], self.class_start)
        # runs of the transform; LF maps a run to consecutive places
        before = np.where(order > 0, text[order - 1], 0)
        self.run_start = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        length = np.diff(np.append(self.run_start, n))
        by_byte = np.argsort(before[self.run_start], kind="stable")
        self.run_to = np.empty(len(length), np.int64)
        self.run_to[by_byte] = np.cumsum(length[by_byte]) - length[by_byte]
        self.end_rank = rank[self.ends]
        self.sizes = sizes

    def covered(self, first: np.ndarray) -> list[np.ndarray]:
        """For each piece, where strings of LENGTH bytes start that a document before its first one has."""
        place, left = self.end_rank.copy(), self.sizes.copy()
        found_piece, found_at = [], []
        active = np.arange(len(place))
        for _ in range(int(self.sizes.max(initial=0))):
            run = np.searchsorted(self.run_start, place[active], side="right") - 1
            place[active] = self.run_to[run] + place[active] - self.run_start[run]
            left[active] -= 1
            match = self.earliest[np.searchsorted(self.class_start, place[active], side="right") - 1] < first[active]
            match &= self.sizes[active] - left[active] >= LENGTH
            found_piece.append(active[match])
            found_at.append(left[active][match])
            active = active[left[active] > 0]
        piece, at = np.concatenate(found_piece), np.concatenate(found_at)
        order = np.lexsort((at, piece))
        return np.split(at[order], np.searchsorted(piece[order], np.arange(1, len(place))))


def _with_partner(pieces: list[bytes], at: np.ndarray) -> np.ndarray:
    """Pieces that can share a string with another: one side of the anchor goes on equally for 17 bytes."""
    reach, seen = LENGTH - (LENGTH - ANCHOR) // 2, {}
    sides = [(p[a: a + reach], p[max(0, a + ANCHOR - reach): a + ANCHOR] + b"<") for p, a in zip(pieces, at.tolist())]
    for pair in sides:
        for side in pair:
            seen[side] = seen.get(side, 0) + 1
    return np.flatnonzero([seen[right] > 1 or seen[left] > 1 for right, left in sides])


def earlier_strings(pieces: DataFrame, blocks: int) -> DataFrame:
    """(piece_key, offsets): where strings of LENGTH bytes start in a piece that an earlier document has too.

    ``pieces`` has (piece_key, at, piece) with ``first``, the smallest id of a document that has the piece.  A
    piece may be listed again.
    """

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hash", "ascending"), ("piece_key", "ascending")])
        table = table.filter(pa.array(np.diff(table["piece_key"].to_numpy(), prepend=~table["piece_key"][0].as_py()) != 0))
        piece, first, group = table["piece"].to_pylist(), table["first"].to_numpy(), table["hash"].to_numpy()
        chosen = _with_partner(piece, table["at"].to_numpy())
        key, offsets, start = table["piece_key"].to_numpy(), [], 0
        while start < len(chosen):  # whole anchors, together about INDEX_PIECES
            stop = min(start + INDEX_PIECES, len(chosen))
            stop = start + int(np.searchsorted(group[chosen[start:]], group[chosen[stop - 1]], side="right"))
            own = chosen[start:stop]
            offsets += RunLengthIndex([piece[i] for i in own], first[own]).covered(first[own])
            start = stop
        return pa.table({"piece_key": pa.array(key[chosen], pa.int64()), "offsets": pa.array(offsets, pa.list_(pa.int32()))})

    met = pieces.withColumn("hash", F.expr(f"xxhash64(substring(piece, at + 1, {ANCHOR}))"))
    crowded = met.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > PIECES_PER_ANCHOR).select("hash")
    crowded = broadcast_if_small(crowded, 16)
    found = (met.join(crowded, "hash", "left_anti").groupBy(F.pmod("hash", F.lit(blocks)))
             .applyInArrow(index, "piece_key long, offsets array<int>"))
    # anchors with more pieces: each string by itself
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH)).alias("offset")
    single = met.join(crowded, "hash", "left_semi").select("piece_key", "first", "piece", offset).select(
        "piece_key", "first", "offset", F.expr(f"xxhash64(substring(piece, offset + 1, {LENGTH}))").alias("string"))
    earliest = single.groupBy("string").agg(F.min("first").alias("earliest"))
    rest = (single.join(earliest, "string").where("earliest < first").groupBy("piece_key")
            .agg(F.array_sort(F.collect_set("offset")).alias("offsets")))
    return found.union(rest).where(F.size("offsets") > 0)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, spans): the bytes of each text that an earlier document has, as separate (start, length).

    ``key`` is the hash of id and text.  Texts without repeated strings have no row.
    """
    spark = docs.sparkSession
    folder = f"{warehouse_root(spark)}/repeated-strings/{uuid.uuid4().hex}"
    texts = docs.select(F.xxhash64(docs[id_col], docs[text_col]).alias("key"), F.coalesce(docs[id_col].cast("long"), F.lit(2**63 - 1)).alias("id"),
                        docs[text_col].cast("binary").alias("text")).where(F.octet_length("text") >= LENGTH)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeated_pieces(texts, 1 + size // BUCKET_BYTES).write.parquet(f"{folder}/places", compression="zstd")
    places = spark.read.parquet(f"{folder}/places")
    open_pieces = places.where("piece_key is not null")
    # one copy of each piece is cut out, from the earliest document that has it
    (open_pieces.groupBy("piece_key").agg(F.min(F.struct("id", "key", "start", "length", "at")).alias("p")).select("piece_key", "p.*")
     .write.parquet(f"{folder}/distinct", compression="zstd"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    listed = distinct.groupBy("key").agg(F.collect_list(F.struct("piece_key", "id", "start", "length", "at")).alias("pieces"))
    listed = broadcast_if_small(listed, 40 + 32 * F.size("pieces"), 64_000_000)
    cut_pieces(texts.join(listed, "key")).write.parquet(f"{folder}/pieces", compression="zstd")
    offsets = earlier_strings(spark.read.parquet(f"{folder}/pieces"), 1 + distinct.count() // BLOCK_PIECES)
    firsts = distinct.select("piece_key", F.col("id").alias("first")).join(offsets, "piece_key", "left")
    span = lambda start, length: F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"))
    whole = F.array(span(F.col("start"), F.col("length")))
    parts = F.when(F.col("id") > F.col("first"), whole).otherwise(F.transform("offsets", lambda o: span(F.col("start") + o, F.lit(LENGTH))))
    spans = open_pieces.join(firsts, "piece_key").where("id > first or offsets is not null").select("key", parts.alias("spans"))
    spans = spans.union(places.where("piece_key is null").select("key", whole))
    return spans.groupBy("key").agg(_union_of_spans()(F.flatten(F.collect_list("spans"))).alias("spans"))


def _union_of_spans():
    """Function of an array of spans that joins those that overlap or touch."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def of_batch(spans: pa.Array) -> pa.Array:
        out, sizes = [np.zeros((0, 2), np.int64)], [0]
        for found in spans:
            start, length = (found.values.field(name).to_numpy().astype(np.int64) for name in ("start", "length"))
            order = np.argsort(start)
            start, reach = start[order], np.maximum.accumulate((start + length)[order])
            first = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
            out.append(np.column_stack((start[first], np.append(reach[first[1:] - 1], reach[-1]) - start[first])))
            sizes.append(len(first))
        runs = np.concatenate(out).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(runs[:, 0]), pa.array(runs[:, 1])], fields=list(kind.value_type))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), fields).cast(kind)

    of_batch.__annotations__ = {"spans": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<start: int, length: int>>")


def _without(text: bytes, start: list[int], length: list[int]) -> dict:
    """The text without separate spans, the bytes removed and the number of spans."""
    ends = [0, *(a + n for a, n in zip(start, length))]
    return {"kept": b"".join(text[a:b] for a, b in zip(ends, [*start, len(text)])), "n_removed": sum(length), "n_spans": len(start)}


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "kept") -> DataFrame:
    """Add the struct ``out_col`` to every row: the bytes ``kept``, ``n_removed`` and ``n_spans``.

    Matches are judged on the input and never cross texts.  NULL and empty texts keep no bytes; texts
    shorter than LENGTH stay whole.  Rows that repeat an id and text get the same result; rows with a
    NULL id come after all others.
    """
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def of_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            text = text.as_py() or b""
            if found.is_valid:
                out.append(_without(text, found.values.field("start").to_pylist(), found.values.field("length").to_pylist()))
            else:
                out.append({"kept": text, "n_removed": 0, "n_spans": 0})
        return pa.array(out, kind)

    of_batch.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    spans = broadcast_if_small(repeated_spans(docs, id_col, text_col), 40 + 40 * F.size("spans"))
    joined = docs.join(spans, F.xxhash64(docs[id_col], docs[text_col]) == spans["key"], "left")
    removed = F.arrow_udf(of_batch, "kept binary, n_removed long, n_spans long").asNondeterministic()
    return joined.select(*[docs[c] for c in docs.columns if c != out_col], removed(docs[text_col].cast("binary"), spans["spans"]).alias(out_col))
