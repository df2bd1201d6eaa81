"""Fill-in-the-middle training texts from a store of separately compressed frames.

A text is stored as zstandard frames of at most ``FRAME_CHARS`` code points, each with the number of code
points before it.  So a cut at any code point is found by the counts, and only the frame that it falls into
is decompressed and cut in two.  All other frames move to their new place as they are.  Frames in a row are
one valid zstandard stream: the transformed text can be written to a file as it stands, and its digest is
taken frame by frame.

A text is cut into prefix, middle and suffix.  Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
form ``spm`` is ``<S>`` suffix ``<P>`` prefix ``<M>`` middle; form ``plain`` is the text itself.  Texts that
are empty or hold one of the marks stay plain, so every other text can be restored from its output and form.
Cuts and form follow from a hash of the epoch and the id: each epoch cuts the stored texts elsewhere, and a
rerun cuts them in the same places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_CHARS = 16_384
LEVEL = 3
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_STORED = pa.struct([("chars", pa.int64()), ("marked", pa.bool_()), (
    "frames", pa.list_(pa.struct([("before", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])))])


def _char_starts(data: bytes) -> np.ndarray:
    """Byte position of each code point of UTF-8 data, and the end."""
    return np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))


def stored_text(text: bytes, compress, frame_chars: int = FRAME_CHARS) -> dict:
    """One text as frames, with its code points and whether it holds a mark; an empty text has no frames."""
    start = range(len(text) + 1) if text.isascii() else _char_starts(text)
    n = len(start) - 1
    frames = [{"before": a, "chars": min(frame_chars, n - a), "data": compress(text[start[a]: start[min(a + frame_chars, n)]])} for a in range(0, n, frame_chars)]
    return {"chars": n, "marked": any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)), "frames": frames}


def with_frames(docs: DataFrame, text_col: str = "text", stored_col: str = "stored", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Add each text as the struct ``stored_col``: code points, whether it holds a mark, and its frames.  NULL is empty."""

    def of_batch(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        return pa.array([stored_text(text.as_py() or b"", compress, frame_chars) for text in texts], _STORED)

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = "chars long, marked boolean, frames array<struct<before: long, chars: long, data: binary>>"
    return docs.withColumn(stored_col, F.arrow_udf(of_batch, kind)(docs[text_col].cast("binary")))


def pieces_between(frames: Iterable[tuple[int, int, bytes]], start: int, stop: int, compress, decompress) -> Iterator[bytes]:
    """Frames that together hold the code points from ``start`` to ``stop``; only frames cut by these are opened."""
    for before, chars, data in frames:
        a, b = max(start - before, 0), min(stop - before, chars)
        if a < b:
            if b - a < chars:
                text = decompress(data)
                at = _char_starts(text)
                data = compress(text[at[a]: at[b]])
            yield data


def rearranged(frames: list[tuple[int, int, bytes]], form: str, prefix: int, middle: int, compress, decompress) -> list[bytes]:
    """The output of one text as frames, for cuts after ``prefix`` and ``prefix + middle`` code points."""
    if form == "plain":
        return [data for _, _, data in frames]
    size = frames[-1][0] + frames[-1][1]
    part = {PREFIX: (0, prefix), MIDDLE: (prefix, prefix + middle), SUFFIX: (prefix + middle, size)}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    return [piece for mark in order for piece in (compress(mark), *pieces_between(frames, *part[mark], compress, decompress))]


def restored(output: bytes, form: str) -> list[bytes]:
    """The text, in pieces, from its output and form."""
    if form == "plain":
        return [output]
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    a = output.index(second, len(first))
    b = output.index(MIDDLE, a + len(second))
    one, two, middle = output[len(first): a], output[a + len(second): b], output[b + len(MIDDLE):]
    return [one, middle, two] if form == "psm" else [two, middle, one]


def with_cuts(docs: DataFrame, id_col: str = "doc_id", stored_col: str = "stored", epoch: int = 1, fim_percent: int = 90,
              spm_percent: int = 20, cut_col: str = "cut") -> DataFrame:
    """Add the struct ``cut_col``: form, prefix_chars and middle_chars, both NULL for plain texts.  A NULL id counts as empty.

    No frame is opened: the counts kept with them are enough.
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    chars = docs[stored_col]["chars"]
    one, two = drawn[0] % (chars + 1), drawn[1] % (chars + 1)
    plain = (chars == 0) | docs[stored_col]["marked"] | (drawn[2] % 100 >= fim_percent)
    return docs.withColumn(cut_col, F.struct(
        F.when(plain, "plain").when(drawn[3] % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
        F.when(~plain, F.least(one, two)).alias("prefix_chars"), F.when(~plain, F.abs(one - two)).alias("middle_chars")))


def with_output(docs: DataFrame, stored_col: str = "stored", cut_col: str = "cut", output_col: str = "output") -> DataFrame:
    """Add the transformed text as an array of frames; written one after the other they are a zstandard file."""

    def of_batch(frames: pa.Array, form: pa.Array, prefix: pa.Array, middle: pa.Array) -> pa.Array:
        compress, decompress = zstandard.ZstdCompressor(level=LEVEL).compress, zstandard.ZstdDecompressor().decompress
        own = ([tuple(frame.values()) for frame in text.as_py()] for text in frames)
        return pa.array([rearranged(*text, compress, decompress) for text in zip(own, *(x.to_pylist() for x in (form, prefix, middle)))], pa.list_(pa.binary()))

    of_batch.__annotations__ = {"frames": pa.Array, "form": pa.Array, "prefix": pa.Array, "middle": pa.Array, "return": pa.Array}
    cut = docs[cut_col]
    return docs.withColumn(output_col, F.arrow_udf(of_batch, "array<binary>")(docs[stored_col]["frames"], cut["form"], cut["prefix_chars"], cut["middle_chars"]))


def with_digests(docs: DataFrame, output_col: str = "output", cut_col: str = "cut", digest_col: str = "digests") -> DataFrame:
    """Add the SHA-256 of the output and of the text restored from it, as the struct ``digest_col``."""

    def of_batch(outputs: pa.Array, form: pa.Array) -> pa.Array:
        decompress, out = zstandard.ZstdDecompressor().decompress, []
        for frames, kind in zip(outputs, form.to_pylist()):
            digest, held = hashlib.sha256(), []
            for frame in frames.as_py():
                held.append(decompress(frame))
                digest.update(held[-1])
            text = hashlib.sha256()
            for piece in restored(b"".join(held), kind):
                text.update(piece)
            out.append({"output_sha256": digest.hexdigest(), "restored_sha256": text.hexdigest()})
        return pa.array(out, pa.struct([("output_sha256", pa.string()), ("restored_sha256", pa.string())]))

    of_batch.__annotations__ = {"outputs": pa.Array, "form": pa.Array, "return": pa.Array}
    return docs.withColumn(digest_col, F.arrow_udf(of_batch, "output_sha256 string, restored_sha256 string")(docs[output_col], docs[cut_col]["form"]))
