"""Fill-in-the-middle texts against plain string slicing, and round trips through the stored frames."""

import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from starforge.llm import infilling

TEXTS = ["", None, "a", "plain words", "two\nlines é ß 東京 🙂 end", "holds <S> itself", "<", "<<P", "S>" * 9, "x" * 100, "é" * 70 + "🙂" * 70, "ab<M" * 40, "long text " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(len(TEXTS) * 12)]
    return spark.createDataFrame([*rows, rows[4], rows[4], (None, "no id", None)], "doc_id long, text string, frames string").repartition(3)


def plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame_chars", [7, 16_384])
def test_output_equals_slicing_and_restores(docs, frame_chars):
    stored = infilling.with_frames(docs, frame_chars=frame_chars)
    found = infilling.with_digests(infilling.with_output(infilling.with_cuts(stored.withColumn("source_text", F.col("text")).drop("text")))).collect()
    assert len(found) == docs.count()
    forms = set()
    for r in found:
        form, prefix, middle, output = plain(r.doc_id, r.source_text)
        forms.add(form)
        stream = zstandard.ZstdDecompressor().stream_reader(b"".join(r.output), read_across_frames=True)
        assert stream.read().decode() == output
        assert tuple(r.cut) == (form, prefix, middle)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(r.digests) == (sha(output), sha(r.source_text or ""))
        assert r.stored.chars == len(r.source_text or "") and r.frames in ("kept", None)
    assert forms == {"plain", "spm", "psm"}


def test_only_cut_frames_are_opened():
    text = bytes(range(97, 123)) * 4
    frames = [tuple(f.values()) for f in infilling.stored_text(text, lambda b: b, 10)["frames"]]
    opened = []
    pieces = list(infilling.pieces_between(frames, 15, 62, lambda b: b, lambda b: opened.append(b) or b))
    assert b"".join(pieces) == text[15:62] and opened == [text[10:20], text[60:70]]


def test_empty_table(docs):
    none = docs.limit(0)
    assert infilling.with_digests(infilling.with_output(infilling.with_cuts(infilling.with_frames(none)))).collect() == []
