"""Texts longer than a slice give what their parts would give, in bounded memory."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest

from cumulus.llm import hashing, lines, near_duplicates, packing, repeats, toxicity
from cumulus.llm.contamination import find_benchmark_items
from cumulus.llm.hashing import RangeHash, range_hashes
from cumulus.llm.lines import without_repeated_lines
from cumulus.llm.near_duplicates import near_duplicate_groups
from cumulus.llm.substrings import remove_earlier_passages, remove_repeated_bytes


def _text(seed: int, words: int) -> str:
    """Made-up words, a dozen to a line."""
    rng = np.random.default_rng(seed)
    found = ["".join(chr(97 + c) for c in rng.integers(0, 26, n)) for n in rng.integers(2, 9, words)]
    return "\n".join(" ".join(found[i:i + 12]) + "." for i in range(0, words, 12))


def _rows(run, batch):
    found = [b.to_pylist() for b in run([batch])]
    return [row for rows in found for row in rows]


def test_hashes_across_slices(monkeypatch):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 256, 1000).astype(np.uint8)
    start = np.sort(rng.integers(0, 1001, 300))
    end = np.maximum.accumulate(np.minimum(start + rng.integers(0, 90, 300), 1000))
    want = RangeHash(hashing.byte_codes(values)).of(start, end)
    for size in (1, 7, 100, 999, 1000):
        monkeypatch.setattr(hashing, "SLICE_BYTES", size)
        assert (range_hashes(values, start, end, hashing.byte_codes(np.arange(256))) == want).all()


@pytest.mark.parametrize("unit, length, anchor", [("bytes", 200, 64), ("words", 50, 16)])
def test_blocks_do_not_depend_on_slices(monkeypatch, unit, length, anchor):
    kind = repeats.Windows(unit, length, anchor, unit == "words")
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([_text(1, 4000)])], ["doc_id", "text"])

    def blocks():
        return [(r["start"], r["windows"]) for r in _rows(repeats._block_rows(kind), batch)]

    want = sorted(blocks())
    for size in (900, 5000):
        monkeypatch.setattr(repeats, "SLICE_BYTES", size)
        assert sorted(blocks()) == want


def test_signatures_and_lines_do_not_depend_on_slices(monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([_text(2, 3000) + "\n" + "long line " * 300])], ["doc_id", "text"])
    data = np.frombuffer(batch.column(1)[0].as_py().encode(), np.uint8)
    runs = (lambda: _rows(near_duplicates._signatures(5), batch), lambda: sorted(map(str, _rows(lines._postings, batch.select([1])))),
            lambda: toxicity.Sentences(data, np.array([0, len(data)])).features.tolist())
    want = [run() for run in runs]
    for module in (hashing, lines):
        monkeypatch.setattr(module, "SLICE_BYTES", 700)
    assert [run() for run in runs] == want


def test_long_documents(spark):
    long, passage = _text(4, 60_000), _text(5, 240)
    assert len(long) > 2 * hashing.SLICE_BYTES
    half = long.index("\n", len(long) // 2) + 1
    texts = {1: passage, 2: long[:half] + passage + "\n" + long[half:], 3: long, 4: _text(6, 300), 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_earlier_passages(docs).collect()}
    assert kept[1] == " ".join(passage.split()) and kept[4] == " ".join(texts[4].split())
    assert kept[2] == " ".join(long.split()) and kept[3] == ""
    left = {r.doc_id: len(r.kept) for r in remove_repeated_bytes(docs).collect()}
    assert left[1] == left[2] == left[3] == left[5] == 0 and left[4] == len(texts[4])
    cleaned = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert cleaned == {1: passage, 2: long, 3: "", 4: texts[4], 5: None}
    items = spark.createDataFrame([(9, passage)], "item_id long, text string")
    assert {r.doc_id for r in find_benchmark_items(docs, items).collect()} == {1, 2}


def test_tokens_do_not_depend_on_parts(monkeypatch):
    encoder = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["  two  spaces,\n\nlines\n" * 9, "a" * 70 + " b " + "c" * 70, "d" * 99, "", "\n" * 50, _text(8, 200)]
    for text in texts:
        whole, = encoder.encode([text])
        for limit in (1, 10, 64):
            assert b"".join(encoder.encode([part])[0] for part in packing.text_parts(text, limit)) == whole
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    pieces = packing._pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 0, 64)
    want = _rows(pieces, batch)
    monkeypatch.setattr(packing, "CHARACTERS_AT_ONCE", 64)
    assert _rows(pieces, batch) == want


def test_memory_for_a_long_text():
    """Twenty megabytes of text take under 700 MB in every step that hashes text."""
    program = """
import sys, resource
import numpy as np, pyarrow as pa
from cumulus.llm import lines, near_duplicates, repeats, toxicity
rng = np.random.default_rng(1)
data = rng.integers(97, 123, 20 << 20, dtype=np.uint8)
data[::6], data[::601] = 32, 10
batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([data.tobytes().decode()])], ["doc_id", "text"])
for run, rows in ((near_duplicates._signatures(5), batch), (lines._postings, batch.select([1])), (lines._places, batch),
                  (repeats._block_rows(repeats.Windows("bytes", 200, 64, False)), batch),
                  (repeats._block_rows(repeats.Windows("words", 50, 16, True)), batch)):
    for _ in run([rows]):
        pass
toxicity.Sentences(data, np.array([0, len(data)]))
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10)
"""
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, check=True, env={"PYTHONPATH": ":".join(sys.path)})
    assert int(done.stdout) < 700
