"""Removal of repeated text: byte strings that occur elsewhere, and passages that earlier documents hold.

Blocks of text that are equal as a whole are settled by sorting them (see
`repeats`).  Where copies begin, end or differ, the texts around one anchor are
brought together, and there

* `remove_repeated_bytes` scans a suffix array for the maximal repeat groups and
  cuts all occurrences of each, not just neighbouring pairs;
* `remove_earlier_passages` parses each document greedily against the blocks of
  earlier ones.  Factors of sufficient length go; behind each factor's end the
  parse takes up again where another document may hold the passage whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import text_slices
from cumulus.llm.repeats import Windows, merged, repeated_spans, symbols


#: Words of a text that are joined at a time.
WORDS_AT_ONCE = 100_000


def _cut(kind: Windows):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            spans = spans.fill_null([]) if spans.null_count else spans
            bounds, inner = spans.offsets.to_numpy(), spans.flatten()
            base = bounds[0]
            begin, stop = (inner.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            for first, end, data, offsets in text_slices(batch.column(1)):
                _, at, words = symbols(data, offsets, kind.unit)
                kept, removed = [], []
                for i in range(end - first):
                    lo, hi = bounds[first + i] - base, bounds[first + i + 1] - base
                    s, e = merged(begin[lo:hi], stop[lo:hi])
                    removed.append([{"start": int(a), "end": int(b)} for a, b in zip(s, e, strict=True)])
                    edges = zip(np.r_[0, e], np.r_[s, at[i + 1] - at[i]], strict=True)
                    if words is None:
                        text = data[offsets[i]:offsets[i + 1]]
                        kept.append(b"".join(text[a:b].tobytes() for a, b in edges))
                    else:
                        kept.append(_joined(data, words, at[i], edges))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(at), pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], ["doc_id", "length", "removed", "kept"])
    return run


def _joined(data: np.ndarray, words, first: int, stretches) -> bytes:
    """The words of some stretches, with one space between any two."""
    parts = []
    for a, b in stretches:
        if a < b:
            start, end = words.start[first + a:first + b], words.end[first + a:first + b]
            for i in range(0, len(start), WORDS_AT_ONCE):
                parts.append(b" ".join(data[start[i]:end[i:i + WORDS_AT_ONCE][-1]].tobytes().split()))
    return b" ".join(parts)


def _removed(docs: DataFrame, kind: Windows) -> DataFrame:
    spans = repeated_spans(docs, kind).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut(kind), "doc_id long, length long, removed array<struct<start:long,end:long>>, kept binary"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts anywhere else.

    docs: doc_id (whole numbers, unique) and text; other columns are ignored.  Texts
    count as UTF-8; a null text is empty.  Strings never cross documents, may
    overlap, and are judged on the input, so every copy goes.
    Returns doc_id, length (bytes), removed (maximal stretches, in bytes) and kept
    (the other bytes in order; a character may be cut in two).
    """
    return _removed(docs, Windows("bytes", length, anchor=length * 8 // 25, earlier_only=False))


def remove_earlier_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every word that lies in a passage of `length` words which also starts in a document with a smaller id.

    Words are runs of anything but space and the controls from tab to carriage
    return, compared as they stand.  docs: doc_id (whole numbers, unique) and text;
    other columns are ignored and a null text has no words.  Passages are judged on
    the input: the first document that holds one keeps it.
    Returns doc_id, length (words), removed (maximal stretches, in words) and kept
    (the other words, joined by one space, as UTF-8).
    """
    return _removed(docs, Windows("words", length, anchor=max(1, length * 8 // 25), earlier_only=True))


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left once every string of 200 bytes that occurs elsewhere is gone."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.col("length").alias("n_bytes"),
                        (F.col("length") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def earlier_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left once passages of 50 words that an earlier document holds are gone."""
    found = remove_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    words_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", F.col("length").alias("n_words"), words_removed.alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))
