"""Document fingerprints from Lempel-Ziv phrases.

A compressor that keeps a dictionary cuts a text into phrases, each one character
longer than a phrase seen before.  Texts that would help to compress each other
share phrases, so minimum hashes of the phrase sets estimate how alike they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.hashing import RangeHash, mix

#: Minimum hashes in a fingerprint; each takes four hexadecimal digits.
COORDINATES = 64
_FACTORS = np.random.default_rng(20210226).integers(1, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def phrase_ends(text: str) -> list[int]:
    """Where each phrase of a text ends; a last one that isn't new counts too.

    All beginnings of a known phrase are known, so the search for a phrase's end
    starts at the length of the one before it and goes up or down from there.
    """
    seen: set[str] = set()
    add, start, end, ends, whole = seen.add, 0, 1, [], len(text)
    while start < whole:
        phrase = text[start:end]
        if phrase in seen:
            while phrase in seen and end < whole:
                end += 1
                phrase = text[start:end]
        else:
            while (shorter := phrase[:-1]) and shorter not in seen:
                phrase = shorter
            end = start + len(phrase)
        add(phrase)
        ends.append(end)
        start, end = end, min(end + end - start, whole)
    return ends


def fingerprint(text: str | None) -> str:
    """Minimum hashes of the phrase set as hexadecimal digits; a null or empty text has none."""
    if not text:
        return ""
    ends = np.array(phrase_ends(text))
    starts = np.r_[0, ends[:-1]]
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    phrases = RangeHash(mix(points + np.uint64(1))).of(starts, ends)
    phrases = (phrases >> np.uint64(32)).astype(np.uint32)
    # Some thousand phrases at a time, all minimum hashes at once.
    least = np.min([(phrases[i:i + 4096] * _FACTORS[:, None]).min(axis=1) for i in range(0, len(phrases), 4096)], axis=0)
    return (mix(least) >> np.uint64(48)).astype(">u2").tobytes().hex()


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: {text column: new column}.  The order of rows stays."""
    schema = T.StructType([*texts.schema.fields, *(T.StructField(name, T.StringType()) for name in columns.values())])
    places = [texts.columns.index(column) for column in columns]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array([fingerprint(t.as_py()) for t in batch.column(i)], pa.string()) for i in places]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return texts.mapInArrow(run, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal minimum hashes of two fingerprints, 0 to 1.  Two empty texts are alike, an empty and another aren't."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.aggregate(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4)), 1).otherwise(0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / COORDINATES)
