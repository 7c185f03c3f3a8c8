"""Removal of repeated lines, also where copies differ in a few characters.

Lines are compared by their sets of character shingles.  Signatures of minimum
hashes, posted in bands of four coordinates, find alike lines with high recall;
full sets confirm them; a distributed union-find forms components, and each keeps
its first line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import SLICE_BYTES, Words, lower_case_codes, mix, separator_table, text_slices
from cumulus.llm.near_duplicates import confirmed_groups, loose_groups
from cumulus.llm.storage import stored

#: Bytes in a character shingle; a shorter line is a single shingle.
SHINGLE_BYTES = 8
COORDINATES, BANDS, BAND_COORDINATES = 32, 12, 4

_RNG = np.random.default_rng(20200412)
_FACTORS = _RNG.integers(1, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BANDS = np.array([_RNG.choice(COORDINATES, BAND_COORDINATES, replace=False) for _ in range(BANDS)])
_LINE_FEED, _LOWER = separator_table((10,)), lower_case_codes()
_LOWER_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Lines:
    """The lines of several texts: text, number in it, byte bounds and content hash.

    Lines without a character don't count.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lines = Words(data, offsets, _LINE_FEED, _LOWER)
        self.start, self.end = lines.start, lines.end
        self.content = lines.hashes.view(np.int64)
        every = np.arange(len(self.start))
        self.text = np.searchsorted(lines.offsets, every, side="right") - 1
        self.number = every - lines.offsets[self.text]


def _shingle_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the eight bytes from each place on, which are read as one 64-bit number."""
    return mix(np.ndarray(len(data) - SHINGLE_BYTES + 1, np.uint64, _LOWER_BYTES[data], strides=(1,)))


def _short_hashes(data: np.ndarray) -> np.ndarray:
    """Upper halves of the shingle hashes, and a last entry that only closes the list."""
    hashes = np.zeros(len(data) - SHINGLE_BYTES + 2, np.uint32)
    for at in range(0, len(hashes) - 1, SLICE_BYTES):
        part = _shingle_hashes(data[at:at + SLICE_BYTES + SHINGLE_BYTES - 1])
        hashes[at:at + len(part)] = part >> np.uint64(32)
    return hashes


def _line_groups(start: np.ndarray, end: np.ndarray) -> Iterator[slice]:
    """Groups of lines, given by ascending bounds, that span about a slice, or one longer line."""
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + SLICE_BYTES, side="right")))
        yield slice(first, last)
        first = last


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            lines = Lines(data, offsets)
            one = np.unique(lines.content, return_index=True)[1]
            # A line that is a single shingle is only like its equals, which have the same content hash anyway.
            one = np.sort(one[lines.end[one] - lines.start[one] >= SHINGLE_BYTES])
            for group in _line_groups(lines.start[one], lines.end[one]):
                some = one[group]
                start, end, content = lines.start[some], lines.end[some], lines.content[some]
                hashes = _short_hashes(data[start[0]:end[-1]])
                bounds = np.stack([start, end - SHINGLE_BYTES + 1], axis=1).ravel() - start[0]
                least = mix(np.stack([np.minimum.reduceat(hashes * f, bounds)[::2] for f in _FACTORS], axis=1))
                pairs = np.stack([least & np.uint64(1), (least >> np.uint64(1)) & np.uint64(1)], axis=2)
                bits = np.packbits(pairs.reshape(len(some), 64).astype(np.uint8), axis=1).view(np.int64)[:, 0]
                # A row of keys for each band.
                keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(some), axis=1)
                for chosen in _BANDS.T:
                    keys = mix(keys + least[:, chosen].T)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(content, BANDS)), pa.array(np.tile(bits, BANDS))],
                    ["key", "doc_id", "bits"])


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line's place and content; its text stands only where a content comes first in a slice."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column(1)):
            lines = Lines(data, offsets)
            text = np.full(len(lines.content), None)
            for i in np.unique(lines.content, return_index=True)[1]:
                text[i] = data[lines.start[i]:lines.end[i]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first:end][lines.text], pa.int64()), pa.array(lines.number, pa.int32()),
                 pa.array(lines.content), pa.array(text, pa.binary())], ["doc_id", "line", "content", "line_text"])


def _line_set(line: bytes) -> np.ndarray:
    return np.unique(_shingle_hashes(np.frombuffer(line, np.uint8)))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line, kept) of every line that has an equal or alike one.

    line counts a text's lines from 0, without empty ones.  Lines are alike if they
    share at least `percent` hundredths of their joint 8-byte shingles, A-Z as lower
    case, and components follow such links; lines under 8 bytes have to be equal.  The
    line with the smallest doc_id, then the smallest number, is kept.  docs: doc_id
    (whole numbers, unique) and text; other columns are ignored, and null texts have no
    lines.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    only_text = texts.select("text")
    groups = loose_groups(only_text.mapInArrow(_postings, "key long, doc_id long, bits long"))
    # Only lines that may have a near duplicate keep their text.
    near = groups.select(F.col("doc_id").alias("content"), F.lit(True).alias("near"))
    places = stored(
        texts.mapInArrow(_places, "doc_id long, line int, content long, line_text binary").join(near, "content", "left")
        .select("doc_id", "line", "content", F.when(F.col("near"), F.col("line_text")).alias("line_text")))
    # A content that several slices hold has equal text in each.  Texts are an eighth of their
    # sets' size, so they are moved and the sets made where they are compared.
    line_texts = stored(places.where("line_text is not null").groupBy(F.col("content").alias("doc_id"))
                        .agg(F.min("line_text").alias("shingles")))
    roots = confirmed_groups(groups, lambda some: some.join(line_texts, "doc_id"), percent, _line_set).withColumnsRenamed(
        {"member": "content", "root": "component"})
    places = stored(places.select("doc_id", "line", "content").join(roots, "content", "left")
                    .select("doc_id", "line", F.coalesce("component", "content").alias("component")))
    first = (places.groupBy("component").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("lines"))
             .where("lines > 1"))
    return places.join(first, "component").select(
        "doc_id", "line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"),
        (F.struct("doc_id", "line") == F.col("first")).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, each without the lines that `repeated_lines` doesn't keep.

    All rows and columns stay, and so do empty lines; a text may end up empty, and a null one
    stays null.  n_chars is counted anew where it exists.
    """
    dropped = repeated_lines(docs).where("not kept").groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    # Whole rows go through the join in one column, so that any other names may stand in them.
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(dropped, "doc_id", "left")
    # Dropped numbers count the lines with text, whose places among all lines are looked up.
    # What stands between two dropped lines is taken in one go, so that long texts don't take longer for each line.
    # Each step's array is bound to a name, so that it is worked out once, not for every line.
    rest = F.expr("""
        get(transform(array(split(row.text, '\\n')), lines ->
            get(transform(array(filter(sequence(0, size(lines) - 1), i -> lines[i] <> '')), filled ->
                get(transform(array(transform(array_sort(dropped), n -> filled[n])), gone ->
                    array_join(flatten(zip_with(concat(array(-1), gone), concat(gone, array(size(lines))),
                                            (a, b) -> slice(lines, a + 2, b - a - 1))), '\\n')), 0)), 0)), 0)""")
    row = F.col("row").withField("text", F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(rest))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(row["text"]).cast(docs.schema["n_chars"].dataType))
    return joined.select(row.alias("row")).select("row.*")


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that occurs again, equal or nearly so, with the line that stands for it."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
