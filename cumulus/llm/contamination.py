"""Search for benchmark items inside documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import Words, lower_case_codes, mix, shingles, text_slices
from cumulus.llm.storage import stored

SHINGLE_WORDS = 5
#: Items searched for in one pass over the documents; more are worked off in blocks.
ITEMS_PER_PASS = 20_000
#: Size classes by shingle count: from that size on, so many minimum hashes stand for an item.
SKETCH_SIZES = ((0, 16), (64, 24), (512, 48))
#: Share of an item's minimum hashes that must turn up before it is compared in full.
SKETCH_SHARE = 0.4
_FILTER_BITS = 20

# Punctuation separates words here, so that a changed comma doesn't hide an item.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = lower_case_codes()


def _shingle_rows(data: np.ndarray, offsets: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of so many words, and where each text's begin."""
    words = Words(data, offsets, _SEPARATORS, _LOWER)
    found = []
    for size in sizes:
        hashes, texts = shingles(words, size)
        long_enough = (np.diff(words.offsets) >= size)[texts]
        found.append((hashes[long_enough], texts[long_enough]))
    hashes, texts = found[0] if len(found) == 1 else map(np.concatenate, zip(*found, strict=True))
    if len(found) > 1:
        order = np.argsort(texts, kind="stable")
        hashes, texts = hashes[order], texts[order]
    return hashes, np.searchsorted(texts, np.arange(len(offsets)))


def _item_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's shingles and their words; an item under five words is a single shingle."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets, _SEPARATORS, _LOWER)
            hashes, texts = shingles(words, SHINGLE_WORDS)
            begin = np.searchsorted(texts, np.arange(len(offsets)))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
            size = np.minimum(np.diff(words.offsets), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(sets, pa.binary()), pa.array(size, pa.int32())],
                                             ["item_id", "shingles", "shingle_words"])


def _sketch(shingle_set: np.ndarray) -> np.ndarray:
    size = next(n for least, n in reversed(SKETCH_SIZES) if len(shingle_set) >= least)
    return shingle_set[np.argsort(mix(shingle_set), kind="stable")[:size]]


class ItemIndex:
    """Items by the minimum hashes that stand for them."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        sketches = [_sketch(s) for s in sets]
        every, owner = np.concatenate(sketches), np.repeat(np.arange(len(ids)), [len(s) for s in sketches])
        order = np.argsort(every, kind="stable")
        self.hashes, self.owners = every[order], owner[order]
        self.needed = np.array([max(1, int(SKETCH_SHARE * len(s))) for s in sketches])
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def matches(self, hashes: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
        """(item, shared shingles, item's shingles) of every item that the text contains."""
        seen = np.unique(hashes[self.filter[self._slot(hashes)]])
        if not len(seen):
            return
        low, high = (np.searchsorted(self.hashes, seen, side=side) for side in ("left", "right"))
        hit = np.concatenate([self.owners[a:b] for a, b in zip(low, high, strict=True) if a < b] or [[]]).astype(int)
        items, count = np.unique(hit, return_counts=True)
        candidates = items[count >= self.needed[items]]
        if len(candidates):
            whole = np.unique(hashes)
            for item in candidates:
                own = self.sets[item]
                at = np.minimum(np.searchsorted(whole, own), len(whole) - 1)
                shared = int((whole[at] == own).sum())
                if 100 * shared >= percent * len(own):
                    yield self.ids[item], shared, len(own)


def find_benchmark_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles) for each benchmark item that a document contains.

    An item is contained if the document has at least `percent` hundredths of the
    item's distinct shingles of five words, wherever they stand.  Letters A-Z count as
    lower case; ASCII punctuation and white space separate words.  An item of fewer than
    five words is contained if its words stand in the document one after another.
    Texts without words never match.
    docs: doc_id and text; items: item_id and text; other columns are ignored.
    """
    spark = docs.sparkSession
    sets = stored(items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(_item_sets, "item_id long, shingles binary, shingle_words int").where(F.length("shingles") > 0))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    passes = -(-sets.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], schema)
    for i in range(passes):
        block = sets.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(passes)) == i).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(
            block.column(0).to_pylist(), [np.frombuffer(x, np.uint64) for x in block.column(1).to_pylist()]))

        sizes = block.column(2).unique().to_pylist()

        def run(batches: Iterable[pa.RecordBatch], index=index, sizes=sizes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for first, _, data, offsets in text_slices(batch.column(1)):
                    hashes, begin = _shingle_rows(data, offsets, sizes)
                    rows = [(ids[first + t], *match) for t in range(len(begin) - 1)
                            for match in index.value.matches(hashes[begin[t]:begin[t + 1]], percent)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                            ["doc_id", "item_id", "shared", "item_shingles"])

        found = texts.mapInArrow(run, schema) if i == 0 else found.unionByName(texts.mapInArrow(run, schema))
    return found


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    found = find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                 spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumn("containment", F.col("shared") / F.col("item_shingles"))
