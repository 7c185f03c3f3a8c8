"""Choice of the documents that are most like a target collection, by importance resampling.

1. Words fall into a fixed number of buckets.  How much commoner a bucket is in the
   target than in the documents gives its gain; a document's weight is the mean gain of
   its words, looked up in one array.
2. Noise that depends on the document's id alone is added, so that the highest scores
   are a sample in proportion to the weights, without repeats.
3. The last document to be drawn is found by quickselect: random pivots cut the keys
   (score, then id) into parts, whose exact sizes tell in which part it lies.  Only
   the documents drawn are then sorted and ranked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import Words, text_pieces
from cumulus.llm.storage import stored

#: Keys that cut the remaining ones at each turn of the search.
PIVOTS = 32
#: Longer words get their checksums one by one, shorter ones together.
LONG_WORD = 64

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _byte_checksums() -> np.ndarray:
    """The CRC-32 table: what each byte adds to a checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _byte_checksums()


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for each pair, all words' bytes at one place at a time."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    begin, length = start[order], length[order]
    found = np.full(len(order), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-length, -LONG_WORD))
    for place in range(int(length[long]) if long < len(length) else 0):
        alive = slice(long, int(np.searchsorted(-length, -place)))
        state = found[alive]
        found[alive] = _CRC[(state ^ data[begin[alive] + place]) & np.uint32(255)] ^ (state >> np.uint32(8))
    found = ~found
    for i in range(long):
        found[i] = zlib.crc32(data[begin[i]:begin[i] + length[i]])
    back = np.empty_like(found)
    back[order] = found
    return back


def _word_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of each piece, bounds of its words, bucket of each word)."""
    for rows, data, offsets in text_pieces(column, _SEPARATORS):
        data = _LOWER[data]
        words = Words(data, offsets, _SEPARATORS)
        yield rows, words.offsets, checksums(data, words.start, words.end) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of the column `text` fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _word_buckets(batch.column(0), buckets):
                counts += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "count"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, count long")
    counts = np.zeros(buckets, np.int64)
    for bucket, count in counted.groupBy("bucket").agg(F.sum("count")).collect():
        counts[bucket] = count
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the log of its share in the target over that in the source, rounded down."""
    buckets = len(source)
    return np.floor(1000 * np.log((target + 1) * float(source.sum() + buckets)
                                  / ((source + 1) * float(target.sum() + buckets)))).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight): number of words, and their mean gain rounded down (0 without words)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, total = np.zeros((2, batch.num_rows), np.int64)
            for rows, bounds, found in _word_buckets(batch.column(1), len(gains)):
                np.add.at(count, rows, np.diff(bounds))
                np.add.at(total, rows, np.diff(np.r_[0, np.cumsum(gains[found])][bounds]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count), pa.array(total // np.maximum(count, 1))], ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_features long, weight long")


def _up_to(score: int, doc_id: int) -> Column:
    """Whether a row comes no later than this key: by falling score, then rising id."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id))


def last_drawn(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """(score, doc_id) of the row that comes at place `wanted`, counted from 1.

    keys: score and doc_id, at least `wanted` rows.  Each turn counts the rows before, at
    and after random keys of those that remain, and goes on between two of them.
    """
    turn = 0
    while True:
        chosen = keys.orderBy(F.xxhash64("doc_id", F.lit(turn)), "doc_id").select("score", "doc_id").limit(PIVOTS).collect()
        pivots = sorted({(-row.score, row.doc_id) for row in chosen})
        # Even parts lie between two pivots, odd ones are a pivot itself.
        part = F.lit(2 * len(pivots))
        for i, (score, doc_id) in reversed(list(enumerate(pivots))):
            same = (F.col("score") == -score) & (F.col("doc_id") == doc_id)
            part = F.when(same, 2 * i + 1).when(_up_to(-score, doc_id), 2 * i).otherwise(part)
        sizes = dict(keys.groupBy(part.alias("part")).count().collect())
        for at in range(2 * len(pivots) + 1):
            if wanted <= sizes.get(at, 0):
                break
            wanted -= sizes.get(at, 0)
        if at % 2:
            return -pivots[at // 2][0], pivots[at // 2][1]
        if at:
            score, doc_id = pivots[at // 2 - 1]
            keys = keys.where((F.col("score") <= -score) & ~_up_to(-score, doc_id))
        if at < 2 * len(pivots):
            score, doc_id = pivots[at // 2]
            keys = keys.where((F.col("score") >= -score) & _up_to(-score, doc_id))
        turn += 1


def ranked(winners: DataFrame) -> DataFrame:
    """The rows with their rank, 1 for the highest score; equal scores go by doc_id.

    Sorted parts are numbered each for itself, then moved on by the sizes of those before.
    """
    # The id holds the part's number in its upper bits and the row's place in the lower 33.
    in_order = stored(winners.orderBy(F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before, offsets = 0, []
    for number, size in sorted(in_order.groupBy(part.alias("part")).count().collect()):
        offsets.append((number, before))
        before += size
    starts = winners.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return in_order.withColumn("part", part).join(F.broadcast(starts), "part").select(*winners.columns, rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    Draws `percent` hundredths of the documents with at least `least_words` words, those
    with the highest scores.  docs: doc_id (whole numbers) and text; target: text; other
    columns are ignored.  Words are runs of letters, digits and characters beyond ASCII,
    A-Z as lower case; null and empty texts have none, and a weight of 0.  Rows that
    repeat a doc_id tie and are drawn together.  An empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(document_weights(docs, gains).withColumn("score", F.col("weight") + noise))
    enough = F.col("n_features") >= least_words
    wanted = percent * scored.where(enough).count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = enough & _up_to(*last_drawn(scored.where(enough), wanted))
    return ranked(scored.where(drawn)).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it belongs to the tenth that is drawn."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
