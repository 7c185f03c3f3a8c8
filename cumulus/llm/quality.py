"""Quality of documents, learned from labels by a regularised quadratic discriminant.

1. Each text is described by a few statistics of its bytes and words, transformed
   so that their spread is about even: logarithms of sizes, log-odds of shares.
2. Documents of either label have a mean and a covariance of these statistics, which
   are sums over all labelled documents.  Covariances are shrunk towards their common
   one and its diagonal, so that few documents, or statistics that hardly vary, do.
3. A document's score follows from the difference of its log densities under both
   labels.  Each needs a Mahalanobis distance, for which the inverted Cholesky factor
   of the covariance is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import SPACES, Words, separator_table, text_pieces
from cumulus.llm.storage import stored

_SPACES = separator_table(SPACES)
_BYTES = np.arange(256)
_UPPER, _LOWER, _DIGIT = ((_BYTES >= ord(a)) & (_BYTES <= ord(b)) for a, b in ("AZ", "az", "09"))
_STOPS = np.isin(_BYTES, list(b".?!"))
# ASCII signs other than those that prose is full of.
_SIGNS = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT & ~np.isin(_BYTES, list(b".,;:'\"()-?"))
#: What is counted in a text; a byte may count for several.
_BYTE_COUNTS = [_UPPER, _LOWER | (_BYTES >= 128), _DIGIT, _STOPS, _SIGNS, _BYTES == 10]
_WORD_COUNTS = 5

STATISTICS = ("words", "word_length", "word_spread", "upper_case", "digits", "sentence_ends", "signs", "lines",
              "repeated_words", "words_without_letters", "signs_in_a_row")


def _counts(column: pa.Array) -> np.ndarray:
    """Sums over the bytes and words of each text; a long text is worked off piece by piece."""
    total = np.zeros((len(column), len(_BYTE_COUNTS) + 1 + _WORD_COUNTS))
    for rows, data, offsets in text_pieces(column, _SPACES):
        def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(marks)][bounds])

        words = Words(data, offsets, _SPACES)
        length = words.end - words.start
        same = np.r_[False, words.hashes[1:] == words.hashes[:-1]][:len(length)]
        same[words.offsets[:-1][words.offsets[:-1] < len(same)]] = False
        letters = np.r_[0, np.cumsum((_UPPER | _LOWER | (_BYTES >= 128))[data])]
        signs = _SIGNS[data]
        columns = [per_text(marks[data], offsets) for marks in _BYTE_COUNTS]
        columns.append(per_text(signs & np.r_[False, signs[:-1]], offsets))
        columns += [per_text(x, words.offsets) for x in (
            np.ones(len(length), int), length, length.astype(float)**2, same, letters[words.end] == letters[words.start])]
        np.add.at(total, rows, np.stack(columns, axis=1))
    return total


def text_statistics(column: pa.Array) -> np.ndarray:
    """The transformed statistics of each text, in the order of STATISTICS."""
    upper, lower, digits, stops, signs, lines, signs_in_a_row, words, length, squares, same, bare = _counts(column).T

    def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

    some = np.maximum(words, 1)
    spread = np.sqrt(np.maximum(squares / some - (length / some)**2, 0))
    return np.stack([np.log1p(words), np.log1p(length / some), np.log1p(spread), odds(upper, upper + lower),
                     odds(digits, length), odds(stops, words), odds(signs, length), odds(lines, words), odds(same, words),
                     odds(bare, words), odds(signs_in_a_row, length)], axis=1)


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = text_statistics(batch.column(1)).astype(np.float64)
        at = np.arange(0, found.size + 1, len(STATISTICS), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(at, found.ravel())], ["doc_id", "statistics"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document; null and empty texts have the statistics of no words."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _statistics, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Per label (0, then 1): mean, inverted Cholesky factor of the covariance, and constant of the log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """How much likelier label 1 is than 0, from 0 to 1.

        The log-density difference is taken per statistic, which keeps its sign but
        leaves scores apart that would otherwise all round to 0 or 1.
        """
        density = [c - 0.5 * (((statistics - m) @ f.T)**2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        difference = (density[1] - density[0]) / len(STATISTICS)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def _moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of 1, x and x x' over a task's documents, per label."""
    size = len(STATISTICS) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        x = np.c_[np.ones(batch.num_rows), batch.column(1).flatten().to_numpy().reshape(-1, size - 1)]
        label = batch.column(0).to_numpy()
        for k in (0, 1):
            sums[k] += x[label == k].T @ x[label == k]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])


def learn_quality(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 0.01) -> Discriminant | None:
    """The discriminant of all labelled documents; None unless both labels occur.

    labelled: statistics and quality (0 or 1; rows with another label are left out).  A
    label's covariance is mixed with `shrinkage` of the common one; `ridge` of the common
    variances is added to its diagonal.  Only sums reach the driver.
    """
    size = len(STATISTICS) + 1
    rows = (labelled.where("quality in (0, 1)").select(F.col("quality").cast("int"), "statistics")
            .mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect())
    sums = np.zeros(2 * size * size)
    for place, value in rows:
        sums[place] = value
    sums = sums.reshape(2, size, size)
    count = sums[:, 0, 0]
    if not count.all():
        return None
    means = sums[:, 0, 1:] / count[:, None]
    own = sums[:, 1:, 1:] / count[:, None, None] - means[:, :, None] * means[:, None, :]
    common = (own * count[:, None, None]).sum(axis=0) / count.sum()
    shrunk = (1 - shrinkage) * own + shrinkage * common + ridge * np.diag(np.diag(common) + 1e-6)
    cholesky = np.linalg.cholesky(shrunk)
    constants = np.log(count / count.sum()) - np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(cholesky), constants)


def score_quality(statistics: DataFrame, model: Discriminant | None) -> DataFrame:
    """(doc_id, score) of every document of `document_statistics`; 0.5 without a model."""
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of all documents, by a model of those with a label, but for the held-out third.

    docs: doc_id and text; labels: doc_id and quality.  Other columns are ignored.  Null
    and empty texts are scored like any text without words.  Documents without a usable
    label are only scored.  An empty table gives no rows; without documents of both labels
    every score is 0.5.
    """
    statistics = stored(document_statistics(docs))
    known = labels.where(~held_out()).select("doc_id", "quality")
    return score_quality(statistics, learn_quality(statistics.join(known, "doc_id")))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being of good quality, and whether its label, if any, was kept from training."""
    found = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
