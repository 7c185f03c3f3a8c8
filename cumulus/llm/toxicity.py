"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences (multiple-instance learning).  Each sentence has
a probability of being toxic; the document is toxic if any sentence is, so its
probability is the noisy-or of theirs.  Training passes a document's label on to
the sentences that explain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import Words, lower_case_codes, mix, range_hashes, text_slices

#: Labelled documents that training takes at most, those with the smallest hash of their id.
TRAINING_DOCUMENTS = 12_000
#: Features that a model weighs at most, and the bits of a feature's number.
FEATURES, FEATURE_BITS = 4096, 20
#: Lengths in bytes of the word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)

_LOWER = lower_case_codes()
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def _feature_numbers(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


class Sentences:
    """Feature numbers of the words of several texts, and the sentence each word stands in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = Words(data, offsets, _SEPARATORS, _LOWER)
        length = words.end - words.start
        self.features = np.empty((1 + len(BEGINNINGS), len(length)), np.int32)
        self.features[0] = _feature_numbers(mix(words.hashes + np.uint64(1)))
        for row, n in enumerate(BEGINNINGS, 1):
            # A shorter word counts as its own beginning, once.
            found = _feature_numbers(range_hashes(data, words.start, words.start + np.minimum(n, length), _LOWER))
            found[(length < n) | (found == self.features[0])] = -1
            self.features[row] = found
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
        ended = np.cumsum(_SENTENCE_ENDS[data], dtype=np.int32)[words.start] if len(words.start) else np.zeros(0, int)
        new = np.r_[True, (text[1:] != text[:-1]) | (ended[1:] != ended[:-1])][:len(text)]
        self.sentence = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.text = text[first]
        self.start = words.start[first] - offsets[self.text]
        self.end = (words.end[np.r_[first[1:], len(text)] - 1] - offsets[self.text]) if len(first) else self.start


def _fit(labels: np.ndarray, counts: np.ndarray, sentence: np.ndarray, feature: np.ndarray, text: np.ndarray,
         turns: int = 300, rate: float = 0.1, shrink: float = 2e-5) -> np.ndarray:
    """Weights (the last is the bias) that make the noisy-or of sentences fit the labels.

    text gives the document of each sentence that has features; counts the number of
    all sentences, of which the others have the bias alone.
    """
    weights = np.zeros(FEATURES + 1)
    weights[-1] = -6
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    plain = counts - np.bincount(text, minlength=len(labels))
    for turn in range(1, turns + 1):
        logit = weights[-1] + np.bincount(sentence, weights[feature], minlength=len(text))
        chance, base = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(-weights[-1]))
        clean = (np.bincount(text, -np.logaddexp(0, logit), minlength=len(labels))
                 + plain * -np.logaddexp(0, weights[-1]))
        # How a document's loss moves with the logit of one of its sentences, over that sentence's chance.
        pull = np.where(labels == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0)
        slope = pull[text] * chance
        gradient = np.bincount(feature, slope[sentence], minlength=FEATURES + 1)
        gradient[-1] = slope.sum() + (pull * plain).sum() * base
        gradient = gradient / len(labels) + shrink * np.r_[weights[:-1], 0]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return weights


def _train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose features that go with toxic documents, then fit their weights."""
    batches = list(batches)  # at most TRAINING_DOCUMENTS rows
    labels = np.concatenate([b.column(1).to_numpy() for b in batches] or [np.zeros(0)]).astype(int)
    toxic, every = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def parts():
        done = 0
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                yield done + first, end - first, Sentences(data, offsets)
            done += batch.num_rows

    for first, texts, found in parts():
        owner = found.text[found.sentence].astype(np.int64) << FEATURE_BITS
        pairs = np.unique(np.concatenate([np.unique((owner | row)[row >= 0]) for row in found.features]))
        feature, label = pairs & ((1 << FEATURE_BITS) - 1), labels[first:first + texts][pairs >> FEATURE_BITS]
        every += np.bincount(feature, minlength=len(every))
        toxic += np.bincount(feature, label, minlength=len(every))
    share = labels.mean() if len(labels) else 0
    if not 0 < share < 1:
        # One kind of label teaches nothing but its own share.
        bias = np.array([8.0 if share else -30.0])
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array(bias)], ["feature", "weight"])
        return
    gain = np.where(toxic >= 2, (toxic - share * every) / np.sqrt(share * every + 1), 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    best = best[gain[best] > 1]
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[best] = np.arange(len(best))
    counts, sentence, feature, text, sentences = np.zeros(len(labels)), [], [], [], 0
    for first, texts, found in parts():
        counts[first:first + texts] += np.bincount(found.text, minlength=texts)
        at = np.where(found.features >= 0, place[found.features], -1)
        owner = np.broadcast_to(found.sentence, at.shape)[at >= 0]
        used, owner = np.unique(owner, return_inverse=True)
        sentence.append(owner + sentences)
        feature.append(at[at >= 0])
        text.append(found.text[used] + first)
        sentences += len(used)
    weights = _fit(labels, counts, *(np.concatenate(x) for x in (sentence, feature, text)))
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[best, -1]), pa.array(np.r_[weights[:len(best)], weights[-1]])],
                                     ["feature", "weight"])


def _first_by_hash(labelled: DataFrame) -> DataFrame:
    return labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)


def learn_toxicity(labelled: DataFrame) -> np.ndarray:
    """Feature weights, the bias last, from documents with a label.

    labelled: doc_id, text and toxic (0 or 1; rows with another label are left out).
    Only text is looked at.  Training uses at most 12,000 documents, in one task.
    """
    sample = _first_by_hash(labelled.where("toxic in (0, 1)")).select(F.col("text").cast("string"), F.col("toxic").cast("int"))
    learned = sample.coalesce(1).mapInArrow(_train, "feature long, weight double").toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[-1] = -30.0
    weights[learned["feature"]] = learned["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score, offending) for every document.

    score is the chance that any sentence is toxic, 0 for a null text or one without
    words.  offending lists the sentences with a chance of one half or more, as byte
    ranges of the text.  Sentences end at . ! ? and line feeds.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = shared.value.astype(np.float64)
        bias, values[-1] = values[-1], 0  # feature -1 is none
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                found = Sentences(data, offsets)
                words = sum(values[row] for row in found.features)
                logit = bias + np.bincount(found.sentence, words, minlength=len(found.text))
                score = -np.expm1(np.bincount(found.text, -np.logaddexp(0, logit), minlength=end - first))
                bad = np.flatnonzero(logit >= 0)
                ranges = pa.StructArray.from_arrays(
                    [pa.array(found.start[bad], pa.int64()), pa.array(found.end[bad], pa.int64()),
                     pa.array(1 / (1 + np.exp(-logit[bad])))], ["start", "end", "score"])
                at = np.searchsorted(found.text[bad], np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.clip(score, 0, 1)), pa.ListArray.from_arrays(at, ranges)],
                    ["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, offending array<struct<start:long,end:long,score:double>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of the documents that training takes.

    They are chosen by id and label alone, so only their texts are ever moved.
    """
    known = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = _first_by_hash(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that learns from those with a label, but for the held-out fifth."""
    return score_toxicity(docs, learn_toxicity(training_documents(docs, labels)))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic, and whether its label, if any, was kept from training."""
    found = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
