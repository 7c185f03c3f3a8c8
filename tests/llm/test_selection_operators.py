"""Quality scores, resampling and clustering against brute-force versions and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import resampling
from cumulus.llm.clustering import cluster_vectors
from cumulus.llm.hashing import text_pieces
from cumulus.llm.quality import held_out, quality_scores, text_statistics
from cumulus.llm.resampling import last_drawn, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) + rng.choice(["", "", "", ",", "."])
                    for _ in range(words))


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    # Made-up junk: shouting, menus and one word over and over.
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: (t.split()[0] + " ") * 80]
    rows = [(i, spoil[i % 3](text) if i % 5 == 0 else text, int(i % 5 > 0))
            for i, text in ((i, _prose(rng, rng.randint(15, 200))) for i in range(900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("statistics", F.lit("x"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 11 > 0, F.col("quality")).alias("quality"))
    found = {r.doc_id: r.score for r in quality_scores(docs, labels).join(docs.where(held_out()), "doc_id", "left_semi").collect()}
    assert 200 < len(found) < 400
    assert np.mean([(found[i] >= 0.5) == bool(good) for i, _, good in rows if i in found]) > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (3, " \n"), (4, "x " * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (4, 0), (5, 0), (3, 1)], "doc_id long, quality int")
    found = sorted(map(tuple, quality_scores(docs, labels).collect()))
    assert [i for i, _ in found] == [1, 2, 3, 3, 4] and all(0 <= s <= 1 for _, s in found)
    assert {s for _, s in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_long_texts_are_cut_between_words():
    import pyarrow as pa

    texts = ["one two", None, "word " * 5000 + "x" * 3000 + " end", "", "y" * 4000, "last"]
    spaces = np.arange(256) == 32
    back = [""] * len(texts)
    for rows, data, offsets in text_pieces(pa.array(texts), spaces, limit=1000):
        for row, a, b in zip(rows, offsets[:-1], offsets[1:], strict=True):
            piece = data[a:b].tobytes().decode()
            assert not back[row] or back[row].endswith(" ")
            back[row] += piece
    assert back == [t or "" for t in texts]
    short, long = text_statistics(pa.array(["Ab, c1 !! " * 100, "Ab, c1 !! " * 100_000]))
    assert np.allclose(short[[1, 2]], long[[1, 2]], rtol=1e-3)


def _drawn(docs, target, percent, least, buckets, seed):
    def words(text):
        return [zlib.crc32(w) % buckets for w in WORD.findall((text or "").encode().lower())]

    source = Counter(b for _, t in docs for b in words(t))
    wanted = Counter(b for t in target for b in words(t))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets)
                                       / ((source[b] + 1) * (wanted.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for i, text in docs:
        found = words(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][2], i))
    for place, i in enumerate(order[:percent * len(order) // 100]):
        rows[i][3] = place + 1
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("pivots", [2, 32])
def test_resampling(spark, monkeypatch, pivots):
    monkeypatch.setattr(resampling, "PIVOTS", pivots)
    rng = random.Random(8)
    docs = [(i * 7, _prose(rng, rng.randint(0, 40))) for i in range(150)] + [
        (-1, None), (-2, ""), (-3, "...  !"), (-4, "Z" * 500 + " É1 a_b"), (-5, "same words " * 12), (-6, "same words " * 12)]
    target = [_prose(rng, 50), None, "Same, WORDS"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("x"), "rank": F.lit(0)})
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(frame.repartition(3), aim, percent=30, least_words=20, buckets=97, seed=5)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == _drawn(docs, target, 30, 20, 97, 5)
    assert {r.rank for r in resample(frame, aim, percent=0).collect()} == {None}
    assert resample(frame.limit(0), aim).count() == 0


def test_last_drawn_among_ties(spark):
    rows = [(i % 3, i // 2) for i in range(200)]
    keys = spark.createDataFrame(rows, "score long, doc_id long")
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [last_drawn(keys, n) for n in (1, 77, 200)] == [order[n - 1] for n in (1, 77, 200)]


def _clustered(rows, clusters, rounds, size, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"{seed}:{kept[k][0]}".encode()).hexdigest(), kept[k][1]))
    centroids = points[order[:clusters]]
    for turn in range(rounds + 1):
        squared = ((points[:, None] - centroids)**2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any()
                                  else centroids[k] for k in range(len(centroids))])
    return sorted((i, int(k), int(squared[n, k])) for n, ((i, _), k) in enumerate(zip(kept, nearest, strict=True))), centroids


@pytest.mark.parametrize("spread", [0.0, 0.05, 1.0])
def test_clustering(spark, spread):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(4, 6)) * 3
    rows = [(i, (centres[i % 4] + spread * rng.normal(size=6)).tolist()) for i in range(300)]
    rows += [(5, rows[5][1]), (1000, None), (1001, [1.0] * 5), (1002, [1.0] * 5 + [math.nan]), (1003, [None] * 6),
             (1004, [-math.inf] + [0.0] * 5), (1005, [0.0] * 6), (1006, [-5000.25] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {"point": F.lit("p"), "cluster": F.lit(9)}).repartition(3)
    found, centroids = cluster_vectors(frame, clusters=7, rounds=4, size=6)
    want, wanted_centroids = _clustered(rows, 7, 4, 6, 1024, 3)
    assert sorted(map(tuple, found.collect())) == want
    assert (centroids == wanted_centroids).all()


def test_clustering_of_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, cluster_vectors(rows, size=2)[0].collect())) == [(1, 0, 0), (2, 0, 0)]
    assert cluster_vectors(rows.limit(0), size=2)[0].count() == 0
    assert cluster_vectors(rows, size=3)[0].count() == 0
