"""Repeat groups and factors against brute force, on small made-up texts, and the way that very common anchors take."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from cumulus.llm import hashing, repeats
from cumulus.llm.matches import Windowed, covered_by_groups, factors, repeat_groups
from cumulus.llm.substrings import remove_earlier_passages, remove_repeated_bytes


def _texts(seed: int) -> list[bytes]:
    rng = random.Random(seed)
    parts = [bytes(rng.choices(b"ab\0", k=rng.randint(1, 9))) for _ in range(6)]
    return [b"".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(9)] + [b"", b"a" * 12]


def _windowed(texts: list[bytes], length: int) -> Windowed:
    return Windowed(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), length)


@pytest.mark.parametrize("seed", range(40))
def test_repeat_groups_are_all_maximal_strings(seed):
    texts, length = _texts(seed), 4
    places: dict[bytes, set] = {}
    for t, text in enumerate(texts):
        for a in range(len(text)):
            for b in range(a + length, len(text) + 1):
                places.setdefault(text[a:b], set()).add((t, a))

    def extends(string: bytes, step: int) -> bool:
        """Whether one symbol more before (-1) or behind (1) every occurrence is always the same."""
        found = set()
        for t, a in places[string]:
            at = a - 1 if step < 0 else a + len(string)
            found.add(texts[t][at] if 0 <= at < len(texts[t]) else (t, at))
        return len(found) == 1

    want = {s: p for s, p in places.items() if len(p) > 1 and not extends(s, -1) and not extends(s, 1)}
    windowed = _windowed(texts, length)
    groups = repeat_groups(windowed)
    found = {}
    for depth, first, last in zip(groups.depth, groups.first, groups.last, strict=True):
        at = groups.suffixes[first:last + 1]
        t, a = int(windowed.block[at[0]]), int(windowed.place[at[0]])
        found[texts[t][a:a + depth]] = set(zip(windowed.block[at].tolist(), windowed.place[at].tolist(), strict=True))
    assert found == want and len(groups.depth) == len(want)
    for t, low, high in zip(*covered_by_groups(windowed), strict=True):
        own = [(a, a + len(s)) for s, p in want.items() for u, a in p if u == t]
        assert (low, high) == (min(a for a, _ in own), max(b for _, b in own))


@pytest.mark.parametrize("seed", range(40))
def test_factors_cover_what_earlier_documents_hold(seed):
    texts, length = _texts(seed), 4
    doc = np.array([5, 5, 1, 2, 9, 3, 3, 8, 7, 6, 4])
    covered = [set() for _ in texts]
    for t, low, high in zip(*factors(_windowed(texts, length), doc), strict=True):
        assert any(texts[t][low:high] in texts[u] for u in range(len(texts)) if doc[u] < doc[t])
        covered[t] |= set(range(low, high))
    for t, text in enumerate(texts):
        known = [a for a in range(len(text) - length + 1)
                 if any(text[a:a + length] in texts[u] for u in range(len(texts)) if doc[u] < doc[t])]
        assert covered[t] == {a + i for a in known for i in range(length)}


def test_common_anchors_give_the_same(spark, monkeypatch):
    """One passage in many surroundings, with its windows counted and with its blocks compared."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(i, " ".join(rng.choices(words, k=40)) + f" {passage} " + " ".join(rng.choices(words, k=40))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def both():
        return [sorted((r.doc_id, r.length, str(r.removed), bytes(r.kept)) for r in run(docs).collect())
                for run in (remove_repeated_bytes, remove_earlier_passages)]

    want = both()
    assert [len(r[3]) < len(rows[0][1]) - 300 for r in want[1]] == [False] + [True] * 49
    monkeypatch.setattr(repeats, "BLOCKS_PER_TASK", 3)
    assert both() == want


@pytest.mark.parametrize("slots", [1, 1 << 18])
def test_very_common_text_leaves_a_task_a_few_times(monkeypatch, slots):
    monkeypatch.setattr(repeats, "MET_CONTENTS", slots)
    monkeypatch.setattr(hashing, "SLICE_BYTES", 2000)
    text = " ".join(random.Random(2).choices(["lamp", "river", "stone", "window", "paper", "green"], k=70))
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array([text] * 500)], ["doc_id", "text"])
    for kind in (repeats.Windows("bytes", 200, 64, False), repeats.Windows("words", 50, 16, True)):
        rows = pa.Table.from_batches(repeats._block_rows(kind)(iter([batch.slice(i, 5) for i in range(0, 500, 5)]))).to_pylist()
        passed = [r for r in rows if r["copies"]]
        assert len({r["content"] for r in passed}) == len(rows) / 500
        if slots > 1:
            assert len(passed) == len(rows) / 500
