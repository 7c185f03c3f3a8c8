"""Exact search for repeated windows of a fixed length, in bytes or in words.

Comparing every window of a corpus would move many times its size, so windows
are handled in blocks:

1. Each window picks an anchor, the run of symbols inside it with the smallest
   hash.  Equal windows pick equal anchors at equal places.  Neighbouring
   windows with one anchor form a block, about sixty windows long.
2. Blocks are sorted by anchor and content.  Equal blocks settle all their
   windows at once.  A block whose anchor occurs with no other content can hold
   no further repeat.
3. What is left are blocks where copies begin, end or differ.  Their text is
   brought together by anchor.  There a suffix array gives the groups of equal
   strings, or each block is parsed into factors of earlier documents' blocks
   (see `matches`).  Anchors too common for that have their windows counted.

A repeated window inside a block touches every other one there, so two ends
describe what a block contributes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.hashing import SLICE_BYTES, SPACES, RangeHash, Words, byte_codes, mix, separator_table, text_slices
from cumulus.llm.matches import Windowed, covered_by_groups, factors
from cumulus.llm.storage import stored

#: Blocks of one anchor whose texts are brought together; of anchors with more, window hashes are counted.
BLOCKS_PER_TASK = 4000
#: Blocks of different anchors that are searched at once.
BLOCKS_AT_ONCE = 1000
#: Contents that a task remembers; they take 4 MB.
MET_CONTENTS = 1 << 18
_PLACE = np.uint64((1 << 24) - 1)
_SPACES = separator_table(SPACES)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    unit: "bytes" or "words" (runs of anything but space and the controls from tab to carriage return).
    length: symbols in a window.  anchor: symbols in an anchor, fewer than `length`.
    earlier_only: only windows that also start in a document with a smaller id count;
    otherwise any other start counts, in the same document too.
    """

    unit: str
    length: int
    anchor: int
    earlier_only: bool


def symbols(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, Words | None]:
    """The symbols (bytes or hashes of words), each text's range of them, and the words if they are the unit."""
    if unit == "bytes":
        return data, offsets, None
    words = Words(data, offsets, _SPACES)
    return words.hashes, words.offsets, words


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _parts_blocks(values: np.ndarray, offsets: np.ndarray, kind: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """`_blocks` of some symbols, worked out part by part where a single text is very long.

    A part's last block may go on behind it, so the next part begins with that block.
    """
    begin, size = 0, max(SLICE_BYTES, 4 * kind.length)
    while True:
        part = values[begin:begin + size] if len(offsets) == 2 else values
        last = begin + len(part) == len(values)
        found = _blocks(byte_codes(part) if kind.unit == "bytes" else part,
                        np.array([0, len(part)]) if len(offsets) == 2 else offsets, kind)
        if found:
            text, start, windows, anchor, content = found
            keep = slice(None) if last else slice(-1)
            yield text[keep], start[keep] + begin, windows[keep], anchor[keep], content[keep]
        if last:
            return
        begin += int(start[-1])


def _blocks(codes: np.ndarray, offsets: np.ndarray, kind: Windows) -> tuple[np.ndarray, ...] | None:
    """(text, first window, windows, anchor hash, content hash) of every block."""
    if len(codes) < kind.length:
        return None
    ranges = RangeHash(codes)
    place = np.arange(len(codes) - kind.anchor + 1)
    hashes = ranges.of(place, place + kind.anchor)
    ranked = (hashes & ~_PLACE) | (_PLACE - (place.astype(np.uint64) & _PLACE))
    smallest = _sliding_minimum(ranked, kind.length - kind.anchor + 1)
    first = np.arange(len(smallest))
    # The place is kept modulo 2^24; a window is far shorter, so it is restored from the window's own start.
    anchor = first + (((_PLACE - (smallest & _PLACE)).astype(np.int64) - first) & int(_PLACE))
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = first + kind.length <= offsets[text + 1]
    first, anchor, text = first[inside], anchor[inside], text[inside]
    if not len(first):
        return None
    cut = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    start, last = first[cut], np.r_[first[cut[1:] - 1], first[-1]]
    content = ranges.of(start, last + kind.length) ^ mix((anchor[cut] - start).astype(np.uint64))
    return text[cut], start - offsets[text[cut]], last - start + 1, hashes[anchor[cut]], content


def _block_rows(kind: Windows):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Met(kind.earlier_only)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(1)):
                values, bounds, _ = symbols(data, offsets, kind.unit)
                for text, start, windows, anchor, content in _parts_blocks(values, bounds, kind):
                    doc = ids[first:end][text].astype(np.int64)
                    anchor, content, copies = _spread(doc, start, anchor, content, met)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc), pa.array(start, pa.int64()), pa.array(windows, pa.int32()),
                         pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(copies)],
                        ["doc_id", "start", "windows", "anchor", "content", "copies"])
    return run


class Met:
    """What a task has passed on of the contents it met lately, so that very common text leaves it only a few times.

    The table has a fixed size; a content may push out another, which is then passed on again.
    """

    def __init__(self, earlier_only: bool):
        self.earlier_only = earlier_only
        self.contents = np.zeros(MET_CONTENTS, np.uint64)
        self.value = np.zeros(MET_CONTENTS, np.int64)  # smallest document, or number of copies

    def settles(self, content: np.ndarray, doc: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Which of some unequal contents are repeats by what was passed on before; notes the others."""
        slot = (content % np.uint64(MET_CONTENTS)).astype(np.int64)
        value, met = self.value[slot], self.contents[slot] == content
        settled = met & (value < doc if self.earlier_only else value > 1)
        slot, content = slot[~settled], content[~settled]
        self.value[slot] = doc[~settled] if self.earlier_only else (copies + np.where(met, value, 0))[~settled]
        self.contents[slot] = content
        return settled


def _spread(doc: np.ndarray, start: np.ndarray, anchor: np.ndarray, content: np.ndarray, met: Met):
    """Settle what equal blocks of one task settle among themselves, before anything is shuffled.

    One block then stands for its copies and carries their number.  The others count
    0 copies and get an anchor of their own, so that very common text doesn't meet in
    one task.
    """
    order = np.lexsort((start, doc, content))
    new = np.r_[True, content[order][1:] != content[order][:-1]]
    runs, run_of = np.flatnonzero(new), np.cumsum(new) - 1
    size = np.diff(np.r_[runs, len(order)])
    before = met.settles(content[order][runs], doc[order][runs], size)[run_of]
    known = np.empty(len(order), bool)
    known[order] = before | (doc[order] > doc[order][runs][run_of] if met.earlier_only else ~new)
    copies = np.ones(len(order), np.int64)
    if not met.earlier_only:
        copies[order] = size[run_of]
    copies[known] = 0
    alone = mix(mix(doc.view(np.uint64)) + start.astype(np.uint64))
    return np.where(known, alone, anchor), np.where(known, np.uint64(0), content), copies


def _settle(earlier_only: bool):
    """Over blocks sorted by anchor, content, document and start: settle equal ones, pass on open ones.

    Open blocks stand for their content, so one of each content is enough; with
    `earlier_only` every copy inside the first document is open.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "windows", "anchor", "content", "copies"]
        held: dict[str, np.ndarray] | None = None  # rows whose verdict needs the next rows
        last: tuple | None = None  # anchor, content, first document and copies of the run before the held rows

        def decide(rows: dict[str, np.ndarray], final: bool):
            nonlocal held, last
            anchor, content, doc, copies = (rows[k] for k in ("anchor", "content", "doc_id", "copies"))
            n = len(anchor)
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])]
            continued = last is not None and last[0] == anchor[0] and last[1] == content[0]
            runs = np.flatnonzero(new)
            run_of = np.cumsum(new) - 1
            size = np.add.reduceat(copies, runs)
            first_doc = doc[runs].copy()
            if continued:
                first_doc[0] = last[2]
                size[0] += last[3]
            again = np.r_[last is not None and last[0] == anchor[0] and (not continued or last[4]),
                          anchor[runs[1:]] == anchor[runs[:-1]]]
            followed = np.r_[again[1:], False]
            branching = again | followed
            leads = np.zeros(n, bool)
            leads[runs] = True
            if continued:
                leads[0] = False
            settled = (copies == 0) | (doc > first_doc[run_of] if earlier_only else (size > 1)[run_of])
            opened = (doc == first_doc[run_of] if earlier_only else leads) & branching[run_of]
            keep = n if final else runs[-1]
            if not final and n - runs[-1] > 100_000:
                # A very long run: all but its open rows can be settled now.
                keep = n - 1
                opened[runs[-1]:] = (doc == first_doc[run_of] if earlier_only else leads)[runs[-1]:]
            if keep:
                r = run_of[keep - 1]
                done = int(copies[runs[r]:keep].sum()) + (last[3] if continued and r == 0 else 0)
                last = (anchor[keep - 1], content[keep - 1], first_doc[r], done, bool(again[r]))
            held = None if final else {k: v[keep:] for k, v in rows.items()}
            chosen = np.flatnonzero((settled | opened)[:keep])
            return pa.RecordBatch.from_arrays(
                [pa.array(rows["doc_id"][chosen]), pa.array(rows["start"][chosen]), pa.array(rows["windows"][chosen]),
                 pa.array(anchor[chosen]), pa.array(settled[chosen]), pa.array(opened[chosen])],
                ["doc_id", "start", "windows", "anchor", "settled", "opened"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {k: batch.column(i).to_numpy(zero_copy_only=False) for i, k in enumerate(names)}
            if held is not None:
                rows = {k: np.concatenate([held[k], rows[k]]) for k in names}
            yield decide(rows, False)
        if held is not None and len(held["doc_id"]):
            yield decide(held, True)
    return run


def _block_texts(kind: Windows):
    """Bytes, or hashes of words, of the open blocks of each document, as one binary value for each block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            wanted = batch.column(2)
            bounds = wanted.offsets.to_numpy()
            inner = wanted.flatten()
            base = int(bounds[0])
            start, windows, anchor = (inner.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for first, end, data, offsets in text_slices(batch.column(1)):
                _, at, words = symbols(data, offsets, kind.unit)
                lo, hi = int(bounds[first]) - base, int(bounds[end]) - base
                text = np.repeat(np.arange(end - first), np.diff(bounds[first:end + 1]))
                begin = start[lo:hi] + at[text]
                stop = begin + windows[lo:hi] - 1 + kind.length
                if kind.unit == "bytes":
                    content = [data[a:b].tobytes() for a, b in zip(begin, stop, strict=True)]
                else:
                    content = [words.hashes[a:b].tobytes() for a, b in zip(begin, stop, strict=True)]
                if content:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[lo:hi]), pa.array(ids[first:end][text], pa.int64()), pa.array(start[lo:hi]),
                         pa.array(content, pa.binary())], ["anchor", "doc_id", "start", "content"])
    return run


def _joined_blocks(blocks: pa.RecordBatch, kind: Windows) -> Windowed:
    """Texts of some blocks end to end, and the windows that start in them."""
    content = blocks.column(blocks.schema.get_field_index("content"))
    offsets = np.frombuffer(content.buffers()[1], np.int32)[content.offset:content.offset + len(content) + 1].astype(np.int64)
    data = np.frombuffer(content.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    return Windowed(data, offsets, kind.length) if kind.unit == "bytes" else Windowed(
        data.view(np.uint64), offsets // 8, kind.length)


def _compare(kind: Windows):
    """Over open blocks sorted by anchor: the stretches of each block that are repeated."""
    def search(blocks: pa.RecordBatch) -> pa.RecordBatch:
        doc, start = blocks.column(1).to_numpy(), blocks.column(2).to_numpy()
        texts = _joined_blocks(blocks, kind)
        block, low, high = factors(texts, doc) if kind.earlier_only else covered_by_groups(texts)
        return pa.RecordBatch.from_arrays([pa.array(doc[block]), pa.array(start[block] + low), pa.array(start[block] + high)],
                                          ["doc_id", "start", "end"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # blocks of the latest anchor, of which more may come
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            anchor = rows.column(0).to_numpy()
            cuts, first = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, 0
            # Whole anchors are searched together; small ones share a round.
            while len(cuts) and first < cuts[-1]:
                end = int(cuts[max(np.searchsorted(cuts, first + BLOCKS_AT_ONCE, side="right") - 1,
                                   np.searchsorted(cuts, first, side="right"))])
                yield search(rows.slice(first, end - first))
                first = end
            held = rows.slice(first)
        if held is not None:
            yield search(held)
    return run


def _window_hashes(kind: Windows):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                blocks = batch.slice(first, BLOCKS_AT_ONCE)
                texts = _joined_blocks(blocks, kind)
                yield pa.RecordBatch.from_arrays(
                    [blocks.column(1).take(pa.array(texts.block)), blocks.column(2).take(pa.array(texts.block)),
                     pa.array(texts.place), pa.array(texts.hashes.view(np.int64))], ["doc_id", "start", "place", "window"])
    return run


def _counted_windows(content: DataFrame, kind: Windows) -> DataFrame:
    """Repeated stretches of the blocks of very common anchors: each window is dealt out by its own hash and counted."""
    windows = stored(content.mapInArrow(_window_hashes(kind), "doc_id long, start long, place long, window long"))
    again = windows.groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where("n > 1")
    found = windows.join(again, "window")
    if kind.earlier_only:
        found = found.where("doc_id > first_doc")
    return found.groupBy("doc_id", "start").agg(F.min("place").alias("low"), F.max("place").alias("high")).select(
        "doc_id", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + kind.length).alias("end"))


def repeated_spans(docs: DataFrame, kind: Windows) -> DataFrame:
    """(doc_id, start, end) of stretches covered by repeated windows, in symbols from the text's start.

    docs: doc_id (whole numbers, unique) and text.  A null text is empty.  Stretches
    of one document may touch or overlap; together they cover exactly the symbols
    that lie in a repeated window.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = texts.mapInArrow(_block_rows(kind), "doc_id long, start long, windows int, anchor long, content long, copies long")
    found = stored(
        blocks.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
        .mapInArrow(_settle(kind.earlier_only),
                    "doc_id long, start long, windows int, anchor long, settled boolean, opened boolean"))

    def content(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("blocks"))
        return (texts.join(wanted, "doc_id").select("doc_id", "text", "blocks")
                .mapInArrow(_block_texts(kind), "anchor long, doc_id long, start long, content binary"))

    opened = found.where("opened")
    common = opened.groupBy("anchor").count().where(F.col("count") > BLOCKS_PER_TASK).select("anchor")
    spans = found.where("settled").select(
        "doc_id", "start", (F.col("start") + F.col("windows") - 1 + kind.length).alias("end"))
    if not common.isEmpty():
        spans = spans.unionByName(_counted_windows(content(opened.join(common, "anchor", "left_semi")), kind))
        opened = opened.join(common, "anchor", "left_anti")
    return spans.unionByName(content(opened).repartition("anchor").sortWithinPartitions("anchor")
                             .mapInArrow(_compare(kind), "doc_id long, start long, end long"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches of a union of spans."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    cut = np.r_[True, starts[1:] > reach[:-1]]
    return starts[cut], reach[np.r_[np.flatnonzero(cut)[1:] - 1, len(reach) - 1]]
