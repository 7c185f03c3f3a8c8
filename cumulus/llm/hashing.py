"""Array hashing of text for functions that run inside Spark's Arrow batches.

A string column arrives as one byte buffer with offsets.  Everything here works
on that buffer with array operations: word boundaries, hashes of words, of runs
of words and of byte ranges.  Hashes are 64-bit and depend on content alone, so
equal text gets equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once.  Scratch arrays take about a hundred times as much; so small, they stay in a core's cache.
SLICE_BYTES = 1 << 17
#: White space that separates words: space and the controls from tab to carriage return.
SPACES = (0x20, *range(0x09, 0x0E))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20200122).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes, in constant time each."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of codes[start:end] for each pair; the length counts too."""
        inverse = _powers(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """What `RangeHash` says of values[start:end], for ascending starts and ends of a sequence of any length.

    values index the table `codes` if there is one.  Scratch arrays cover one slice at a time.
    """
    def ranges(begin: int, stop: int) -> RangeHash:
        return RangeHash(values[begin:stop] if codes is None else codes[values[begin:stop]])

    if len(values) <= SLICE_BYTES:
        return ranges(0, len(values)).of(start, end)
    found, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        begin = int(start[first])
        last = int(np.searchsorted(end, begin + SLICE_BYTES, side="right"))
        if last > first:
            found[first:last] = ranges(begin, int(end[last - 1])).of(start[first:last] - begin, end[first:last] - begin)
        else:
            # One range that is longer than a slice adds up over several.
            last, total, power = first + 1, np.zeros(1, np.uint64), np.ones(1, np.uint64)
            for at in range(begin, int(end[first]), SLICE_BYTES):
                stop = min(at + SLICE_BYTES, int(end[first]))
                total += power * ranges(at, stop).sums[-1]
                power *= _powers(_BASE, stop - at + 1)[-1]
            found[first:last] = mix(total + (end[first:last] - begin).astype(np.uint64))
        first = last
    return found


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows with about `limit` bytes together.

    A null text counts as empty.  A text longer than the limit gets a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def text_pieces(column: pa.Array, separators: np.ndarray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of each piece, bytes, offsets) of texts, or of pieces of long texts, about `limit` bytes together.

    For sums over words or bytes, however long a text is.  A text longer than the limit is
    cut behind separators, so that no word is cut; where to cut depends on the text alone.
    """
    for first, end, data, offsets in text_slices(column, limit):
        begin = 0
        while len(data) - begin > limit:
            stop = begin + limit
            while stop < len(data) and not separators[data[stop - 1]]:
                marks = separators[data[stop:stop + limit]]
                stop += int(np.argmax(marks)) + 1 if marks.any() else len(marks)
            yield np.array([first]), data[begin:stop], np.array([0, stop - begin])
            begin = stop
        if begin == 0:
            yield np.arange(first, end), data, offsets
        elif begin < len(data):
            yield np.array([first]), data[begin:], np.array([0, len(data) - begin])


class Words:
    """Words of several texts: byte bounds, hashes, and each text's range of words.

    A word is a run of bytes that `separators` (a table of 256 flags) does not mark.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, codes: np.ndarray = _BYTE_CODES):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        bounds = offsets[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(data))]
        begins[bounds] = inside[1:-1][bounds]
        ends[bounds - 1] = inside[1:-1][bounds - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.hashes = range_hashes(data, self.start, self.end, codes)
        self.offsets = np.searchsorted(self.start, offsets)


def separator_table(separators: tuple[int, ...]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


def lower_case_codes() -> np.ndarray:
    """Byte codes under which A-Z equal a-z."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    return codes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of `size` words inside one text.

    A text with fewer words, but at least one, has its whole word sequence as its single shingle.
    """
    counts = np.diff(words.offsets)
    texts = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, counts > 0))
    first = np.cumsum(np.r_[0, np.maximum(counts - size + 1, counts > 0)])
    start = np.arange(len(texts)) - first[texts] + words.offsets[texts]
    return range_hashes(words.hashes, start, start + np.minimum(size, counts[texts])), texts
