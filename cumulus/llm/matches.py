"""Search for equal strings among texts that are brought together: repeat groups and factors.

`repeat_groups` reads the groups off an enhanced suffix array, one group for each
string that can't be made longer without losing an occurrence.  `factors` parses
texts against those of earlier documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cumulus.llm.hashing import RangeHash, byte_codes


class Windowed:
    """Texts end to end, with every window of `length` symbols that starts in one of them.

    block, place: the text that a window starts in, and where.  begin: its start in all symbols.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, length: int):
        self.symbols, self.length = symbols, length
        count = np.maximum(np.diff(offsets) - length + 1, 0)
        self.block = np.repeat(np.arange(len(count)), count)
        self.place = np.arange(len(self.block)) - (np.cumsum(count) - count)[self.block]
        self.begin, self.end = offsets[self.block] + self.place, offsets[self.block + 1]
        self.ranges = RangeHash(byte_codes(symbols) if symbols.dtype == np.uint8 else symbols)
        self.hashes = self.ranges.of(self.begin, self.begin + length)


@dataclass
class RepeatGroups:
    """Maximal repeated strings: group g has `depth[g]` symbols and occurs at the suffixes first[g] to last[g].

    suffixes: windows (as `Windowed` numbers them) in the order of the suffix array.  A group
    comes behind those inside it.
    """

    suffixes: np.ndarray
    depth: list[int]
    first: list[int]
    last: list[int]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and the run of each value."""
    new = np.r_[True, values[1:] != values[:-1]][:len(values)]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _suffix_array(texts: Windowed, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen suffixes (bytes), sorted where their first window is equal, and each one's common prefix with the one before.

    Suffixes with unequal first windows have no common prefix that counts; it is given as 0.
    """
    rest = texts.end[chosen] - texts.begin[chosen] - texts.length
    width = max(int(rest.max()), 1)
    padded = np.r_[texts.symbols, np.zeros(width, np.uint8)]
    tails = np.lib.stride_tricks.sliding_window_view(padded, width)[texts.begin[chosen] + texts.length]
    tails[np.arange(width) >= rest[:, None]] = 0
    order = np.lexsort((rest, tails.view(f"S{width}")[:, 0], texts.hashes[chosen]))
    chosen, rest, tails = chosen[order], rest[order], tails[order]
    differ = tails[1:] != tails[:-1]
    equal = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = texts.length + np.minimum(equal, np.minimum(rest[1:], rest[:-1]))
    return chosen, np.r_[0, np.where(texts.hashes[chosen[1:]] == texts.hashes[chosen[:-1]], common, 0)]


def repeat_groups(texts: Windowed) -> RepeatGroups:
    """All maximal strings of at least a window's length that occur more than once in texts of bytes.

    The intervals of the suffix array with a common prefix form a tree, which one scan with a
    stack goes through.  An interval is a group if different symbols stand before its
    occurrences; otherwise the string that begins one symbol earlier has the same occurrences.
    The start of a text counts as a symbol of its own.
    """
    groups = RepeatGroups(np.zeros(0, np.int64), [], [], [])
    order = np.argsort(texts.hashes, kind="stable")
    if not len(order):
        return groups
    before = np.where(texts.place > 0, texts.symbols[texts.begin - 1].astype(np.int64), 256 + texts.block)
    # A window with one and the same symbol before all its occurrences begins no group; one that occurs once neither.
    runs, of = _runs(texts.hashes[order])
    varied = np.minimum.reduceat(before[order], runs) != np.maximum.reduceat(before[order], runs)
    chosen = order[varied[of]]
    if not len(chosen):
        return groups
    groups.suffixes, common = _suffix_array(texts, chosen)
    several = -1
    symbols = before[groups.suffixes].tolist()
    stack: list[tuple[int, int, int]] = []  # common prefix, first suffix and symbol before all suffixes so far
    for i, depth in enumerate([*common[1:].tolist(), 0]):
        first, symbol = i, symbols[i]
        while stack and stack[-1][0] >= depth:
            inner, first, known = stack.pop()
            symbol = symbol if symbol == known else several
            if inner == depth:
                break
            if symbol == several:
                groups.depth.append(inner)
                groups.first.append(first)
                groups.last.append(i)
        if depth:
            stack.append((depth, first, symbol))
    return groups


def covered_by_groups(texts: Windowed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of what the occurrences of all repeat groups cover, from the first to the last in each text."""
    groups = repeat_groups(texts)
    reach = np.zeros(len(groups.suffixes), np.int64)
    for depth, first, last in zip(reversed(groups.depth), reversed(groups.first), reversed(groups.last), strict=True):
        reach[first:last + 1] = depth  # groups inside this one are longer and follow
    held = reach > 0
    suffixes, reach = groups.suffixes[held], reach[held]
    order = np.argsort(texts.block[suffixes], kind="stable")
    suffixes, reach = suffixes[order], reach[order]
    block, place = texts.block[suffixes], texts.place[suffixes]
    runs, _ = _runs(block)
    if not len(runs):
        return block, place, place
    return block[runs], np.minimum.reduceat(place, runs), np.maximum.reduceat(place + reach, runs)


def _match_lengths(texts: Windowed, windows: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """How far each window's text goes on like its source's, which begins with an equal window."""
    a, b = texts.begin[windows], texts.begin[sources]
    low = np.full(len(a), texts.length)
    high = np.minimum(texts.end[windows] - a, texts.end[sources] - b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = texts.ranges.of(a, a + middle) == texts.ranges.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def factors(texts: Windowed, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the factors of a greedy parse of each text against those of earlier documents.

    doc: the document of each text.  From the first window that an earlier document holds, a factor
    goes on as long as that document does.  A factor's end may cut a passage that another
    document holds whole, so the parse takes up again at the first known window that passes it.
    """
    order = np.lexsort((doc[texts.block], texts.hashes))
    runs, of = _runs(texts.hashes[order])
    source = np.empty(len(order), np.int64)
    source[order] = order[runs][of]
    known = np.flatnonzero(doc[texts.block] > doc[texts.block[source]])
    length = _match_lengths(texts, known, source[known])
    block, place = texts.block[known], texts.place[known]
    following = np.searchsorted(texts.begin[known], texts.begin[known] + length - texts.length + 1)
    at, _ = _runs(block)
    found = [at]
    while len(at):
        after = following[at]
        inside = after < len(known)
        at = after[inside][block[after[inside]] == block[at[inside]]]
        found.append(at)
    at = np.concatenate(found)
    return block[at], place[at], place[at] + length[at]
