"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
#: Sequences that a task keeps open at once.
OPEN_SEQUENCES = 1 << 16
#: Documents whose pieces are packed together in one task.
DOCUMENTS_PER_TASK = 100_000
#: Words whose tokens a worker remembers.
REMEMBERED_WORDS = 500_000
#: Characters of a text that are split into words at once.
CHARACTERS_AT_ONCE = 1 << 20
_TRAILING = ".,;:!?%$&#*|\"()-"


class WordTokens:
    """Token ids of whole texts, put together from remembered words.

    The tokenizer never lets a token cross a space or a line feed, nor the border
    between letters and punctuation behind them, so each such part is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), {"": b""}
        self.normalizer = self.tokenizer.normalizer

    def _ends_in_letter(self, word: str) -> bool:
        """Whether a word of letters still ends in one when normalized; some letters turn into a letter and a mark."""
        return word[-1].isascii() or self.normalizer is None or self.normalizer.normalize_str(word[-1]).isalpha()

    def _learn(self, parts: list[str]) -> None:
        """Encode parts: those of letters alone in one text, if each is a word of its own there, others one by one."""
        words, parts = [p for p in parts if p.isalpha()], [p for p in parts if not p.isalpha()]
        if words:
            found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            ids, word = np.array(found.ids, dtype="<u4").tobytes(), np.array(found.word_ids)
            cut = (4 * np.r_[0, np.flatnonzero(word[1:] != word[:-1]) + 1, len(word)]).tolist()
            if len(cut) == len(words) + 1:
                self.known.update(zip(words, map(ids.__getitem__, map(slice, cut[:-1], cut[1:])), strict=True))
            else:  # Normalizing has split a word, such as one with a dotted capital I.
                parts += words
        for part, found in zip(parts, self.tokenizer.encode_batch(parts, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        known = self.known
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(known)
        stems = {word: word.rstrip(_TRAILING) for word in new}
        composed = {word: stem for word, stem in stems.items() if stem != word and stem.isalpha() and self._ends_in_letter(stem)}
        self._learn(list({part for word, stem in composed.items() for part in (stem, word[len(stem):])
                          if part not in known} | {word for word in new if word not in composed}))
        for word, stem in composed.items():
            known[word] = known[stem] + known[word[len(stem):]]
        return [b"".join(map(known.__getitem__, words)) for words in split]


def text_parts(text: str, limit: int) -> Iterator[str]:
    """Parts of a text of about `limit` characters, without the space or line feed between two."""
    begin = 0
    while len(text) - begin > limit:
        stop = max(text.rfind(mark, begin, begin + limit) for mark in " \n")
        if stop < 0:
            # A word longer than the limit stays whole.
            stop = min((at for mark in " \n" if (at := text.find(mark, begin + limit)) >= 0), default=-1)
            if stop < 0:
                break
        yield text[begin:stop]
        begin = stop + 1
    yield text[begin:]


_ENCODERS: dict[str, WordTokens] = {}


def _pieces(tokenizer_file: str, closing_id: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(tokenizer_file, None) or WordTokens(tokenizer_file)
        _ENCODERS[tokenizer_file] = encoder
        end = np.array([closing_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                docs, piece, start, tokens = [], [], [], []
                texts = [text or "" for text in part.column(1).to_pylist()]
                short = encoder.encode([text if len(text) <= CHARACTERS_AT_ONCE else "" for text in texts])
                for doc, text, ids in zip(part.column(0).to_pylist(), texts, short, strict=True):
                    if len(text) > CHARACTERS_AT_ONCE:
                        ids = b"".join(encoder.encode([some])[0] for some in text_parts(text, CHARACTERS_AT_ONCE))
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                        docs.append(doc)
                        piece.append(i)
                        start.append(at // 4)
                        tokens.append(ids[at:at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"])
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, closing_id: int = 0,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, tokens) of every document's token ids, closed by `closing_id`.

    Only documents longer than `capacity` are cut, into pieces of that length; the
    last may be shorter.  tokens holds little-endian unsigned 32-bit ids.  A null text
    is empty and yields the closing id alone.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_pieces(tokenizer_file, closing_id, capacity),
                            "doc_id long, piece int, start long, length long, tokens binary")


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    `spaces` is a bitset of the free lengths that occur; a list holds the sequences
    for each.  The sequence with the least room that still takes a piece gets it.
    When too many are open, the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.open, self.made, self.spaces = capacity, most, 0, 0, 0
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.at[free].pop()
        if not self.at[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece."""
        fitting = self.spaces >> length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1 + length
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
        rest = free - length
        if rest:
            if self.open >= self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.at[rest].append(sequence)
            self.spaces |= 1 << rest
            self.open += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, tasks: int, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Add sequence_id and offset to pieces, so that few sequences of `capacity` tokens hold them without gaps.

    pieces: a column length from 1 to `capacity`, and doc_id and piece, which settle
    the order of equal lengths.  Other columns are passed on.  Each of `tasks` tasks
    fills sequences of its own, long pieces first.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    column = pieces.columns.index("length")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(length) for length in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], schema.names)

    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(run, schema)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(slim, tasks=-(-docs.count() // DOCUMENTS_PER_TASK) or 1)
