"""Near-duplicate documents: those whose sets of word shingles are alike.

1. Every document gets a signature of minimum hashes.  It is posted under sets of
   coordinate-value pairs, so documents that agree in many coordinates meet.
   Counting agreeing coordinates drops chance meetings.  Each document is tied to
   one other of its posting list, never to all, which gives loose groups.
2. Inside a loose group the full shingle sets are compared by an inverted join:
   for each document the shared shingles with all others are counted at once.
   A large group is dealt out in parts.  All its documents are first compared with a
   few leading ones, which links most copies; only what is outside the group's largest
   component is then compared with everything.
3. Confirmed links form components; the smallest id stands for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.components import Forest, components
from cumulus.llm.hashing import SPACES, Words, lower_case_codes, mix, range_hashes, separator_table, shingles, text_slices
from cumulus.llm.storage import stored

#: Coordinates of a signature, posting lists for each document, and coordinates in a posting's key.
COORDINATES, POSTINGS, KEY_COORDINATES = 64, 48, 5
#: Agreeing signature bits (of 64) that tie two documents loosely; alike documents have about 58.
LOOSE_BITS = 44
#: Documents of a loose group compared in one task, and leading ones that all others are compared with first.
BLOCK, LEADS = 2000, 16
#: Slots of the table that tells which texts are needed; it takes 16 MB however many documents there are.
SLOTS = 1 << 27

_RNG = np.random.default_rng(20210803)
_FACTORS = _RNG.integers(1, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_KEYS = np.array([_RNG.choice(COORDINATES, KEY_COORDINATES, replace=False) for _ in range(POSTINGS)])
_LOWER, _SPACES = lower_case_codes(), separator_table(SPACES)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each text's begin."""
    hashes, texts = shingles(Words(data, offsets, _SPACES, _LOWER), size)
    if len(offsets) == 2:
        hashes = np.unique(hashes)
        return hashes, np.array([0, len(hashes)])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    if len(hashes):
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])]
        hashes, texts = hashes[new], texts[new]
    return hashes, np.searchsorted(texts, np.arange(len(offsets)))


def _signatures(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                hashes, begin = shingle_sets(data, offsets, size)
                count = np.diff(begin)
                full = np.flatnonzero(count)
                whole = np.zeros(end - first, np.uint64)
                bits = np.zeros(end - first, np.int64)
                keys = np.zeros((end - first, POSTINGS), np.int64)
                if len(full):
                    whole[full] = range_hashes(hashes, begin[full], begin[full + 1])
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat(short * f, begin[full]) for f in _FACTORS], axis=1)
                    least = mix(least)
                    bits[full] = np.packbits((least & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)[:, 0]
                    for i, chosen in enumerate(_KEYS):
                        key = np.full(len(full), i + 1, np.uint64)
                        for c in chosen:
                            key = mix(key + least[:, c])
                        keys[full, i] = key.view(np.int64)
                flat = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, POSTINGS, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(count, pa.int64()), pa.array(whole.view(np.int64)),
                     pa.array(bits), flat], ["doc_id", "n_shingles", "content", "bits", "keys"])
    return run


def loose_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over postings sorted by key: tie each document to its list's first or to the one before it, if alike."""
    last = None  # key, document and bits of the latest row; document and bits of its list's first
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, bits = (batch.column(i).to_numpy() for i in range(3))
        if last is not None:
            key, doc, bits = np.r_[last[0], key], np.r_[last[1], doc], np.r_[last[2], bits]
        new = np.r_[True, key[1:] != key[:-1]]
        runs, of = np.flatnonzero(new), np.cumsum(new) - 1
        lead, lead_bits = doc[runs], bits[runs]
        if last is not None:
            lead[0], lead_bits[0] = last[3], last[4]
        before, before_bits = np.r_[doc[0], doc[:-1]], np.r_[bits[0], bits[:-1]]

        def alike(x, y):
            return 64 - np.bitwise_count((x ^ y).view(np.uint64)) >= LOOSE_BITS

        to_lead = alike(bits, lead_bits[of]) & (doc != lead[of])
        to_before = alike(bits, before_bits) & ~new & ~to_lead & (doc != before)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[doc[to_lead], doc[to_before]]), pa.array(np.r_[lead[of][to_lead], before[to_before]])],
            ["a", "b"])
        last = (key[-1], doc[-1], bits[-1], lead[-1], lead_bits[-1])


def _full_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                hashes, begin = shingle_sets(data, offsets, size)
                sets = [hashes[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(sets, pa.binary())] + [
                        batch.column(i)[first:end] for i in range(2, batch.num_columns)],
                    ["doc_id", "shingles", *batch.schema.names[2:]])
    return run


def _confirmed(percent: int, read: Callable[[bytes], np.ndarray]):
    """Over full sets sorted by group and part: links of leading sets that hold, as few as the components need."""
    def links(ids: np.ndarray, leads: np.ndarray, sets: list[np.ndarray]) -> Forest:
        forest = Forest()
        size = np.array([len(s) for s in sets])
        if len(ids) == 2:
            shared = len(np.intersect1d(*sets, assume_unique=True))
            if leads.any() and 100 * shared >= percent * (size.sum() - shared):
                forest.join(int(ids[0]), int(ids[1]))
            return forest
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), size)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        cut = np.flatnonzero(np.r_[True, every[1:] != every[:-1], True])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.repeat(np.arange(len(cut) - 1), np.diff(cut))
        at = np.r_[0, np.cumsum(size)]
        # A lead needs no look at the leads before it, which were compared with it already.
        fresh = np.ones(len(ids), bool)
        for i in np.flatnonzero(leads):
            fresh[i] = False
            lists = rank[at[i]:at[i + 1]]
            begin, length = cut[lists], cut[lists + 1] - cut[lists]
            places = np.repeat(begin - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
            shared = np.bincount(owner[places], minlength=len(ids))
            for j in np.flatnonzero(fresh & (100 * shared >= percent * (size[i] + size - shared))):
                forest.join(int(ids[i]), int(ids[j]))
        return forest

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, leads, sets = None, [], [], []
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        for batch in batches:
            for key, part, doc, lead, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (key, part) != group:
                    if len(ids) > 1:
                        found.append(links(np.array(ids), np.array(leads), sets).links())
                    group, ids, leads, sets = (key, part), [], [], []
                ids.append(doc)
                leads.append(lead)
                sets.append(read(content))
            # Most groups are small, so their links go out together.
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["member", "root"])
            del found[1:]
        if len(ids) > 1:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in links(np.array(ids), np.array(leads), sets).links()], ["member", "root"])
    return run


def loose_groups(postings: DataFrame) -> DataFrame:
    """(doc_id, root, parts, lead) of documents that may have a near duplicate.

    root names the loose group, parts tells in how many it is dealt out.  Every document of
    an undivided group leads, of others about `LEADS`.  postings: key, doc_id and signature bits.
    """
    loose = components(postings.select("key", "doc_id", "bits").repartition("key").sortWithinPartitions("key", "doc_id")
                       .mapInArrow(loose_links, "a long, b long"))
    group = loose.groupBy("root").agg(F.ceil((F.count("*") + 1) / BLOCK).cast("int").alias("parts"))
    members = loose.select(F.col("member").alias("doc_id"), "root").unionByName(
        group.select(F.col("root").alias("doc_id"), "root")).join(group, "root")
    # In a large group a document leads if its hash falls into a share that holds about as many as are wanted.
    chosen = F.pmod(F.xxhash64("doc_id"), F.greatest(F.col("parts") * BLOCK / LEADS, F.lit(1)).cast("long")) == 0
    return stored(members.select(
        "doc_id", "root", "parts", ((F.col("parts") == 1) | (F.col("doc_id") == F.col("root")) | chosen).alias("lead")))


def stored_set(shingle_hashes: bytes) -> np.ndarray:
    return np.frombuffer(shingle_hashes, np.uint64)


def confirmed_groups(members: DataFrame, with_sets: Callable[[DataFrame], DataFrame], percent: int,
                     read: Callable[[bytes], np.ndarray] = stored_set) -> DataFrame:
    """(member, root) of the components that remain when the full sets of each loose group are compared.

    members: see `loose_groups`.  with_sets adds the column shingles to some of their rows; read
    turns it into an array of sorted distinct hashes.
    """
    def compared(dealt: DataFrame) -> DataFrame:
        """Links between the leads of each part and all others there."""
        rows = with_sets(dealt).withColumn("part", F.explode("dealt"))
        return (rows.select("root", "part", "doc_id", "lead", "shingles").repartition("root", "part")
                .sortWithinPartitions("root", "part", "doc_id").mapInArrow(_confirmed(percent, read), "member long, root long"))

    own, every = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    linked = components(compared(members.select("doc_id", "root", "lead", F.when(F.col("lead"), every).otherwise(F.array(own)).alias("dealt"))))
    large = members.where("parts > 1").join(
        linked.select(F.col("member").alias("doc_id"), F.col("root").alias("component")), "doc_id", "left").select(
        "doc_id", "root", "parts", F.coalesce("component", "doc_id").alias("component"))
    sizes = large.groupBy("root", "component").count()
    # Documents outside the largest component lead, in as many turns as keep a task's share bounded.
    largest = sizes.groupBy("root").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).cast("int").alias("turns")).where("turns > 0")
    if largest.isEmpty():
        return linked
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("turns")).cast("int")
    # Each document goes to its own part in every turn; one that leads goes to every part of its turn too.
    in_turns = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda t: t * F.col("parts") + own)
    in_parts = F.transform(every, lambda p: turn * F.col("parts") + p)
    rest = large.join(largest, "root").withColumn("lead", F.col("component") != F.col("largest"))
    more = compared(rest.select("doc_id", "root", "lead", F.when(
        F.col("lead"), F.array_union(in_turns, in_parts)).otherwise(in_turns).alias("dealt")))
    return components(linked.unionByName(more))


def needed_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of the members and few others, found without moving any text.

    A table of bits marks the hashes of the members' ids.  Its size is fixed; the fuller it is,
    the more other texts pass, which a join has to drop.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    marked = (members.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    table = np.zeros(SLOTS // 8, np.uint8)
    for part, bits in marked:
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, text string")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    docs: doc_id (whole numbers, unique) and text; other columns are ignored.  A-Z
    count as lower case; words are runs of anything but space and the controls from
    tab to carriage return.  A document's set holds its distinct shingles of
    `shingle_words` words, or its whole word sequence if it is shorter; a document
    without words (null, empty or blank) has none and stays alone.  Two documents are
    linked if they share at least `percent` hundredths of their joint shingles.
    component_id is the smallest doc_id that links lead to, the document's own included.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(texts.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, content long, bits long, keys array<long>"))
    # Equal sets are one class; only its smallest document takes part in the search.
    classes = found.where("n_shingles > 0").groupBy("content").agg(
        F.min_by(F.struct("doc_id", "bits", "keys"), "doc_id").alias("first"))
    postings = classes.select(F.explode("first.keys").alias("key"), "first.doc_id", "first.bits")
    members = loose_groups(postings)

    def with_sets(some: DataFrame) -> DataFrame:
        rows = needed_texts(texts, some).join(some, "doc_id")
        return rows.select("doc_id", "text", "root", "lead", "dealt").mapInArrow(
            _full_sets(shingle_words), "doc_id long, shingles binary, root long, lead boolean, dealt array<int>")

    roots = confirmed_groups(members, with_sets, percent).withColumnsRenamed({"member": "class_id", "root": "class_root"})
    class_of = (classes.select("content", F.col("first.doc_id").alias("class_id")).join(roots, "class_id", "left")
                .select("content", F.coalesce("class_root", "class_id").alias("class_root")))
    joined = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
    return joined.join(class_of, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_root", "doc_id").alias("component_id"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its near-duplicate group by two-word shingles, and whether it stays as the group's only one."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
