"""Connected components of a graph given by its links, as a distributed union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored

#: Links that one union-find holds at once; more are worked off in turns.
LINKS_PER_FOREST = 500_000


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        above = self.above
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.above[max(a, b)] = min(a, b)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each member that isn't a root, and its root."""
        members = [x for x, up in self.above.items() if x != up]
        return np.array(members, dtype=np.int64), np.array([self.root(x) for x in members], dtype=np.int64)


def _forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by as many as its components need."""
    forest, held = Forest(), 0
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            forest.join(a, b)
        held += batch.num_rows
        if held > LINKS_PER_FOREST:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest.links()], ["member", "root"])
            forest, held = Forest(), 0
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest.links()], ["member", "root"])


def components(links: DataFrame) -> DataFrame:
    """(member, root) for every linked member that isn't the smallest of its component; root is the smallest.

    links: two columns of whole numbers.  Each turn shrinks the links of every task to
    a forest.  If one task of bounded size holds them all, that is the result;
    otherwise the roots of each member are tied to the smallest one.  It ends when
    every member hangs on one root and no root hangs on another.
    """
    a, b = links.columns
    edges = stored(links.select(F.col(a).cast("long").alias("member"), F.col(b).cast("long").alias("root"))
                   .where("member <> root").mapInArrow(_forests, "member long, root long"))
    while True:
        tasks = -(-edges.count() // LINKS_PER_FOREST)
        edges = stored(edges.coalesce(max(tasks, 1)).mapInArrow(_forests, "member long, root long"))
        if tasks <= 1:
            return edges
        # Done if no member has two roots and no root is a member.
        lowest = edges.groupBy("member").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        open_ends = lowest.where("low < high").select("member").unionByName(
            edges.join(lowest.select(F.col("member").alias("root")), "root", "left_semi").select("member"))
        if open_ends.isEmpty():
            return edges.distinct()
        # A member's roots join at the lowest; then members of roots move up to the root's own lowest.
        tied = edges.join(lowest.select("member", "low"), "member")
        tied = (tied.select("member", F.col("low").alias("root"))
                .unionByName(tied.where("root > low").select(F.col("root").alias("member"), F.col("low").alias("root")))
                .distinct())
        up = tied.groupBy(F.col("member").alias("root")).agg(F.min("root").alias("above"))
        raised = (tied.join(up, "root", "left")
                  .select("member", F.coalesce("above", "root").alias("root")).unionByName(
                      up.select(F.col("root").alias("member"), F.col("above").alias("root")))
                  .distinct())
        edges = stored(raised.repartition("root"))
