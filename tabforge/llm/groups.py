"""Similarity search inside groups of rows, in tasks of bounded size.

Candidate search puts rows that may be alike under a common key.  Here each
such group is compared on the executors without ever listing its pairs:

* ``in_blocks`` cuts a group whose weight exceeds a bound into blocks and
  deals out every pair of blocks, so that no task holds more than two blocks
  and still every two members meet;
* ``whole_groups`` hands complete groups to a task function from a sorted
  Arrow stream, many small groups at a time;
* ``forest`` links the members of one group with as few links as connect
  whatever is alike.  A member that is already linked is not compared again,
  so a group of copies costs one pass instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, key: str, node: str, weight: str, bound: float) -> DataFrame:
    """Rows of groups with two or more members, dealt to tasks by group or pair of blocks.

    ``key`` becomes ``k``; ``i <= j`` name the pair of blocks and ``own`` the
    member's block.  Partitions hold whole ``(k, i, j)`` parts, sorted by them
    and by ``node``.
    """
    sizes = (members.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
             .filter("_n > 1").select(key, F.ceil(F.col("_w") / F.lit(float(bound))).alias("_blocks")))
    own = F.pmod(F.xxhash64(node), F.greatest(F.col("_blocks"), F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_blocks"), F.lit(1)) - 1))
    dealt = (members.join(sizes, key).withColumn("_own", own).withColumn("_other", other)
             .withColumn("part", F.struct(F.col(key).alias("k"), F.least("_own", "_other").alias("i"),
                                          F.greatest("_own", "_other").alias("j")))
             .withColumnRenamed("_own", "own").drop("_other", "_blocks", key))
    dealt = dealt.select("*", "part.*").drop("part")
    return dealt.repartition("k", "i", "j").sortWithinPartitions("k", "i", "j", node)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...] = ("k", "i", "j"),
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream sorted by ``keys`` into tables of complete groups.

    Yields each table with the row offsets of its groups.
    """
    held: list[pa.RecordBatch] = []

    def changes(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(table.num_rows - 1, 0), np.bool_)
        for k in keys:
            values = table[k].to_numpy()
            new |= values[1:] != values[:-1]
        return np.flatnonzero(new) + 1

    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held and all(held[-1][k][-1] == batch[k][0] == batch[k][batch.num_rows - 1] for k in keys):
            held.append(batch)  # still the same group: joined once, when it ends
            continue
        table = pa.Table.from_batches([*held, batch])
        cuts = changes(table)
        if len(cuts):
            yield table.slice(0, cuts[-1]), np.r_[0, cuts]
            held = table.slice(cuts[-1]).to_batches()
        else:
            held = table.to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.r_[0, changes(table), table.num_rows]


def forest(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same members as all links among ``n`` members would.

    ``alike(i, others)`` tells which of ``others`` member ``i`` is linked with.
    """
    links = []
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = alike(i, rest)
            found = rest[hit]
            if len(found):
                links.append((np.full(len(found), i), found))
                queue.extend(found)
                rest = rest[~hit]
    return links
