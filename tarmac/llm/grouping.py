"""Whole groups of rows in Arrow tables, hot groups in blocks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.workspace import work_root


def written(rows: DataFrame) -> DataFrame:
    """`rows` written to the checkpoint folder that all executors share, and read from there from now on."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Deal each group out in pairs of blocks, so that any two of its rows meet in one pair of about 2 x `size` rows.

    `rows` has columns group (long), id (long) and n (rows of the group). The
    result adds key, which names the pair of blocks, and block, the row's own
    number. A group of up to `size` rows stays one block.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("key", F.when(F.col("blocks") == 1, F.col("group")).otherwise(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))))
        .drop("blocks", "other")
    )


def map_groups(rows: DataFrame, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Call `work` on tables of whole groups, ordered by the long column key, with the groups' bounds.

    Thousands of small groups share one call, unlike with applyInArrow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> Iterator[pa.RecordBatch]:
            if held:
                table = pa.Table.from_batches(held).combine_chunks()
                key = table["key"].to_numpy()
                bounds = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
                yield from work(table, bounds).to_batches()
                held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch["key"].to_numpy()
            if held and held[-1]["key"][-1].as_py() != key[0]:
                yield from done()
            last = int(np.searchsorted(key, key[-1]))
            if last:
                held.append(batch.slice(0, last))
                yield from done()
            held.append(batch.slice(last))
        yield from done()

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def reach(count: int, near) -> list[tuple[int, int]]:
    """A spanning forest of `count` items; near(i, others) says which of the others link to item i."""
    left, forest = np.arange(count), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            linked = near(item, left)
            forest += [(item, int(x)) for x in left[linked]]
            queue += left[linked].tolist()
            left = left[~linked]
    return forest


def linked_components(
    members: DataFrame, sizes: DataFrame, load: Callable[[DataFrame], DataFrame], work: Callable[[pa.Table, np.ndarray], pa.Table], size: int
) -> DataFrame:
    """The smallest id that each id can reach over the links `work` finds within groups: id, component.

    `members` has the long columns group and id, `sizes` group and n (its
    members). `load` adds what `work` compares and keeps id, group and all
    columns that `members` gained. Groups above `size` are dealt out. Their
    first block meets every other block, which mostly leaves one large
    component and few rows outside it. Then only those outside meet all rows,
    as two rows of one component need no further link. The work grows with the
    rows times the blocks that the rows outside fill, not with the square of a
    group of copies.
    """
    blocks, own = F.ceil(F.col("n") / size).cast("int"), F.xxhash64("id")
    block = F.pmod(own, blocks).cast("int")
    meets = F.when(block == 0, F.sequence(F.least(F.lit(1), blocks - 1), blocks - 1)).otherwise(F.array(block))
    key = F.when(F.col("n") <= size, F.col("group")).otherwise(F.xxhash64("group", "other"))
    dealt = load(members.join(sizes, "group")).withColumn("other", F.explode(meets)).withColumn("key", key).drop("other", "group", "n")
    found = connected_components(map_groups(dealt, work, "a long, b long"))
    large = sizes.where(F.col("n") > size)
    if large.isEmpty():
        return found

    placed = written(members.join(large, "group").join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    parts = placed.groupBy("group", "component").agg(F.count("*").alias("rows"))
    main = parts.groupBy("group").agg(F.max(F.struct("rows", "component")).alias("main"), F.sum("rows").alias("all"))
    main = main.select("group", F.col("main.component").alias("main"), (F.col("all") - F.col("main.rows")).alias("outside")).where("outside > 0")
    left = placed.join(main, "group").select("group", "id", "n", "outside", (F.col("component") == F.col("main")).alias("inside"))
    askers = F.ceil(F.col("outside") / size).cast("int")
    asked = F.transform(F.sequence(F.lit(0), askers - 1), lambda a: F.xxhash64("group", a, block))
    asks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.xxhash64("group", F.pmod(own, askers).cast("int"), b))
    keys = F.when(F.col("inside"), asked).otherwise(F.array_union(asked, asks))
    dealt = load(left).withColumn("key", F.explode(keys)).drop("group", "n", "outside", "inside")
    more = map_groups(dealt, work, "a long, b long")
    return connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component. `links` has the long columns a and b.

    Alternates the two star operations of Kiveris et al., which need a number
    of rounds logarithmic in the length of chains. Each round is written to the
    checkpoint folder.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        # A node's larger neighbours move to its smallest one. The hub of a group has no smaller one and keeps its rows.
        least = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "b")
        large = edges.join(least, "b", "left").select("a", F.coalesce("root", "b").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = written(small.select("e.a", "e.b").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
