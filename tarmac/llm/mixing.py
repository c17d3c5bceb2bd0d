"""Mix sources to target weights with a limit on repetition.

Targets fill up like water: every source gets its weight's share of the mix,
sources that would repeat too often stop at their limit, and what they leave is
shared out among the others by weight. A source's documents are then taken a
whole number of times, and once more for those that come first in a seeded
order, up to the document at which the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.grouping import written

WORDS = r"[^\x20\x09-\x0D]++"
DIGIT_BITS, DIGITS = 12, 4
SALTS = 32


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def for_each_salt(sources: DataFrame) -> DataFrame:
    """One row for each source and salt, so that a source with many documents joins in many tasks."""
    return sources.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))


def set_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Adds target to the columns key and source_size, one row for each source.

    A source is at its limit if the level that the others would share without
    it lies above its own limit for each unit of weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1)).withColumn("limit", F.col("source_size") * max_epochs)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(after))
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "key", "level"))).over(everything)["level"]
    return level.select("key", "source_size", F.least("limit", F.coalesce(free * F.col("weight"), F.col("limit"))).alias("target"))


def draw_limits(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the last draw to take, so that the sizes up to it add up to about `wanted`.

    Finds the draw digit by digit from sums over 4096 ranges, so no task ever
    orders a source's documents. Columns: key and last (null: take none).
    """
    found = wanted.select("key", F.col("more").alias("left"), F.lit(0).cast("long").alias("last"))
    for digit in range(DIGITS):
        rest = DIGIT_BITS * (DIGITS - 1 - digit)
        inside = rows.join(for_each_salt(found.drop("size")), ["key", "salt"]).where(F.shiftright("draw", rest + DIGIT_BITS) == F.col("last"))
        ranges = inside.groupBy("key", F.shiftright("draw", rest).alias("next")).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        ordered = Window.partitionBy("key").orderBy("next")
        ranges = ranges.withColumn("before", F.sum("size").over(ordered) - F.col("size")).where(F.col("before") < F.col("left"))
        found = ranges.groupBy("key").agg(F.max(F.struct("next", (F.col("left") - F.col("before")).alias("left"), "size")).alias("at")).select(
            "key", F.col("at.left").alias("left"), F.col("at.next").alias("last"), F.col("at.size").alias("size")
        )
    return found.select("key", F.when(2 * F.col("left") >= F.col("size"), F.col("last")).otherwise(F.col("last") - 1).alias("last"))


def row_mark(seed: int) -> Column:
    """A hash of source, doc_id and text."""
    return F.xxhash64(F.lit(seed), source_key(), "doc_id", "text")


def source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, and mark, a hash of the row.

    Sizes are words. Sources in code point order, null last, get `weights` in
    turn and share `share` times the size of all; none gets more than
    `max_epochs` times its own size. One row for each row of `docs`. Null and
    empty texts have size 0 and may be taken. The same input gives the same mix.
    """
    rows = written(docs.select(
        "doc_id", "source", source_key().alias("key"),
        count_words("text").alias("size"), row_mark(seed).alias("mark"),
    ).withColumn("draw", F.shiftrightunsigned("mark", 64 - DIGIT_BITS * DIGITS)).withColumn("salt", F.pmod("mark", F.lit(SALTS).cast("long"))))
    sources = rows.groupBy("key").agg(F.max("source").alias("source"), F.sum("size").alias("source_size"))
    targets = set_targets(sources, weights, share, max_epochs).withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)))
    targets = written(targets.withColumn("more", F.col("target") - F.col("whole") * F.col("source_size")))
    targets = targets.join(draw_limits(rows, targets.where("more > 0")), "key", "left")
    return rows.join(for_each_salt(targets), ["key", "salt"]).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.coalesce((F.col("draw") <= F.col("last")).cast("long"), F.lit(0))).alias("copies"), "mark"
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 1) -> DataFrame:
    """`docs` as `plan_mix` takes them: each row repeated, or left out."""
    planned = plan_mix(docs, weights, share, max_epochs, seed).where("copies > 0").groupBy("mark").agg(F.max("copies").alias("copies"))
    marked = docs.select(F.struct("*").alias("row"), row_mark(seed).alias("mark")).join(planned, "mark")
    return marked.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def run_plan_mix(spark, folder: str) -> DataFrame:
    """Mix of the sources of `documents` at weights 5, 2 and 1, with each document's taken words."""
    planned = plan_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
