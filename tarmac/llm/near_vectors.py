"""Near-duplicate vectors: learned binary codes, multi-index Hamming tables, exact cosine on the original vectors.

Iterative quantisation turns the principal axes of a bounded sample so that the
signs of the turned vectors are balanced and lose little. The code is cut into
tables. A vector lies in one cell of each table and looks into that cell and
those one bit away. Only codes travel to the cells; vectors follow to the cells
where their code is close to another one. A pair that meets in several tables
counts in the first only, so links are counted where they are found and never
listed.

Cells get finer as the labels grow, and tables are added to find as many pairs
as before: a label of 50,000 vectors has 5 tables of 12 bits, one of a thousand
million 11 tables of 19.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.grouping import connected_components, in_blocks, map_groups, reach, written
from tarmac.llm.words import text_buffer

LEAST_BITS = 12
MISSED = 0.015
SAMPLE = 10_000
ROUNDS = 40
BLOCK_VECTORS = 2048
FAR = 1e-4


def lay_out(vectors: int, threshold: float) -> tuple[int, int]:
    """Number of tables and bits of a cell for labels of up to `vectors` vectors.

    A vector meets about as many others as the square root of `vectors`, and a
    pair right at the threshold meets in no table with a probability of MISSED,
    if each bit tells it apart as a random plane would.
    """
    bits = max(LEAST_BITS, math.ceil(math.log2(max(vectors, 1)) / 2 + 4))
    differ = math.acos(threshold) / math.pi
    meet = (1 - differ) ** bits + bits * differ * (1 - differ) ** (bits - 1)
    return math.ceil(math.log(MISSED) / math.log(max(1 - meet, 1e-9))), bits


def learn_codes(sample: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of unit vectors whose signs are their code."""
    random = np.random.Generator(np.random.PCG64(11))
    mean = sample.mean(0)
    centred = sample - mean
    width = sample.shape[1]
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    if width < bits:
        axes = axes @ np.linalg.qr(random.standard_normal((bits, bits)))[0][:width]
    points = centred @ axes
    turn = np.linalg.qr(random.standard_normal((bits, bits)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(points.T @ np.where(points @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return mean, axes @ turn


def unit_vectors(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def most_bits(bits: int, threshold: float) -> int:
    """Bits in which the codes of a pair right at the threshold differ at most, but for a part of FAR of such pairs."""
    differ = math.acos(threshold) / math.pi
    chance = [math.comb(bits, k) * differ**k * (1 - differ) ** (bits - k) for k in range(bits + 1)]
    return int(np.searchsorted(np.cumsum(chance), 1 - FAR))


def place(codes: dict[int, tuple[np.ndarray, np.ndarray]], tables: int, cell_bits: int):
    """One row for each cell a vector lies in (own) or looks into, with its whole code but without the vector."""
    places = 1 << np.arange(cell_bits)
    flips = np.append(0, places)

    def run(batches):
        for batch in batches:
            width = np.array([len(x) for x in batch["embedding"]])
            for size in np.unique(width):
                part = pa.Table.from_batches([batch]).filter(pa.array(width == size)).combine_chunks()
                mean, projection = codes[int(size)] if int(size) in codes else learn_codes(np.eye(size), tables * cell_bits)
                bits = (unit_vectors(part["embedding"].chunk(0)) - mean) @ projection >= 0
                code = pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())
                cells = (bits.reshape(-1, tables, cell_bits) @ places)[:, :, None] ^ flips
                row, table, flip = (x.ravel() for x in np.indices(cells.shape))
                for begin in range(0, len(row), 50_000):
                    at = slice(begin, begin + 50_000)
                    of = pa.array(row[at])
                    yield pa.RecordBatch.from_arrays(
                        [part["kind"].chunk(0).take(of), pa.array(table[at]), pa.array(cells.ravel()[at]), pa.array(flip[at] == 0), part["id"].chunk(0).take(of), code.take(of)],
                        ["kind", "table", "cell", "own", "id", "code"],
                    )

    return run


class Meetings:
    """Pairs that meet in a cell, each in the first table that brings it together."""

    def __init__(self, rows: pa.Table, tables: int, cell_bits: int, limit: int):
        self.own, self.block, self.table = (rows[c].to_numpy() for c in ("own", "block", "table"))
        self.code = text_buffer(rows["code"].combine_chunks())[0].reshape(rows.num_rows, -1)
        bits = np.unpackbits(self.code, axis=1, count=tables * cell_bits).reshape(-1, tables, cell_bits)
        self.cells = (bits @ (1 << np.arange(cell_bits))).astype(np.int32)
        self.limit = limit

    def busy(self, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Bounds of the cells that hold a vector and are looked into by another."""
        low, high = bounds[:-1], bounds[1:]
        held = np.append(0, np.cumsum(self.own))
        busy = (held[high] > held[low]) & (high - low > 1)
        return list(zip(low[busy].tolist(), high[busy].tolist()))

    def pairs(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors held in the cell of rows low to high, and which row's code is close to which of them."""
        inside = np.flatnonzero(self.own[low:high])
        block, code, cells = self.block[low:high], self.code[low:high], self.cells[low:high]
        differ = np.zeros((high - low, len(inside)), np.uint16)
        for part in code.T:
            differ += np.bitwise_count(part[:, None] ^ part[inside])
        near = differ <= self.limit
        near[inside, np.arange(len(inside))] = False
        if block.min() != block.max():
            near &= block[:, None] != block[inside]
        for part in cells[:, : self.table[low]].T:
            near &= np.bitwise_count(part[:, None] ^ part[inside]) > 1
        return inside, near


def close_codes(tables: int, cell_bits: int, limit: int):
    """Keeps the rows of a cell that have a partner there, judged by their codes alone."""

    def run(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
        meetings = Meetings(rows, tables, cell_bits, limit)
        kept = np.zeros(rows.num_rows, bool)
        for low, high in meetings.busy(bounds):
            inside, near = meetings.pairs(low, high)
            kept[low:high] = near.any(1)
            kept[low + inside] |= near.any(0)
        return rows.select(["key", "block", "table", "own", "id", "code"]).filter(pa.array(kept))

    return run


def link_cells(threshold: float, tables: int, cell_bits: int, limit: int):
    """For each vector that looks into a cell the number of vectors it links to there, and links that hold them together."""

    def run(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
        meetings = Meetings(rows, tables, cell_bits, limit)
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        lists = rows["embedding"].combine_chunks()
        found = [(np.zeros(0, np.int64),) * 3]
        for low, high in meetings.busy(bounds):
            inside, near = meetings.pairs(low, high)
            vectors, own = unit_vectors(lists.slice(low, high - low)), ids[low:high]
            near &= vectors @ vectors[inside].T >= threshold
            near &= own[:, None] != own[inside]
            x, y = np.nonzero(near)
            if not len(x):
                continue
            number = near @ copies[low:high][inside]
            looking = np.flatnonzero(number)
            found.append((own[looking], np.full(len(looking), -1), number[looking]))
            if len(x) > 2 * len(own):
                linked = np.zeros((len(own), len(own)), bool)
                linked[:, inside] = near
                linked |= linked.T
                x, y = np.array(reach(len(own), lambda item, rest: linked[item, rest])).T
            else:
                y = inside[y]
            found.append((own[x], own[y], np.zeros(len(x), np.int64)))
        a, b, n = map(np.concatenate, zip(*found))
        return pa.table({"a": a, "b": pa.array(b, mask=n > 0), "n": n})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of at least `threshold`.

    `vectors` has vec_id, embedding and label. Returns vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links lead
    to) and kept (whether the vector is that one), one row for each input row.
    Every link is confirmed on the original vectors. The codes find almost all
    pairs above the threshold, which should be well above 0.5; equal vectors
    always link. Null or zero vectors, those with null or non-finite parts, and
    rows without label or vec_id link with nothing. The codes are learned from
    up to SAMPLE vectors. Other columns are ignored.
    """
    usable = (
        "vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    classes = written(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sizes = classes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    total, largest = sizes[0] or 1, sizes[1] or 0
    hashed = F.xxhash64("id")
    sample: dict[int, list] = {}
    # About twice as many rows as are needed pass the filter, however large the table is.
    drawn = classes.where(F.pmod(hashed, F.lit(total)) < 2 * SAMPLE).select("embedding", "id").orderBy(hashed, "id").limit(SAMPLE)
    for row in drawn.toArrow()["embedding"].to_pylist():
        sample.setdefault(len(row), []).append(row)
    tables, cell_bits = lay_out(largest, threshold)
    codes = {size: learn_codes(unit_vectors(pa.array(own)), tables * cell_bits) for size, own in sample.items()}
    cut = (tables, cell_bits, most_bits(tables * cell_bits, threshold))

    # Rows may share a vec_id, so the vectors themselves are told apart by their hash.
    kinds = classes.select(F.xxhash64("label", F.size("embedding")).alias("kind"), F.xxhash64("label", "embedding").alias("id"), "embedding")
    placed = kinds.mapInArrow(place(codes, tables, cell_bits), "kind long, table long, cell long, own boolean, id long, code binary")
    placed = placed.select(F.xxhash64("kind", "table", "cell").alias("group"), "table", "own", "id", "code")
    filled = placed.groupBy("group").agg(F.count("*").alias("n"), F.max("own").alias("used")).where("used and n > 1").drop("used")
    met = map_groups(in_blocks(placed.join(filled, "group"), BLOCK_VECTORS), close_codes(*cut), "key long, block int, table long, own boolean, id long, code binary")
    met = met.join(classes.select(F.xxhash64("label", "embedding").alias("id"), F.col("id").alias("vec_id"), "copies", "embedding"), "id")
    found = written(map_groups(met, link_cells(threshold, *cut), "a long, b long, n long"))

    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "id")
    components = connected_components(found.where("b is not null").select("a", "b"))
    classes = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def run_near_vectors(spark, folder: str) -> DataFrame:
    """Near-duplicate links and groups of `embeddings` within each label, at a cosine of 0.93."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
