"""Near-duplicate documents: b-bit MinHash signatures joined by Hamming distance, links confirmed on whole shingle sets.

A signature has 40 symbols of 16 bits in 10 chunks of 4. Two signatures that
differ in at most 19 symbols have, by the pigeonhole principle, a chunk with at
most one difference, so they share one of the keys made by leaving out each
symbol of each chunk in turn. Pairs that share a key are compared on whole sets
if their signatures differ in at most 23 symbols. At a similarity of 0.8 a pair
misses a key or that limit with a probability below 1e-7.

Equal shingle sets are one class from the start. Within the classes that share
a key, a search that only ever looks at classes not yet reached finds what
hangs together, so thousands of near copies never become pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.grouping import linked_components, reach, written
from tarmac.llm.words import LOWER_CODES, chunks, find_words, span_hashes, text_of, window_hashes

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BYTES = 10, 4, 2
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = 23
BLOCK_TEXTS = 4096
FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, each text's in ascending order, and the texts' bounds.

    A text with fewer than `size` words has its whole word sequence as one shingle.
    """
    words = find_words(texts)
    hashes = span_hashes(words.data, words.start, words.end, LOWER_CODES)
    text = text_of(words.bounds)
    runs = window_hashes(hashes, size)
    whole = np.flatnonzero(text[: len(runs)] == text[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    alone = [window_hashes(hashes[words.bounds[t] : words.bounds[t + 1]], int(count[t]))[0] for t in short]
    shingles = np.concatenate([runs[whole], np.array(alone, np.uint64)])
    owner = np.concatenate([text[whole], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sign(size: int):
    """Set size, a 128-bit fingerprint of the set and its signature, for each text that has a shingle."""

    def run(batches):
        for batch in chunks(batches, "text"):
            shingles, bounds = shingle_sets(batch["text"], size)
            count = np.diff(bounds)
            full = np.flatnonzero(count)
            prints, signature = [np.zeros((len(count), n), kind) for n, kind in ((2, np.uint64), (SYMBOLS, np.uint16))]
            if len(full):
                begin = bounds[full]
                for k, factor in enumerate((0xA0761D6478BD642F, 0xE7037ED1A0B428DB)):
                    h = shingles * np.uint64(factor)
                    prints[full, k] = np.add.reduceat((h ^ (h >> np.uint64(29))) * np.uint64(factor), begin)
                for k, factor in enumerate(FACTORS):
                    least = np.minimum.reduceat(shingles * factor, begin)
                    signature[full, k] = (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            binary = lambda x: pa.array([row.tobytes() if n else None for row, n in zip(x, count)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(count), binary(prints), binary(signature)], ["doc_id", "n_shingles", "print", "signature"])

    return run


def chunk_keys() -> F.Column:
    """Keys of a signature: every chunk with each of its symbols left out in turn."""
    part = lambda first, symbols: F.expr(f"substring(signature, {first * SYMBOL_BYTES + 1}, {symbols * SYMBOL_BYTES})")
    return F.array(*[
        F.xxhash64(F.lit(c * CHUNK_SYMBOLS + gap), part(c * CHUNK_SYMBOLS, gap), part(c * CHUNK_SYMBOLS + gap + 1, CHUNK_SYMBOLS - gap - 1))
        for c in range(CHUNKS)
        for gap in range(CHUNK_SYMBOLS)
    ])


def link_signatures(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Links that hold together all signatures of a group within the distance."""
    ids = rows["id"].to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(ids), SYMBOLS)
    pairs = np.flatnonzero(np.diff(bounds) == 2)
    first = bounds[pairs]
    first = first[(signatures[first] != signatures[first + 1]).sum(1) <= MAX_DISTANCE]
    a, b = [ids[first]], [ids[first + 1]]
    for i in np.flatnonzero(np.diff(bounds) > 2):
        own, names = signatures[bounds[i] : bounds[i + 1]], ids[bounds[i] : bounds[i + 1]]
        if forest := reach(len(own), lambda x, rest: (own[rest] != own[x]).sum(1) <= MAX_DISTANCE):
            x, y = np.array(forest).T
            a.append(names[x])
            b.append(names[y])
    links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    return pa.table({"a": links[0], "b": links[1]})


def link_sets(percent: int):
    """Links that hold together all sets of a group with at least `percent` % similarity, each confirmed on both whole sets."""

    def run(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
        ids, a, b = rows["id"].to_numpy(), [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"][low:high].to_pylist()]
            size = np.array([len(x) for x in sets])
            values, number = np.unique(np.concatenate(sets), return_inverse=True)
            begin = np.append(0, np.cumsum(size))

            def near(item: int, rest: np.ndarray) -> np.ndarray:
                mine = np.zeros(len(values), bool)
                mine[number[begin[item] : begin[item + 1]]] = True
                able = (100 * size[rest] >= percent * size[item]) & (100 * size[item] >= percent * size[rest])
                both = np.zeros(len(rest), np.int64)
                if able.any():
                    at = rest[able]
                    lengths = size[at]
                    inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    both[able] = np.add.reduceat(mine[number[np.repeat(begin[at], lengths) + inner]].astype(np.int64), np.cumsum(lengths) - lengths)
                return able & (100 * both >= percent * (size[item] + size[rest] - both))

            for x, y in reach(high - low, near):
                a.append(ids[low + x])
                b.append(ids[low + y])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def gather_sets(size: int):
    """Puts the whole shingle set in place of the text; all other columns stay."""

    def run(batches):
        for batch in chunks(batches, "text"):
            shingles, bounds = shingle_sets(batch["text"], size)
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield batch.drop_columns("text").append_column("shingles", pa.array(sets, pa.binary()))

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a similarity of at least `percent` %.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether the document is that one), one row for each row
    of `docs`. A-Z count as lower case. A text without words, null or not, and a
    null doc_id link with nothing; rows that share a doc_id share a component
    if their texts link. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(docs.mapInArrow(sign(shingle_words), "doc_id long, n_shingles long, print binary, signature binary"))
    classes = signed.where("print is not null and doc_id is not null").groupBy("print", "signature").agg(F.min("doc_id").alias("id"))
    keyed = classes.select("id", F.explode(chunk_keys()).alias("group"))
    shared = written(keyed.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"))
    groups = linked_components(keyed, shared, lambda rows: rows.join(classes.select("id", "signature"), "id"), link_signatures, BLOCK_TEXTS)

    def with_sets(rows: DataFrame) -> DataFrame:
        texts = docs.join(rows, docs.doc_id == rows.id).select(*rows.columns, "text")
        return texts.mapInArrow(gather_sets(shingle_words), T.StructType([*rows.schema, T.StructField("shingles", T.BinaryType())]))

    groups = groups.select("id", F.col("component").alias("group"))
    sizes = written(groups.groupBy("group").agg(F.count("*").alias("n")))
    components = linked_components(groups, sizes, with_sets, link_sets(percent), BLOCK_TEXTS)

    classes = classes.join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return signed.join(classes, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def run_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of `documents` on 4-word shingles with a similarity of at least 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, percent=80)
