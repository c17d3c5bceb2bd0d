"""Removal of word sequences that already occur earlier in the corpus.

Every run of 20 words is an edge of the corpus's de Bruijn graph. Runs that
share their smallest 6-word hash travel together as one compact path, so the
first join only compares paths: those seen once are done. Edges on the other
paths are then matched to their earliest source coordinate, and edges whose
sources advance in step are compacted into one long repeated span.

Hashes cross the shuffle packed into binary rows, one for each pair of text
chunk and hash bucket. A chunk sends each hash once however often it holds it,
so a passage copied into a third of all texts stays as small as any other.
"""

from __future__ import annotations

import math
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import BYTE_CODES, Words, find_words, span_hashes, text_of, window_hashes

EDGE_WORDS = 20
ANCHOR_WORDS = 6
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
LAST_ID = (1 << 63) - 1

PATHS = "bucket long, chunk long, hashes binary"
SEEN = "chunk long, bucket long, seen binary"
EDGES = "bucket long, chunk long, hashes binary, docs binary, starts binary"
RESULT = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "spans array<struct<start: long, end: long, source_doc: long, source_start: long>>"
)


class Edges(NamedTuple):
    """All 20-word runs of a chunk: hash, a second hash that picks the bucket, path anchor, document and first word."""

    words: Words
    hash: np.ndarray
    other: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    doc: np.ndarray
    start: np.ndarray


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while step * 2 <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = size - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_edges(texts: pa.Table) -> Edges:
    words = find_words(texts["text"].combine_chunks())
    hashes = span_hashes(words.data, words.start, words.end, BYTE_CODES)
    text = text_of(words.bounds)
    if len(hashes) < EDGE_WORDS:
        none = np.zeros(0, np.int64)
        return Edges(words, none.astype(np.uint64), none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    first = np.flatnonzero(text[: 1 - EDGE_WORDS] == text[EDGE_WORDS - 1 :])
    anchor = smallest_in_window(window_hashes(hashes, ANCHOR_WORDS), EDGE_WORDS - ANCHOR_WORDS + 1)
    ids = texts["doc_id"].fill_null(LAST_ID).to_numpy()
    return Edges(
        words,
        window_hashes(hashes, EDGE_WORDS)[first],
        window_hashes(hashes ^ np.uint64(0x5DEECE66D), EDGE_WORDS)[first],
        anchor[first],
        text[first],
        ids[text[first]],
        first - words.bounds[text[first]],
    )


def by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The buckets that occur, and each column's values in each of them as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, begin = np.unique(bucket[order], return_index=True)
    return found.astype(np.int64), [[part.tobytes() for part in np.split(x[order], begin[1:])] if len(found) else [] for x in columns]


def distinct_anchors(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's anchors, the anchor number of each edge, and which anchors the chunk holds on several paths."""
    anchors, number = np.unique(edges.anchor, return_inverse=True)
    begins = np.ones(len(number), bool)
    begins[1:] = (number[1:] != number[:-1]) | (edges.text[1:] != edges.text[:-1])
    return anchors, number, np.bincount(number[begins], minlength=len(anchors)) > 1


def send_paths(buckets: int):
    def send(texts: pa.Table) -> pa.Table:
        anchors, _, _ = distinct_anchors(find_edges(texts))
        bucket, (hashes,) = by_bucket(anchors % np.uint64(buckets), anchors)
        return pa.table({"bucket": bucket, "chunk": np.full(len(bucket), texts["chunk"][0].as_py()), "hashes": pa.array(hashes, pa.binary())})

    return send


def mark_seen(paths: pa.Table) -> pa.Table:
    """For each chunk, a bit for each of its anchors: whether another chunk holds it too."""
    parts = [np.frombuffer(x, np.uint64) for x in paths["hashes"].to_pylist()]
    _, number, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    seen = np.split(count[number] > 1, np.cumsum([len(x) for x in parts])[:-1])
    return pa.table({"chunk": paths["chunk"], "bucket": paths["bucket"], "seen": pa.array([np.packbits(x).tobytes() for x in seen], pa.binary())})


def send_edges(buckets: int):
    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({k: pa.array([], t) for k, t in zip(("bucket", "chunk", "hashes", "docs", "starts"), [pa.int64()] * 2 + [pa.binary()] * 3)})
        edges = find_edges(texts)
        anchors, number, repeated = distinct_anchors(edges)
        bucket = anchors % np.uint64(buckets)
        for b, seen in zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist()):
            here = np.flatnonzero(bucket == b)
            repeated[here] |= np.unpackbits(np.frombuffer(seen, np.uint8), count=len(here)).astype(bool)
        chosen = np.flatnonzero(repeated[number])
        chosen = chosen[np.lexsort((edges.start[chosen], edges.doc[chosen], edges.hash[chosen]))]
        first = np.ones(len(chosen), bool)
        first[1:] = edges.hash[chosen[1:]] != edges.hash[chosen[:-1]]
        chosen = np.sort(chosen[first])
        found, (hashes, docs, starts) = by_bucket(edges.other[chosen] % np.uint64(buckets), edges.hash[chosen], edges.doc[chosen], edges.start[chosen].astype(np.int32))
        return pa.table({
            "bucket": found, "chunk": np.full(len(found), texts["chunk"][0].as_py()),
            "hashes": pa.array(hashes, pa.binary()), "docs": pa.array(docs, pa.binary()), "starts": pa.array(starts, pa.binary()),
        })

    return send


def earliest_sources(edges: pa.Table) -> pa.Table:
    """Each edge's earliest coordinate in the corpus, for the chunks that hold only later ones."""
    parts = [np.frombuffer(x, np.uint64) for x in edges["hashes"].to_pylist()]
    hashes = np.concatenate(parts)
    docs = np.frombuffer(b"".join(edges["docs"].to_pylist()), np.int64)
    starts = np.frombuffer(b"".join(edges["starts"].to_pylist()), np.int32)
    order = np.lexsort((starts, docs, hashes))
    first = np.ones(len(order), bool)
    first[1:] = hashes[order[1:]] != hashes[order[:-1]]
    source = np.empty(len(order), np.int64)
    source[order] = order[first][np.cumsum(first) - 1]
    later = (docs[source] != docs) | (starts[source] != starts)
    cuts = np.cumsum([len(x) for x in parts])[:-1]
    pick = [np.flatnonzero(x) + begin for x, begin in zip(np.split(later, cuts), [0, *cuts])]
    binary = lambda values: pa.array([values[x].tobytes() for x in pick], pa.binary())
    return pa.table({
        "bucket": edges["bucket"], "chunk": edges["chunk"],
        "hashes": binary(hashes), "docs": binary(docs[source]), "starts": binary(starts[source]),
    })


def compact_spans(edges: Edges, chosen: np.ndarray, doc: np.ndarray, start: np.ndarray, texts: int) -> pa.Array:
    """Joins neighbouring repeated edges whose sources advance in step; a list of spans for each text."""
    begins = np.ones(len(chosen), bool)
    begins[1:] = (np.diff(chosen) != 1) | (np.diff(edges.text[chosen]) != 0) | (np.diff(doc) != 0) | (np.diff(start) != 1)
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(chosen)) - 1
    spans = pa.StructArray.from_arrays(
        [edges.start[chosen[begin]], edges.start[chosen[end]] + EDGE_WORDS, doc[begin], start[begin]] if len(begin) else [pa.array([], pa.int64())] * 4,
        ["start", "end", "source_doc", "source_start"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(edges.text[chosen[begin]], np.arange(texts + 1)).astype(np.int32), spans)


def cut_repeats(texts: pa.Table, answers: pa.Table) -> pa.Table:
    edges = find_edges(texts)
    words = edges.words
    order = np.lexsort((edges.start, edges.doc, edges.hash))
    first = np.ones(len(order), bool)
    first[1:] = edges.hash[order[1:]] != edges.hash[order[:-1]]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(first) - 1
    doc, start = edges.doc[order[first]], edges.start[order[first]]
    if answers.num_rows:
        at = np.searchsorted(edges.hash[order[first]], np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64))
        doc[at] = np.frombuffer(b"".join(answers["docs"].to_pylist()), np.int64)
        start[at] = np.frombuffer(b"".join(answers["starts"].to_pylist()), np.int32)
    doc, start = doc[number], start[number]
    chosen = np.flatnonzero((doc != edges.doc) | (start != edges.start))

    covered = np.zeros(len(words.start) + 1, np.int64)
    at = words.bounds[edges.text[chosen]] + edges.start[chosen]
    np.add.at(covered, at, 1)
    np.add.at(covered, at + EDGE_WORDS, -1)
    kept = np.cumsum(covered[:-1]) == 0
    count = np.append(0, np.cumsum(~kept))[words.bounds]
    data = words.data.tobytes()
    return pa.table({
        "doc_id": texts["doc_id"],
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(count),
        "kept_text": pa.array(
            [
                b" ".join(compress(data[a:b].split(), kept[i:j].tolist())).decode()
                for a, b, i, j in zip(words.offsets[:-1], words.offsets[1:], words.bounds[:-1], words.bounds[1:])
            ],
            pa.string(),
        ),
        "spans": compact_spans(edges, chosen, doc[chosen], start[chosen], texts.num_rows),
    })


def chunk_of(docs: DataFrame, chunks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(chunks))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a 20-word run that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier word.
    Runs are judged on the input, not on what is left. Returns one row for each
    row of `docs`: doc_id, n_words, n_removed, kept_text (kept words joined by
    one space) and spans, each with its first and last word (end exclusive) and
    the coordinate of its source. Null and empty texts have no words; a null
    doc_id counts as the largest id, and rows that share a doc_id as one
    document. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = math.ceil(size / CHUNK_BYTES) or 1, math.ceil(size / BUCKET_BYTES) or 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", chunk_of(docs, chunks).alias("chunk")).repartition("chunk")
    paths = texts.groupBy("chunk").applyInArrow(send_paths(buckets), PATHS)
    seen = paths.groupBy("bucket").applyInArrow(mark_seen, SEEN)
    edges = texts.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(send_edges(buckets), EDGES)
    sources = edges.groupBy("bucket").applyInArrow(earliest_sources, EDGES)
    return texts.groupBy("chunk").cogroup(sources.groupBy("chunk")).applyInArrow(cut_repeats, RESULT)


def run_remove_repeats(spark, folder: str) -> DataFrame:
    """Repeated passages of `documents`: words removed from each document and the digest of its remaining text."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))
