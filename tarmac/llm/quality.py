"""Quality rules for documents and for the hosts they come from.

Each document is counted and judged by fixed rules. A host's share of failing
documents is shrunk towards the rate of all hosts by a beta prior fitted to
them, so a host with two documents is not condemned by one. The host's verdict
then joins back to its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.grouping import written
from tarmac.llm.words import chunks, find_words, span_hashes, text_of, window_hashes

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def sums(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Sum of values[low[i]:high[i]] for each i."""
    total = np.append(0, np.cumsum(values))
    return total[high] - total[low]


def keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that can only be equal within one text."""
    return hashes ^ ((text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))


def duplicate_lines(words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([words.offsets[1:], breaks]), kind="stable")
    full = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[full], end[full]
    text = np.searchsorted(words.offsets, start, "right") - 1
    _, first = np.unique(keyed(span_hashes(words.data, start, end), text), return_index=True)
    texts = len(words.offsets) - 1
    return np.bincount(text, minlength=texts) - np.bincount(text[first], minlength=texts)


def repeated_words(words) -> np.ndarray:
    """Words covered by three-word runs that their text holds at least twice."""
    text = text_of(words.bounds)
    covered = np.zeros(len(text), bool)
    if len(text) >= 3:
        at = np.flatnonzero(text[:-2] == text[2:])
        runs = keyed(window_hashes(span_hashes(words.data, words.start, words.end), 3)[at], text[at])
        order = np.argsort(runs)
        same = np.zeros(len(runs) + 1, bool)
        same[1:-1] = runs[order[1:]] == runs[order[:-1]]
        at = at[order[same[:-1] | same[1:]]] if len(runs) else at
        for k in range(3):
            covered[at + k] = True
    return sums(covered, words.bounds[:-1], words.bounds[1:])


def count_texts(batches):
    for batch in chunks(batches, "text"):
        words = find_words(batch["text"])
        texts = words.offsets[:-1], words.offsets[1:]
        begins = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        chars = begins[words.end] - begins[words.start]
        counts = [
            np.diff(words.bounds),
            sums(chars, words.bounds[:-1], words.bounds[1:]),
            sums(SYMBOL[words.data], *texts),
            duplicate_lines(words),
            repeated_words(words),
        ]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *map(pa.array, counts)], ["doc_id", "host", *COUNTS])


def judge_hosts(judged: DataFrame, max_rate: float) -> DataFrame:
    """host, host_rate (the shrunk share of failing documents) and host_kept, from the columns host and base_failed."""
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    fit = hosts.agg(
        F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n")).alias("inverse"),
    ).first()
    mean = min(max((fit.failed or 0) / (fit.n or 1), 0.001), 0.999)
    # Moments: the variance between hosts is what is left after the sampling noise of each rate.
    between = max((fit.variance or 0.0) - mean * (1 - mean) * (fit.inverse or 0.0), 1e-4)
    weight = max(mean * (1 - mean) / between - 1, 2.0)
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", shrunk.alias("host_rate"), (shrunk <= max_rate).alias("host_kept"))


def judge_quality(
    docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50, max_rate: float = 0.5
) -> DataFrame:
    """Count and judge every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, host_rate, kept.

    A document fails if it has fewer than `min_words` words or if more than
    `max_repeat_percent` % of them lie in three-word runs it repeats. It is kept
    if it passes and the shrunk failure rate of its host is at most `max_rate`.
    A null text has no words and fails; without a host only the document's own
    rules count. One row for each row of `docs`; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.col(host).cast("string").alias("host"))
    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", "host string", *(f"{c} long" for c in COUNTS)])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = written(rows.mapInArrow(count_texts, schema).withColumn("base_failed", failed))
    return judged.join(judge_hosts(judged, max_rate), "host", "left").select(
        "doc_id", *COUNTS, "base_failed", "host_rate", (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept")
    )


def run_judge_quality(spark, folder: str) -> DataFrame:
    """Quality counts and verdicts of `documents`, with their source as the host."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
