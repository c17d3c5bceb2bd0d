"""A quality classifier: naive Bayes features in a linear support vector machine.

A text's features are the n-grams it holds, counted once: of its words, and of
their outlines, which tell shouting, symbols, markup and repetition in any
language. Each n-gram weighs as much as the log ratio of its shares in good and
bad texts, counted over all labelled rows. The machine is fitted by dual
coordinate descent on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.grouping import written
from tarmac.llm.words import LOWER_CODES, chunks, find_words, mix, span_hashes, text_buffer, text_of, window_hashes

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
WORD_GRAMS, OUTLINE_GRAMS = 2, 3
AGAIN = np.uint64(0x5851F42D4C957F2D)
SAMPLE_ROWS, SAMPLE_FEATURES = 20_000, 5_000_000
PASSES, PENALTY = 30, 1.0

# Letters and digits of one kind look alike in an outline; every other character stands for itself.
KIND = np.arange(256, dtype=np.uint8)
KIND[ord("A") : ord("Z") + 1] = ord("A")
KIND[ord("a") : ord("z") + 1] = KIND[128:] = ord("a")
KIND[ord("0") : ord("9") + 1] = ord("0")


def outlines(words) -> np.ndarray:
    """A hash of each word with runs of one kind of character made one; words equal to the one before share a hash."""
    kind = KIND[words.data]
    stays = np.ones(len(kind), bool)
    stays[1:] = kind[1:] != kind[:-1]
    stays[words.start] = True
    place = np.append(0, np.cumsum(stays))
    return span_hashes(kind[stays], place[words.start], place[words.end])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text, in ascending order, and the texts' bounds."""
    words = find_words(texts)
    owner = text_of(words.bounds)
    names = span_hashes(words.data, words.start, words.end, LOWER_CODES)
    shapes = outlines(words)
    again = np.flatnonzero((names[1:] == names[:-1]) & (owner[1:] == owner[:-1])) + 1
    shapes[again] = AGAIN
    found = []
    for k, (hashes, longest) in enumerate(((names, WORD_GRAMS), (shapes, OUTLINE_GRAMS))):
        for size in range(1, longest + 1):
            runs = window_hashes(hashes, size)
            own = owner[: len(runs)]
            whole = own == owner[size - 1 :][: len(runs)]
            feature = mix(runs + np.uint64(8 * k + size)) >> np.uint64(64 - FEATURE_BITS)
            found.append((own[whole] << FEATURE_BITS) | feature[whole].astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs & (FEATURES - 1), np.searchsorted(pairs, np.arange(len(texts) + 1) << FEATURE_BITS)


def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        features, bounds = text_features(batch["text"])
        data = [features[a:b].astype(np.uint32).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["good"], pa.array(data, pa.binary()), pa.array(np.diff(bounds))], ["good", "features", "n"])


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Good and bad texts that hold each feature."""
    texts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        features = text_buffer(batch["features"])[0].view(np.uint32)
        good = np.repeat(batch["good"].to_numpy(zero_copy_only=False), batch["n"].to_numpy())
        for k in range(2):
            texts[k] += np.bincount(features[good == k], minlength=FEATURES)
    held = np.flatnonzero(texts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(texts[0, held]), pa.array(texts[1, held])], ["feature", "bad", "good"])


class QualityModel(NamedTuple):
    """Log-count ratio and weight of each feature, and the bias."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How good each text is, from 0 to 1; 0.5 lies on the border between good and bad."""
        texts = len(bounds) - 1
        owner, ratio = text_of(bounds), self.ratio[features]
        length = np.sqrt(np.bincount(owner, ratio**2, texts))
        margin = np.bincount(owner, ratio * self.weight[features], texts) / np.maximum(length, 1e-9) + self.bias
        return 1 / (1 + np.exp(-2 * margin))


def descend(texts: list[np.ndarray], good: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, from the dual problem: one text's multiplier at a time is set to its best value.

    Texts are vectors of length 1, with one more component for the bias.
    """
    values = [ratio[t] / max(np.linalg.norm(ratio[t]), 1e-9) for t in texts]
    sign, share = np.where(good, 1.0, -1.0), np.zeros(len(texts))
    # Either class can weigh the same in the loss, however many texts it has.
    ceiling = PENALTY * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    weight, bias = np.zeros(len(ratio)), 0.0
    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(PASSES):
        moved = 0.0
        for k in order.permutation(len(texts)):
            slope = sign[k] * (weight[texts[k]] @ values[k] + bias) - 1
            new = min(max(share[k] - slope / (1 + (len(texts[k]) > 0)), 0.0), ceiling[k])
            if step := (new - share[k]) * sign[k]:
                weight[texts[k]] += step * values[k]
                bias += step
                share[k] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weight, bias


def fit_sample(ratio: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, good = [], []
        for batch in batches:
            texts += [np.frombuffer(x, np.uint32) for x in batch["features"].to_pylist()]
            good += batch["good"].to_pylist()
        weight, bias = descend(texts, np.array(good, bool), ratio.value)
        yield pa.RecordBatch.from_arrays([pa.array([weight.tobytes()]), pa.array([bias])], ["weight", "bias"])

    return run


def shares_of(rows: DataFrame, sizes: dict[bool, int], limit: int, mark: Column) -> DataFrame:
    """Rows of each class in `good` by a hash, so many that the class has about `limit` of its size; a smaller class is taken whole."""
    parts, share = 1_000_000, F.lit(0)
    for good, n in sizes.items():
        share = F.when(F.col("good") == good, min(parts, parts * limit // max(n, 1) + 1)).otherwise(share)
    return rows.where(F.pmod(mark, F.lit(parts)) < share)


def sample_labels(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About `rows` labels of each class, from the columns doc_id and good, so that they can be sent to all texts."""
    labels = labels.where("doc_id is not null and good is not null").select("doc_id", "good")
    sizes = {r.good: r["count"] for r in labels.groupBy("good").count().collect()}
    return shares_of(labels, sizes, rows, F.xxhash64("doc_id"))


def learn_quality(labelled: DataFrame) -> QualityModel:
    """Learn from the columns text and good (boolean).

    The ratios come from all rows. The fit takes rows of each class by a hash
    of their features, about SAMPLE_FEATURES features in all, so its size is
    bounded for texts of any length; a smaller class is taken whole. Rows with
    a null label teach nothing, a null text is empty. With rows of one class
    only, all texts get that class; without any, all score 0.5.
    """
    rows = written(labelled.where("good is not null").select("text", "good").mapInArrow(list_features, "good boolean, features binary, n long"))
    counts = rows.mapInArrow(count_features, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    texts = np.zeros((2, FEATURES))
    texts[:, counts["feature"].to_numpy()] = counts["bad"].to_numpy(), counts["good"].to_numpy()
    smooth = texts + 1
    ratio = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())

    sizes = {r.good: r.n for r in rows.groupBy("good").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return QualityModel(ratio, np.zeros(FEATURES), 0.0)
    mark = F.xxhash64("features")
    sample = shares_of(rows, sizes, SAMPLE_FEATURES // 2, mark).withColumn("mark", mark).repartition(1).sortWithinPartitions("mark", "good")
    fitted = sample.mapInArrow(fit_sample(rows.sparkSession.sparkContext.broadcast(ratio)), "weight binary, bias double").first()
    return QualityModel(ratio, np.frombuffer(fitted.weight), fitted.bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher for better texts) and predicted (1 from 0.5) of every whole text.

    A null or empty text has no features and scores by the bias alone. One row
    for each row of `docs`; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.score(*text_features(batch["text"])))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str | Column) -> Column:
    """A third of the documents, by a checksum of their id, that no label is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def run_score_quality(spark, folder: str) -> DataFrame:
    """Quality of every text of `documents`, learned from up to about 20,000 labels of each class among two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    sample = sample_labels(labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return score_quality(docs, learn_quality(labelled)).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
