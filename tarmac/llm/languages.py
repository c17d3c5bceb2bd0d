"""Language identification by known words, backing off to character n-grams.

A word seen in training adds its log frequency in each language. An unseen word
is scored by its longest character n-grams that any language knows. The model
is learned from a bounded sample of each language's texts and has a bounded size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.grouping import written
from tarmac.llm.words import chunks

WORD = regex.compile(r"\p{L}+")
TRAINING_TEXTS = 20_000
LANGUAGE_WORDS = 15_000
LONGEST_GRAM = 4
SMOOTHING = 0.1
TEXT_BYTES = 1 << 20
REMEMBERED = 300_000
UNDETERMINED = "und"


def find_words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Smoothed log frequency of each row in each column's language."""
    counts = counts + SMOOTHING
    return np.log(counts / counts.sum(0)).astype(np.float32)


class LanguageModel:
    def __init__(self, languages: list[str], vocabulary: dict[str, np.ndarray]):
        self.languages = languages
        self.grams: list[dict[str, np.ndarray]] = []
        self.vocabulary = dict(zip(vocabulary, log_shares(np.array(list(vocabulary.values()))))) if vocabulary else {}
        for size in range(1, LONGEST_GRAM + 1):
            counts: dict[str, np.ndarray] = {}
            for word, count in vocabulary.items():
                for gram in grams(word, size):
                    counts[gram] = counts[gram] + count if gram in counts else count
            self.grams.append(dict(zip(counts, log_shares(np.array(list(counts.values()))))) if counts else {})

    def score(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, estimated for unseen words."""
        if word in self.vocabulary:
            return self.vocabulary[word]
        for size in range(LONGEST_GRAM, 0, -1):
            if known := [self.grams[size - 1][g] for g in grams(word, size) if g in self.grams[size - 1]]:
                return np.mean(known, 0)
        return np.zeros(len(self.languages))


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class Identifier:
    """Scores texts with a model; remembers the rows of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        found = [find_words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.scores = self.scores[:0]
        if new := list(set().union(*found).difference(self.known)):
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, np.array([self.model.score(w) for w in new], np.float32)])
        names, scores = [], []
        for words in found:
            if not words or not self.model.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
            best = int(total.argmax())
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()) if total.any() else 0.0)
        return names, scores


def count_words(batches):
    for batch in chunks(batches, "text"):
        counts: dict[str, Counter] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            counts.setdefault(lang, Counter()).update(find_words(text))
        rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang of about TRAINING_TEXTS rows of each language, picked by a hash of the text.

    A language with fewer rows is learned from all of them. Keeps the
    LANGUAGE_WORDS or so most frequent words of each language; of the least
    frequent ones kept, a hash picks as many as are missing. Rows with a null
    text or lang teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    parts = 1_000_000
    shares = {r.lang: min(parts, parts * TRAINING_TEXTS // r.n + 1) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return LanguageModel([], {})
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share)
    counts = written(sample.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    # Words are ranked by frequency as a whole: each frequency that is kept has a word, so there are few of them.
    above = Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("size"))
    missing = F.lit(LANGUAGE_WORDS) - F.coalesce(F.sum("size").over(above), F.lit(0))
    frequent = sizes.select("lang", "n", (missing / F.col("size") * parts).alias("share")).where("share > 0")
    picked = counts.join(F.broadcast(frequent), ["lang", "n"]).where(F.pmod(F.xxhash64("word"), F.lit(parts)) < F.col("share"))
    words = picked.select("lang", "word", "n").orderBy("lang", "word").toArrow().to_pylist()
    languages = sorted({row["lang"] for row in words})
    place = {lang: k for k, lang in enumerate(languages)}
    vocabulary: dict[str, np.ndarray] = {}
    for row in words:
        vocabulary.setdefault(row["word"], np.zeros(len(languages)))[place[row["lang"]]] = row["n"]
    return LanguageModel(languages, vocabulary)


def identify_languages(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """`docs` with the columns lang_pred and score added under `names`, in place of columns of these names.

    lang_pred is a learned language, or `und` with score 0 for a text that is
    null or has no letter; score is the language's share of the probability.
    Of equally probable languages the first by name is given. A text in which
    no language knows a single letter, such as one in another script, gets the
    first language too, but score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        identifier = Identifier(shared.value)
        for batch in chunks(batches, "text", TEXT_BYTES):
            found, scores = identifier.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, *names])

    docs = docs.drop(*names)
    added = [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *added]))


def run_identify_languages(spark, folder: str) -> DataFrame:
    """Language of every text of `documents`, learned from three quarters of them; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
