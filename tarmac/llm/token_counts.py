"""Token counts of whole texts for a byte-level BPE vocabulary, merged on NumPy arrays.

All pre-tokens of a batch lie end to end in one array of symbols. Each round
finds every pre-token's adjacent pair of the lowest merge rank and applies it in
all of them at once; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import chunks

PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
TEXT_BYTES = 2 << 20
REMEMBERED = 400_000
NEVER = np.iinfo(np.int64).max


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, special strings included."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.width = len(ids)
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.bytes = np.array([ids[c] for c in printable_bytes()], np.int64)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def ranked(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with its right neighbour in the same pre-token."""
        pair = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        rank = np.full(len(symbols), NEVER)
        rank[:-1] = np.where((self.pairs[at] == pair) & ~last[:-1], self.ranks[at], NEVER)
        return rank

    def merge(self, tokens: list[bytes]) -> np.ndarray:
        """How many symbols of each non-empty pre-token are left when no pair can merge."""
        count = np.array([len(t) for t in tokens], np.int64)
        result, owner = count.copy(), np.arange(len(tokens))
        symbols = self.bytes[np.frombuffer(b"".join(tokens), np.uint8)]
        while len(owner):
            begin = np.cumsum(count) - count
            last = np.zeros(len(symbols), bool)
            last[begin + count - 1] = True
            rank = self.ranked(symbols, last)
            lowest = np.minimum.reduceat(rank, begin)
            hit = (rank == np.repeat(lowest, count)) & (rank != NEVER)
            # Of equal symbols in a row, such as three times the same, every second pair merges.
            at = np.flatnonzero(hit)
            run = np.cumsum(np.append(True, np.diff(at) != 1)[: len(at)]) - 1
            place = np.arange(len(at)) - np.flatnonzero(np.append(True, np.diff(at) != 1)[: len(at)])[run] if len(at) else at
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            count = np.add.reduceat(stays.astype(np.int64), begin)
            result[owner] = count
            active = (lowest != NEVER) & (count > 1)
            symbols = symbols[stays & np.repeat(active, np.diff(np.append(begin, len(stays))))]
            owner, count = owner[active], count[active]
        return result

    def count(self, texts: list[str]) -> list[int]:
        special = [len(self.special.findall(t)) if self.special else 0 for t in texts]
        parts = [self.special.split(t) if n else [t] for t, n in zip(texts, special)]
        found = [[token for part in own for token in PRE_TOKENS.findall(part)] for own in parts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set().union(*found).difference(self.known)):
            self.known.update(zip(new, self.merge([t.encode() for t in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, own)) for n, own in zip(special, found)]


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    `vocabulary_path` names a byte-level BPE file in the tokenizers JSON format;
    it is read once here and sent to the tasks. A null text counts as empty.
    One row for each row of `docs`; other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        counter = TokenCounter(vocabulary.value)
        for batch in chunks(batches, "text", TEXT_BYTES):
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark, folder: str) -> DataFrame:
    """Token counts of `documents` for the byte-level vocabulary in TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
