"""Pack documents into training sequences beside their lexical neighbours.

Documents that share rare terms are brought together in shards of bounded size.
For that each document draws terms, the rarer the likelier, by an order of all
terms that is the same for every document. Those that draw the same first term
form a group, and a group too large for a shard is split by the next term drawn.

Each shard holds a BM25 inverted index of its tokens, weighted by the document
frequencies and the mean length of the whole table. A window starts with a seed
document and is filled with the unused neighbours that the index returns for it;
what does not fit is cut and seeds the next window, so only a shard's last
sequence needs padding.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.grouping import written
from tarmac.llm.words import LOWER_CODES, chunks, find_words, mix, span_hashes, text_buffer, text_of

SEQUENCE_TOKENS = 2048
SHARD_TOKENS = 1 << 20
# A sequence is numbered by its shard and its place there.
SHARD_BITS, PLACE_BITS = 40, 23
GROUPS = ("group1", "group2", "group3", "group4", "group5", "group6")
SEED_TERMS = 24
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
REMEMBERED = 800_000
MARKS = ".,;:!?#$%&*"
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Ids as the tokenizers library gives them for whole texts, each distinct word encoded once.

    Holds for vocabularies that drop white space, lower letters and mark the end
    of each run of letters. A-Z are lowered first unless a text may hold special
    tokens. The ids of all words met lie end to end in one array, in which word
    k begins at begin[k]. Words are found by their hashes, which are kept in order
    beside the words' numbers, so that a whole batch is looked up in one pass.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        suffix = self.tokenizer.model.end_of_word_suffix
        tokens = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(tokens.values()) + 1, bool)
        self.ends[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_each(self, texts: list[str]) -> list[bytes]:
        """A thousand at a time, as the library's results take far more memory than the ids."""
        parts = (texts[low : low + 1000] for low in range(0, len(texts), 1000))
        return [np.array(e.ids, "<u4").tobytes() for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode runs of letters together and part them where a token ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(cuts) != len(words):
            return self.encode_each(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Letters and the marks after them are encoded apart, as the vocabulary splits them.

        A letter that is more than one character in lower case can end in an
        accent, which is split off with the marks; such words are encoded whole.
        """
        texts = [w.decode() for w in words]
        heads = [t.rstrip(MARKS) for t in texts]
        heads = [h if h.lower().isalpha() else "" for h in heads]
        new, letters = list(set(heads).difference([""])), {"": b""}
        for low in range(0, len(new), 1000):
            own = new[low : low + 1000]
            letters.update(zip(own, self.encode_letters(own)))
        rests = [t[len(h) :] for t, h in zip(texts, heads)]
        others = list(set(rests))
        ids = dict(zip(others, self.encode_each(others)))
        return [letters[h] + ids[r] for h, r in zip(heads, rests)]

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids = self.encode_words(words)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.number = np.insert(self.number, at, np.arange(len(ids)) + len(self.begin) - 1)
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum([len(x) // 4 for x in ids]))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), "<u4"))

    def forget(self) -> None:
        """Drop the later half of the words: those that came first are met most often."""
        kept = self.number < REMEMBERED // 2
        self.hashes, self.number = self.hashes[kept], self.number[kept]
        self.begin = self.begin[: len(self.number) + 1]
        self.ids = self.ids[: self.begin[-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the texts' bounds; a null text is empty."""
        if len(self.hashes) > REMEMBERED:
            self.forget()
        words = find_words(texts)
        hashes = span_hashes(words.data, words.start, words.end, LOWER_CODES)
        special = pc.match_substring(texts, "<|").fill_null(False).to_numpy(zero_copy_only=False)[text_of(words.bounds)]
        if special.any():
            hashes[special] = span_hashes(words.data, words.start, words.end)[special]
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.searchsorted(self.hashes, distinct) == np.searchsorted(self.hashes, distinct, "right")
        if new.any():
            data, at = words.data.tobytes(), first[new]
            found = [data[a:b] if as_is else data[a:b].lower() for a, b, as_is in zip(words.start[at].tolist(), words.end[at].tolist(), special[at].tolist())]
            self.learn(distinct[new], found)
        place = self.number[np.searchsorted(self.hashes, distinct)][number]
        count = self.begin[place + 1] - self.begin[place]
        bounds = np.append(0, np.cumsum(count))
        return self.ids[np.arange(bounds[-1]) + np.repeat(self.begin[place] - bounds[:-1], count)], bounds[words.bounds]


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps the words of earlier tasks."""
    return WordTokenizer(vocabulary)


class Terms(NamedTuple):
    """How many documents of the whole table hold each token id, the number of documents and their mean length."""

    spread: np.ndarray
    docs: int
    mean_length: float

    def rarity(self) -> np.ndarray:
        return np.log1p((self.docs - self.spread + 0.5) / (self.spread + 0.5))


def count_terms(width: str, size: int):
    """Documents that hold each token id, as rows (term, n); the terms -1 and -2 count documents and tokens."""

    def run(batches):
        spread, last, docs, tokens = np.zeros(size, np.int64), np.zeros(size, np.int64), 0, 0
        for batch in batches:
            data, offsets = text_buffer(batch["ids"])
            ids, bounds = data.view(width), offsets // np.dtype(width).itemsize
            for a, b in zip(bounds[:-1], bounds[1:]):
                own, place = ids[a:b], np.arange(b - a)
                last[own] = place
                spread[own[last[own] == place]] += 1
            docs, tokens = docs + batch.num_rows, tokens + len(ids)
        term = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(term, [-1, -2])), pa.array(np.append(spread[term], [docs, tokens]))], ["term", "n"])

    return run


def learn_terms(encoded: DataFrame, width: str, size: int) -> Terms:
    counts = encoded.select("ids").mapInArrow(count_terms(width, size), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counts.collect()}
    docs, tokens = found.pop(-1, 0), found.pop(-2, 0)
    spread = np.zeros(size, np.int64)
    spread[list(found)] = list(found.values())
    return Terms(spread, docs, tokens / max(docs, 1))


def term_orders(terms: Terms) -> np.ndarray:
    """For each draw the place of every term: a document draws its first one.

    Two documents draw the same term with a chance that is the shared part of
    their terms, weighted by squared rarity. Terms of a single document are last.
    """
    weight = np.where(terms.spread > 1, terms.rarity() ** 2, 1e-12)
    luck = np.random.Generator(np.random.PCG64(11)).exponential(size=(len(GROUPS), len(weight)))
    return np.argsort(np.argsort(luck / weight, axis=1), axis=1).astype(np.uint32)


def draw_groups(width: str, orders: Broadcast):
    """Adds to each document the groups it falls into: by its first term drawn, by the first two, and so on."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                data, offsets = text_buffer(batch["ids"])
                ids, begin = data.view(width), offsets[:-1] // np.dtype(width).itemsize
                group, groups = np.zeros(len(begin), np.uint64), []
                for k, order in enumerate(orders.value):
                    group = mix(group ^ (np.minimum.reduceat(order[ids], begin).astype(np.uint64) + np.uint64(k + 1)))
                    groups.append(pa.array(group.view(np.int64)))
                tokens = np.diff(offsets) // np.dtype(width).itemsize
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens), *groups], [*batch.schema.names, "tokens", *GROUPS])

    return run


def place_documents(drawn: DataFrame) -> DataFrame:
    """Adds to each document its shard, which holds about SHARD_TOKENS tokens.

    A document goes down its groups as long as they are larger than a shard.
    All smaller groups within a large one are dealt out over its shards, each
    as a whole; documents that still share a large group at the end are dealt
    out one by one. Tables of large groups are joined, which Spark broadcasts
    while they are small.
    """
    sizes = drawn.select("tokens", F.explode(F.array(*GROUPS)).alias("group")).groupBy("group").agg(F.sum("tokens").alias("size"))
    large = written(sizes.where(F.col("size") > SHARD_TOKENS).select("group"))
    within, part, deeper = F.lit(0).cast("long"), F.col("own"), F.lit(True)
    for k, group in enumerate(GROUPS):
        drawn = drawn.join(large.select(F.col("group").alias(group), F.lit(True).alias(f"large{k}")), group, "left")
        here = F.coalesce(f"large{k}", F.lit(False))
        part = F.when(deeper & ~here, F.col(group)).otherwise(part)
        within = F.when(deeper & here, F.col(group)).otherwise(within)
        deeper = deeper & here
    split = drawn.select("doc_id", "ids", "tokens", within.alias("within"), part.alias("part"))
    shards = written(split.groupBy("within").agg(F.ceil(F.sum("tokens") / SHARD_TOKENS).alias("shards")))
    shard = F.xxhash64("within", F.pmod(F.xxhash64("part"), "shards"))
    return split.join(shards, "within").select("doc_id", "ids", F.shiftrightunsigned(shard, 64 - SHARD_BITS).alias("shard"))


class LexicalIndex:
    """BM25 inverted index over token ids of a shard's documents."""

    def __init__(self, docs: list[np.ndarray], terms: Terms):
        self.size = len(docs)
        length = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(self.size), length)
        pair, count = np.unique(np.concatenate(docs).astype(np.int64) * self.size + owner, return_counts=True)
        term, doc = np.divmod(pair, self.size)
        _, begin, number, spread = np.unique(term, return_index=True, return_inverse=True, return_counts=True)
        rarity = terms.rarity()[term]
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length[doc] / terms.mean_length)
        self.doc, self.weight = doc, rarity * count * (SATURATION + 1) / (count + norm)
        self.begin = np.append(begin, len(doc))
        # Each document's strongest terms that another document has too.
        shared = np.flatnonzero(spread[number] > 1)
        shared = shared[np.lexsort((-self.weight[shared], doc[shared]))]
        self.terms = number[shared]
        self.first = np.searchsorted(doc[shared], np.arange(self.size + 1))

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share a strong term with the seed, best first."""
        terms = self.terms[self.first[seed] : min(self.first[seed + 1], self.first[seed] + SEED_TERMS)]
        if not len(terms):
            return terms
        slices = [slice(self.begin[t], self.begin[t + 1]) for t in terms]
        scores = np.bincount(np.concatenate([self.doc[s] for s in slices]), np.concatenate([self.weight[s] for s in slices]), self.size) * free
        best = np.flatnonzero(scores)
        return best[np.argsort(-scores[best], kind="stable")]


def fill_windows(docs: list[np.ndarray], window: int, terms: Terms) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window number, offset) that hold every token once."""
    index, free = LexicalIndex(docs, terms), np.ones(len(docs), bool)
    pieces, number, used, waiting, unseen = [], 0, 0, iter(()), 0
    seed = None
    while True:
        doc = next((int(d) for d in waiting if free[d]), None)
        if doc is None and seed is not None:
            waiting, seed = iter(index.neighbours(seed, free).tolist()), None
            continue
        if doc is None:
            while unseen < len(docs) and not free[unseen]:
                unseen += 1
            if unseen == len(docs):
                return pieces
            doc = unseen
        if used == 0:
            seed, waiting = doc, iter(())
        free[doc], start = False, 0
        while start < len(docs[doc]):
            length = min(window - used, len(docs[doc]) - start)
            pieces.append((doc, start, length, number, used))
            start, used = start + length, used + length
            if used == window:
                number, used = number + 1, 0
                seed, waiting = doc, iter(())


def pack(window: int, width: str, shared: Broadcast):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        order = np.argsort([-len(x) for x in rows["ids"].to_pylist()], kind="stable")
        rows = rows.take(pa.array(order))
        docs = [np.frombuffer(x, width) for x in rows["ids"].to_pylist()]
        doc, start, length, number, offset = np.array(fill_windows(docs, window, shared.value), np.int64).T
        return pa.table({
            "doc_id": rows["doc_id"].take(pa.array(doc)),
            "start": start,
            "length": length,
            "ids": pa.array([docs[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
            "doc_tokens": np.array([len(d) for d in docs])[doc],
            "sequence_id": (rows["shard"][0].as_py() << PLACE_BITS) + number,
            "offset": offset,
        })

    return run


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 1, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack all documents into sequences of `window` tokens.

    A document's tokens are those of its text and then `end_id`; a null text is
    empty. Returns one row for each piece: doc_id, start (the document's tokens
    before it), length, ids (little-endian, 32 bits each), doc_tokens,
    sequence_id and offset (its place in the sequence). Repeated rows are packed
    as often as they occur. Other columns are ignored. `vocabulary_path` names a
    tokenizers file; it is read once here and sent to the tasks.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = context.broadcast(file.read())
    size = max(len(word_tokenizer(vocabulary.value).ends), end_id + 1)
    width = "<u2" if size <= 1 << 16 else "<u4"
    end = np.array([end_id], width).tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches):
        tokenizer = word_tokenizer(vocabulary.value)
        for batch in chunks(batches, "text"):
            found, bounds = tokenizer.encode(batch["text"])
            data, step = found.astype(width).tobytes(), np.dtype(width).itemsize
            ids = [data[a:b] + end for a, b in zip((step * bounds[:-1]).tolist(), (step * bounds[1:]).tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["own"], pa.array(ids, pa.binary())], ["doc_id", "own", "ids"])
            # Workers live on for later stages, which would otherwise run beside what Arrow keeps of texts that are done.
            pa.default_memory_pool().release_unused()

    # Repeated rows differ in their own number, so that a large group of them can be dealt out.
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("own"))
    encoded = written(rows.mapInArrow(tokenize, f"doc_id {kind}, own long, ids binary"))
    terms = learn_terms(encoded, width, size)
    shared, orders = context.broadcast(terms), context.broadcast(term_orders(terms))
    drawn = encoded.mapInArrow(draw_groups(width, orders), f"doc_id {kind}, own long, ids binary, tokens long, {', '.join(f'{g} long' for g in GROUPS)}")
    return place_documents(drawn).groupBy("shard").applyInArrow(pack(window, width, shared), f"doc_id {kind}, {PIECES}")


def run_pack_documents(spark, folder: str) -> DataFrame:
    """`documents` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
