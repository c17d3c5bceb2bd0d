"""How far the sources of a language differ in their words.

Texts are taken apart by their bytes: one translation lowers letters and blanks
everything that is no letter, one split gives the terms, and a counter for each
document gives frequencies. Only the sums of a task leave it. From then on the
work is on the terms that enough documents of a language use.

All shares are whole numbers of a billionth, so results do not depend on the
order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.grouping import written

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
HELD_TERMS = 500_000
CELLS = 1 << 20
COLUMNS = ["lang", "source", "item", "value"]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by lang and source, added up within a task as far as memory allows."""
    counts: defaultdict[tuple, Counter] = defaultdict(Counter)
    docs: defaultdict[tuple, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms, n = list(own), len(own)
            spread = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(own.values(), pa.int64()), pa.array([spread[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            own = Counter(text.encode().translate(LETTERS).split())
            counts[lang, source].update(own)
            docs[lang, source].update(own.keys())
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from flush()
    yield from flush()


class Language(NamedTuple):
    """Sources of a language by name, the occurrences of kept terms in each, in all of them, and the number of kept terms."""

    sources: list[str]
    totals: np.ndarray
    total: int
    terms: int

    def shares(self, n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
        """Smoothed share of `n` occurrences in `total`, in billionths rounded down, plus one.

        Divides three decimal digits at a time, which stays within 64 bits for up to 9e15 occurrences.
        """
        whole = total + 2 * self.terms
        result, rest = np.divmod(n + 2, whole)
        for _ in range(3):
            digits, rest = np.divmod(rest * 1000, whole)
            result = result * 1000 + digits
        return result + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def read_languages(docs: DataFrame, kept: DataFrame) -> dict[str, Language]:
    """Totals of all sources, one row for each on the driver: the report has a row for every two of them."""
    groups = docs.select("lang", "source").distinct()
    counts = kept.select("lang", F.explode("sources").alias("at")).groupBy("lang", "at.source").agg(F.sum("at.n").alias("n"))
    totals = defaultdict(dict)
    for lang, source, n in groups.join(counts, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0))).collect():
        totals[lang][source] = n
    terms = {r.lang: r.terms for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    return {lang: Language(sorted(own), np.array([own[s] for s in sorted(own)]), sum(own.values()), terms.get(lang, 0)) for lang, own in totals.items()}


def blocks(batches: Iterator[pa.RecordBatch], languages: dict[str, Language]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Terms of one language with their occurrences in each of its sources, about CELLS numbers at a time."""
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            place = {source: k for k, source in enumerate(languages[lang].sources)}
            step = max(1, CELLS // len(place))
            for low in range(0, len(rows), step):
                part = rows.slice(low, step)
                at, found = pc.list_parent_indices(part["sources"]), pc.list_flatten(part["sources"])
                n = np.zeros((len(part), len(place)), np.int64)
                n[at.to_numpy(), [place[s] for s in pc.struct_field(found, "source").to_pylist()]] = pc.struct_field(found, "n").to_numpy()
                yield lang, part["term"], n


def compare_sources(shared: Broadcast):
    """For every two sources of a language the sum of their terms' divergence, as far as this task has the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for lang, terms, n in blocks(batches, shared.value):
            own = shared.value[lang]
            shares = own.shares(n[terms.is_valid().to_numpy(zero_copy_only=False)], own.totals)
            found = sums.setdefault(lang, np.zeros((len(own.sources),) * 2, np.int64))
            for k, column in enumerate(shares.T):
                found[k] += divergence(shares, column[:, None]).sum(0)
        for lang, found in sums.items():
            names = np.array(shared.value[lang].sources, object)
            for k, source in enumerate(names):
                others = np.arange(len(names)) != k
                yield pa.RecordBatch.from_arrays([pa.array([x] * others.sum(), pa.string()) for x in (lang, source)] + [pa.array(names[others], pa.string()), pa.array(found[k][others])], COLUMNS)

    return run


def compare_terms(shared: Broadcast):
    """Terms that a source uses more than its language does, with their divergence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, terms, n in blocks(batches, shared.value):
            own = shared.value[lang]
            p, q = own.shares(n, own.totals), own.shares(n.sum(1), own.total)[:, None]
            term, source = np.nonzero((n > 0) & (p > q))
            names = np.array(own.sources, object)[source]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(term), pa.string()), pa.array(names, pa.string()), terms.take(pa.array(term)), pa.array(divergence(p, q)[term, source])], COLUMNS)

    return run


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms that at least `min_docs` of its documents use.

    Reads the columns text, lang and source, a null as empty text; others are
    ignored. Terms are runs of letters and of characters beyond ASCII, A-Z
    lowered. Returns lang, source, part, item, value and rank. Part `pair`
    lists all other sources of the language by their divergence. Part `term`
    lists the `top_terms` that set the source apart from its language. Equal
    values are ranked by item. A source without terms is compared like any
    other, and without kept terms all sources of a language are equal.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = docs.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    sums = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = sums.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    kept = written(spread.where(F.col("docs") >= min_docs).drop("docs"))
    shared = docs.sparkSession.sparkContext.broadcast(read_languages(docs, kept))

    schema = "lang string, source string, item string, value long"
    # One row without a term for each language, so that sources are listed even if no term is kept.
    every = kept.unionByName(docs.select("lang", F.array().cast(kept.schema["sources"].dataType).alias("sources")).distinct(), allowMissingColumns=True)
    pairs = every.mapInArrow(compare_sources(shared), schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = kept.mapInArrow(compare_terms(shared), schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def run_audit_sources(spark, folder: str) -> DataFrame:
    """Divergence of the sources of `documents` within each language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
