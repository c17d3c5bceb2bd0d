"""Source divergence against sums over every term and pair."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tarmac.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string, rank int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, min_docs, top):
    groups, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    rows = set()
    for lang, docs_of in spread.items():
        kept = [t for t, n in docs_of.items() if n >= min_docs]
        own = {source: Counter({t: n[t] for t in kept}) for (of, source), n in groups.items() if of == lang}
        share = lambda n, t: 1 + 1_000_000_000 * (n[t] + 2) // (sum(n.values()) + 2 * len(kept))
        apart = lambda a, b, t: (share(a, t) - share(b, t)) ** 2 // (share(a, t) + share(b, t))
        whole = sum(own.values(), Counter())
        for a in own:
            pairs = [(sum(apart(own[a], own[b], t) for t in kept), b) for b in own if b != a]
            terms = [(apart(own[a], whole, t), t) for t in kept if own[a][t] and share(own[a], t) > share(whole, t)]
            for part, found, ranks in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                rows |= {(lang, a, part, item, value, k + 1) for k, (value, item) in enumerate(found[:ranks])}
    return rows


@pytest.fixture(scope="module")
def made():
    """Invented texts of uneven sources, with nulls, empty texts, terms beyond ASCII and a language without kept terms."""
    rng = np.random.default_rng(2)
    words = ["The", "the", "house", "Été", "été", "日本", "it's", "x1y", "\x7fa\x00b", "ÉCOLE", "ſ", "K", *(f"w{chr(97 + k)}" for k in range(20))]
    texts = [(" ".join(rng.choice(words, rng.integers(1, 30))), lang, source) for lang, source in product(("en", None), ("a", "b", "B", "é", None)) for _ in range(int(rng.integers(3, 15)))]
    return texts + [(texts[0][0] * 3000, "en", "a"), (None, "en", "silent"), ("", "xx", "p"), ("one two", "xx", "q"), (None, "xx", None), texts[1], texts[1]]


def test_audit_equals_sums_over_all_terms(spark, made, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 12)
    monkeypatch.setattr(divergence, "HELD_TERMS", 10)
    docs = spark.createDataFrame([(1, *row, "k", "v", 9) for row in made], SCHEMA).repartition(4)
    found = [tuple(r) for r in divergence.audit_sources(docs, min_docs=6, top_terms=4).collect()]
    assert set(found) == plain_audit(made, 6, 4) and len(set(found)) == len(found)


def test_shares_are_exact_for_large_counts():
    own = divergence.Language(["a"], np.array([0]), 0, 12_345)
    n, total = 8 * 10**13 + 7, 9 * 10**14 + 1
    assert own.shares(np.array([n]), total).tolist() == [1 + 10**9 * (n + 2) // (total + 2 * 12_345)]


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
