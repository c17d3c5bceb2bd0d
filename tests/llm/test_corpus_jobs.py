"""Each corpus job over written tables, compared with a plain version that reads one text at a time, digests included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from tarmac.llm import languages, near_vectors

# Invented addresses and numbers.
PRIVATE = [
    "Write to ann.lee@mail.example.org or call +49 (30) 123456-78.",
    "Host 192.168.0.1 and 300.1.1.1, card 4111 1111 1111 1111, ünïcode 🙂 b@c.de",
]
URLS = ["https://Shop.COM/en/1", "http://a.example.com/en/7?x#y", "http://www.example.com/en/7", "https://b.net/fr/", "https://b.net/de/1", "//no scheme", None, "x://h#f"]


def by_id(rows, key="doc_id"):
    found = {r[key]: r for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_groups_of_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 24))
    vectors = np.concatenate([base, base[:30] + 0.1 * rng.standard_normal((30, 24)), base[:10] + 0.1 * rng.standard_normal((10, 24))])
    labels = [int(i) if i < 3 else None for i in rng.integers(4, size=len(vectors))]
    spark.createDataFrame([(i, v.tolist(), x) for i, (v, x) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = [{j for j in range(len(vectors)) if j != i and labels[i] is not None and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93} for i in range(len(vectors))]
    root = list(range(len(vectors)))
    for _ in root:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(root))]
    found = by_id(near_vectors.run_near_vectors(spark, str(tmp_path)), "vec_id")
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {i: (len(near[i]), root[i], root[i] == i) for i in range(len(root))}
