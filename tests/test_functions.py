"""Scalar column functions and fixed-point text replacement."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions.scalar import (
    ascii_or_null, delayed, hash_bucket, log_delay, magnitude, signed_log, square,
)
from tarmac.functions.text import (
    UnrunnableRule, replace_to_fixed_point, rewrite_to_fixed_point, single_pass_is_exact,
)


def test_signed_log(spark):
    df = spark.createDataFrame([(-9,), (0,), (9,), (None,)], "v int")
    got = [r[0] for r in df.select(signed_log("v")).collect()]
    assert got[0] == pytest.approx(-2.302585, abs=1e-6)
    assert got[1] == 0
    assert got[2] == pytest.approx(2.302585, abs=1e-6)
    assert got[3] is None


def test_log_delay_is_null_for_non_positive(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (10,), (None,)], "v int")
    got = [r[0] for r in df.select(log_delay("v")).collect()]
    assert got[:2] == [None, None]
    assert got[2] == 0
    assert got[3] == pytest.approx(math.log(10))
    assert got[4] is None


def test_magnitude_and_square(spark):
    df = spark.createDataFrame([(-10,), (0,), (10,), (None,), (-3,), (46341,)], "v int")
    rows = df.select(magnitude("v").alias("m"), square("v").alias("s")).collect()
    assert [r.m for r in rows] == [10, 0, 10, None, 3, 46341]
    assert [r.s for r in rows] == [100, 0, 100, None, 9, 2147488281]
    assert dict(df.select(magnitude("v").alias("m")).dtypes)["m"] == "int"


def test_ascii_and_flag(spark):
    # Non-ASCII letters, a NUL character and punctuation, made up for the test.
    df = spark.createDataFrame([("AA",), ("Dé",), ("N-5#",), (None,), ("a\x00",), ("\x7f",)], "s string")
    assert [r[0] for r in df.select(ascii_or_null("s")).collect()] == [True, False, True, True, False, True]
    d = spark.createDataFrame([(0,), (1,), (None,), (-5,)], "a int")
    assert [r[0] for r in d.select(delayed("a")).collect()] == [False, True, None, False]


def test_hash_bucket_matches_definition(spark):
    import hashlib
    ids = [1, 42, 10614, 9_000_000_000]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(hash_bucket("id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


# Traced by hand: leftmost replacement, then search again from the start.
REPLACEMENT_CASES = [
    ("1,NA,NA", "NA", "0", "1,0,0"),
    ("BNA,NA", "NA", "0", "B0,0"),
    ("a.b", ".", "-", "a-b"),
    ("1,,,2", ",,", ",0,", "1,0,0,2"),
    ("xaabb", "ab", "", "x"),
    ("abaaba", "aba", "ab", "abba"),
    ("no match", "zz", "y", "no match"),
]


@pytest.mark.parametrize("line,old,new,want", REPLACEMENT_CASES)
def test_fixed_point_cases(spark, line, old, new, want):
    assert rewrite_to_fixed_point(line, old, new) == want
    df = spark.createDataFrame([(line,), (None,)], "s string")
    got = [r[0] for r in df.select(replace_to_fixed_point("s", old, new)).collect()]
    assert got == [want, None]


@pytest.mark.parametrize("old,new", [("a", "aa"), ("", "x"), ("ab", "xaby"), ("0", None)])
def test_unrunnable_rules_rejected_before_reading(old, new):
    with pytest.raises(UnrunnableRule):
        replace_to_fixed_point("s", old, new)


def _brute_force(value: str, old: str, new: str) -> str:
    while old in value:
        i = value.index(old)
        value = value[:i] + new + value[i + len(old):]
    return value


@settings(max_examples=300, deadline=None)
@given(
    value=st.text(alphabet="ab,.N ", max_size=30),
    old=st.text(alphabet="ab,.N ", min_size=1, max_size=3),
    new=st.text(alphabet="ab,.N 0", max_size=3),
)
def test_single_pass_shortcut_is_exact(value, old, new):
    if old in new:
        return
    want = _brute_force(value, old, new)
    assert rewrite_to_fixed_point(value, old, new) == want
    if single_pass_is_exact(old, new):
        assert value.replace(old, new) == want
