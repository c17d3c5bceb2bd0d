"""Literal text replacement run to a fixed point.

In each value the leftmost occurrence of ``old`` is replaced by ``new`` and the
search starts again from the beginning, until no occurrence is left. A single
replace-all pass gives the same answer when no replacement can create a new
match; otherwise the value is rewritten step by step in an Arrow-batched pandas
UDF, which handles any number of steps.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions with the tasks that use them, so executors need
# no copy of the package to run the replacement UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnrunnableRule(ValueError):
    """A rule that can never reach a fixed point."""


def check_rule(old: str | None, new: str | None) -> None:
    """Reject rules that never terminate: an empty or missing ``old``, a missing
    ``new``, or a ``new`` that contains ``old``."""
    if old is None or old == "":
        raise UnrunnableRule("old text is empty")
    if new is None:
        raise UnrunnableRule("new text is missing")
    if old in new:
        raise UnrunnableRule("new text contains old text")


def rule_problem(old: str | None, new: str | None) -> str | None:
    """Why a rule cannot run, or None when it can."""
    try:
        check_rule(old, new)
    except UnrunnableRule as exc:
        return str(exc)
    return None


def single_pass_is_exact(old: str, new: str) -> bool:
    """True when one replace-all pass equals the leftmost-restart fixed point.

    A new occurrence of ``old`` could only form across text that a replacement
    inserted or joined. That is impossible when ``old`` is one character that
    ``new`` lacks, or when ``new`` is non-empty and shares no character with
    ``old`` (then any occurrence lies wholly in untouched text, and the
    leftmost scan of replace-all already visited it).
    """
    if len(old) == 1:
        return old not in new
    return new != "" and not (set(old) & set(new))


def rewrite_to_fixed_point(value: str, old: str, new: str) -> str:
    """Replace the leftmost ``old`` and rescan from the start until none is left."""
    while True:
        at = value.find(old)
        if at < 0:
            return value
        value = value[:at] + new + value[at + len(old):]


@F.pandas_udf(T.StringType())
def _fixed_point_udf(values: pd.Series, olds: pd.Series, news: pd.Series) -> pd.Series:
    out = [
        None if v is None else rewrite_to_fixed_point(v, o, n)
        for v, o, n in zip(values, olds, news)
    ]
    return pd.Series(out, dtype=object)


def replace_to_fixed_point(c: Column | str, old: str, new: str) -> Column:
    """Column expression for the fixed-point replacement of literal ``old`` by ``new``.

    Raises UnrunnableRule before any row is read when the rule cannot terminate.
    """
    check_rule(old, new)
    col = F.col(c) if isinstance(c, str) else c
    if single_pass_is_exact(old, new):
        return F.replace(col, F.lit(old), F.lit(new))
    return _fixed_point_udf(col, F.lit(old), F.lit(new))


def replace_by_rule_columns(c: Column | str, old: Column | str, new: Column | str) -> Column:
    """Fixed-point replacement where the rule comes from columns (one rule per row)."""
    col = F.col(c) if isinstance(c, str) else c
    o = F.col(old) if isinstance(old, str) else old
    n = F.col(new) if isinstance(new, str) else new
    return _fixed_point_udf(col, o, n)
