"""Column expressions used across the jobs.

Everything here builds a built-in Spark expression, so it runs inside whole-stage
code generation; nothing ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in code columns: U+0001 through U+007F.
NON_ASCII_PATTERN = r"[^\x01-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_log(c: Column | str) -> Column:
    """sign(v) * ln(1 + |v|): symmetric around zero and defined for every integer."""
    v = _col(c).cast("double")
    return F.signum(v) * F.log1p(F.abs(v))


def log_delay(c: Column | str) -> Column:
    """Natural log of a positive delay; NULL for zero, negative or NULL input."""
    v = _col(c)
    return F.when(v > 0, F.log(v.cast("double")))


def magnitude(c: Column | str) -> Column:
    """Absolute value, keeping the integer type: ten minutes early equals ten late."""
    return F.abs(_col(c))


def square(c: Column | str) -> Column:
    """v * v computed as BIGINT, exact for every INT input."""
    v = _col(c).cast("long")
    return v * v


def has_non_ascii(c: Column | str) -> Column:
    """True when the text holds a character outside U+0001..U+007F; NULL for NULL."""
    return _col(c).rlike(NON_ASCII_PATTERN)


def ascii_or_null(c: Column | str) -> Column:
    """True for NULL or for text made only of U+0001..U+007F."""
    return ~F.coalesce(has_non_ascii(c), F.lit(False))


def delayed(arr_delay: Column | str = "ArrDelay", threshold: int = 0) -> Column:
    """Arrival-delay flag: strictly above ``threshold`` minutes; NULL stays NULL."""
    return _col(arr_delay) > F.lit(threshold)


def hash_bucket(key: Column | str, salt: str = "42", buckets: int = 100) -> Column:
    """Stable bucket in [0, buckets) from the first 8 hex digits of md5('<salt>:' + key).

    Depends only on the key's decimal text, never on partitioning or order, so
    the same record always falls in the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")
