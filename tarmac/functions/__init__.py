"""Column-level functions: signed logs, magnitudes, ASCII checks, hashing and text replacement."""

from tarmac.functions.scalar import (
    ascii_or_null,
    delayed,
    has_non_ascii,
    hash_bucket,
    log_delay,
    magnitude,
    signed_log,
    square,
)
from tarmac.functions.text import (
    UnrunnableRule,
    check_rule,
    replace_to_fixed_point,
    rewrite_to_fixed_point,
    rule_problem,
    single_pass_is_exact,
)

__all__ = [
    "ascii_or_null", "delayed", "has_non_ascii", "hash_bucket", "log_delay",
    "magnitude", "signed_log", "square", "UnrunnableRule", "check_rule",
    "replace_to_fixed_point", "rewrite_to_fixed_point", "rule_problem",
    "single_pass_is_exact",
]
