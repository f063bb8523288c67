"""Column expressions: text parsing, flags, keys and fold hashing.

Every function here returns a ``Column`` built from Spark's own expressions,
so it stays inside whole-stage code generation and never fails a task on bad
input, whatever the session's ANSI setting.
"""

from orderlake.functions.parsing import (
    adult_flag,
    decimal_text_to_double,
    decimal_text_to_int,
    digits_to_long,
    finite_double,
    full_name,
    large_order_label,
    premium_flag,
    strict_date,
    strip_space,
    truncate_to_int,
    utc_date,
    year_month_text,
)
from orderlake.functions.folds import fold_bucket, fold_name

__all__ = [
    "adult_flag",
    "decimal_text_to_double",
    "decimal_text_to_int",
    "digits_to_long",
    "finite_double",
    "fold_bucket",
    "fold_name",
    "full_name",
    "large_order_label",
    "premium_flag",
    "strict_date",
    "strip_space",
    "truncate_to_int",
    "utc_date",
    "year_month_text",
]
