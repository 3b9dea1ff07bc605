"""Column expressions used by the crash questions, all built-in Spark functions."""

from crashlens.functions.labels import (
    any_contains,
    first_digits,
    is_real_vin,
    label_level,
    level_above,
    lenient_int,
    names_motorcycle,
    one_spelling,
    upper_label,
)

__all__ = [
    "any_contains",
    "first_digits",
    "is_real_vin",
    "label_level",
    "level_above",
    "lenient_int",
    "names_motorcycle",
    "one_spelling",
    "upper_label",
]
