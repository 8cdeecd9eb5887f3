"""Column expressions shared by the jobs: attribute typing and tag cleaning."""

from mapledger.functions.tags import (
    NAMESPACED_KEY,
    PROBLEM_CHARS,
    clean_tag,
    clean_tags,
    has_clean_tag,
    is_namespaced,
    is_rejected,
    key_shape,
    num_clean_tags,
    rejected_tags,
    tag_key,
    tag_type,
)
from mapledger.functions.text import (
    ascii_lower,
    as_double,
    as_long,
    edit_time,
    edit_year,
    length_or_zero,
    simple_lower,
    text_or_empty,
    trim_spaces,
    version_order,
)

__all__ = [
    "NAMESPACED_KEY",
    "PROBLEM_CHARS",
    "ascii_lower",
    "as_double",
    "as_long",
    "clean_tag",
    "clean_tags",
    "edit_time",
    "edit_year",
    "has_clean_tag",
    "is_namespaced",
    "is_rejected",
    "key_shape",
    "length_or_zero",
    "num_clean_tags",
    "rejected_tags",
    "simple_lower",
    "tag_key",
    "tag_type",
    "text_or_empty",
    "trim_spaces",
    "version_order",
]
