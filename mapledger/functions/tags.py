"""Tag-key cleaning.

A tag is a free-form (k, v) pair.  Cleaning follows two rules:

- A key is rejected when it is missing or its *first* character is a problem
  character; a problem character later in the key does not reject it, so
  ``opening hours`` survives.
- A namespaced key (ASCII letters or underscores, one colon, then ASCII
  letters, digits or underscores; either side may be empty; one final line
  feed is tolerated) splits into ``type`` (before the colon) and ``key``
  (after).  Every other kept key stays whole with type ``regular``.

No key can be both namespaced and rejected, so the rules commute.  All
expressions work on a single tag struct or on a whole tag array through
higher-order functions, so cleaning never needs an explode or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapledger.functions.text import length_or_zero

# Characters that reject a key when they come first: = + & < > ; ' " ? % # $ @ , .
# space, tab, carriage return and line feed.
PROBLEM_CHARS = ["=", "+", "&", "<", ">", ";", "'", '"', "?", "%", "#", "$", "@", ",", ".", " ", "\t", "\r", "\n"]

# Namespaced key: ASCII letters or underscores, one colon, ASCII letters, digits
# or underscores, and at most one final line feed.
NAMESPACED_KEY = r"^[A-Za-z_]*:[A-Za-z0-9_]*\n?\z"

REGULAR_TYPE = "regular"


def is_rejected(k: Column) -> Column:
    """True when the key is NULL or starts with a problem character."""
    return k.isNull() | F.substring(k, 1, 1).isin(PROBLEM_CHARS)


def is_namespaced(k: Column) -> Column:
    return F.coalesce(k.rlike(NAMESPACED_KEY), F.lit(False))


def tag_type(k: Column) -> Column:
    """The part before the colon of a namespaced key, else 'regular'."""
    return F.when(is_namespaced(k), F.substring_index(k, ":", 1)).otherwise(F.lit(REGULAR_TYPE))


def tag_key(k: Column) -> Column:
    """The part after the colon of a namespaced key, else the key whole."""
    return F.when(is_namespaced(k), F.substring_index(k, ":", -1)).otherwise(k)


def clean_tag(t: Column) -> Column:
    """A raw tag struct (k, v) as a cleaned struct (key, value, type)."""
    return F.struct(
        tag_key(t["k"]).alias("key"),
        F.coalesce(t["v"], F.lit("")).alias("value"),
        tag_type(t["k"]).alias("type"),
    )


def clean_tags(tags: Column | str) -> Column:
    """A raw tag array as its cleaned array, rejected entries dropped, order kept.

    A NULL array stays NULL; ``F.size`` of the result is then -1, so callers
    counting tags use :func:`num_clean_tags`.
    """
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.transform(F.filter(tags, lambda t: ~is_rejected(t["k"])), clean_tag)


def rejected_tags(tags: Column | str) -> Column:
    """The raw entries of a tag array that cleaning rejects, order kept."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.filter(tags, lambda t: is_rejected(t["k"]))


def num_clean_tags(tags: Column | str) -> Column:
    """Number of kept entries; 0 for a NULL or empty array."""
    return length_or_zero(clean_tags(tags))


def has_clean_tag(tags: Column | str, key: str, value: str | None = None) -> Column:
    """True when some kept entry has this cleaned key (any type) and, if given,
    exactly this value.  Evaluated on the element row, without exploding."""
    tags = F.col(tags) if isinstance(tags, str) else tags

    def match(t: Column) -> Column:
        hit = ~is_rejected(t["k"]) & (tag_key(t["k"]) == F.lit(key))
        if value is not None:
            hit = hit & (F.coalesce(t["v"], F.lit("")) == F.lit(value))
        return F.coalesce(hit, F.lit(False))

    return F.coalesce(F.exists(tags, match), F.lit(False))


def key_shape(k: Column) -> Column:
    """First matching shape of a raw key: namespaced, problem, multi_colon or regular."""
    return (
        F.when(is_namespaced(k), F.lit("namespaced"))
        .when(is_rejected(k), F.lit("problem"))
        .when(F.regexp_count(k, F.lit(":")) >= 2, F.lit("multi_colon"))
        .otherwise(F.lit("regular"))
    )
