"""Topic filters with single-level (``+``) and multi-level (``#``) wildcards.

Routing rules, as a broker applies them:

* topics and filters are split at every ``/`` into levels, empty levels
  included; literal levels compare exactly and case-sensitively;
* ``+`` matches exactly one level, which may be empty;
* ``#`` must be the whole last level and matches zero or more further levels,
  so ``a/#`` also matches ``a``;
* a filter whose first level is ``+`` or ``#`` never matches a topic that
  starts with ``$`` (broker-internal topics).

A filter is invalid when it is empty, when ``#`` appears anywhere but as the
whole last level, or when ``+`` shares a level with other characters.

Two forms are offered: ``topic_matches`` compiles one known filter into an
anchored regular expression plus a ``startswith`` prefix that Parquet can
push down, and ``filter_problem`` checks a column of stored filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_FILTER = "empty_filter"
HASH_MISPLACED = "hash_misplaced"
PLUS_IN_LEVEL = "plus_in_level"

# Characters with a meaning in Java regular expressions.
_REGEX_META = set("\\.[]{}()<>*+-=!?^$|&~#:, \"'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_problem_of(topic_filter: str) -> str | None:
    """Why a filter string is invalid, or None when it is valid."""
    if topic_filter == "":
        return EMPTY_FILTER
    levels = topic_filter.split("/")
    for i, level in enumerate(levels):
        if "#" in level and (level != "#" or i != len(levels) - 1):
            return HASH_MISPLACED
    for level in levels:
        if "+" in level and level != "+":
            return PLUS_IN_LEVEL
    return None


def validate_filter(topic_filter: str) -> str:
    """Return the filter, or raise ``ValueError`` naming why it is rejected."""
    problem = filter_problem_of(topic_filter)
    if problem is not None:
        raise ValueError(f"invalid topic filter {topic_filter!r}: {problem}")
    return topic_filter


def _escape_level(level: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in level)


def filter_regex(topic_filter: str) -> str:
    """Anchored Java regular expression equivalent to a valid filter."""
    levels = validate_filter(topic_filter).split("/")
    multi = levels[-1] == "#"
    fixed = levels[:-1] if multi else levels
    parts = ["[^/]*" if lv == "+" else _escape_level(lv) for lv in fixed]
    body = "/".join(parts)
    if multi:
        body = f"{body}(?:/.*)?" if fixed else ".*"
    return f"(?s)^{body}\\z"


def literal_prefix(topic_filter: str) -> str:
    """Longest prefix every matching topic starts with (for scan pushdown)."""
    levels = validate_filter(topic_filter).split("/")
    lead = []
    for lv in levels:
        if lv in ("+", "#"):
            break
        lead.append(lv)
    if not lead:
        return ""
    prefix = "/".join(lead)
    rest = levels[len(lead):]
    if rest and rest[0] == "+":
        prefix += "/"
    return prefix


def topic_matches(topic: str | Column, topic_filter: str) -> Column:
    """Boolean column: does ``topic`` match the (validated) filter?

    Fully literal filters become an equality; others become a ``startswith``
    on the literal prefix (pushed into the Parquet scan) and an anchored
    ``rlike`` for the exact rule.
    """
    t = _col(topic)
    levels = validate_filter(topic_filter).split("/")
    if all(lv not in ("+", "#") for lv in levels):
        return t == F.lit(topic_filter)
    cond = t.rlike(filter_regex(topic_filter))
    prefix = literal_prefix(topic_filter)
    if prefix:
        cond = t.startswith(prefix) & cond
    if levels[0] in ("+", "#"):
        cond = cond & ~t.startswith("$")
    return cond


def first_level_is(topic: str | Column, level: str) -> Column:
    """Topic matches ``<level>/#``: first level exactly ``level``."""
    return topic_matches(topic, f"{level}/#")


def topic_level(topic: str | Column, index: int) -> Column:
    """Level ``index`` (0-based) of a topic, null when the topic is shorter."""
    return F.get(F.split(_col(topic), "/", -1), index)


# ---------------------------------------------------------------------------
# Column forms, for filters stored in a table


def filter_problem(topic_filter: str | Column) -> Column:
    """Column with the rejection reason of each filter, null when valid."""
    f = _col(topic_filter)
    hash_ok = (f == F.lit("#")) | (
        f.endswith("/#") & (F.instr(F.substring(f, 1, F.length(f) - 1), "#") == 0)
    )
    has_hash = F.instr(f, "#") > 0
    plus_bad = f.rlike(r"[^/]\+|\+[^/]")
    return (
        F.when(f == F.lit(""), F.lit(EMPTY_FILTER))
        .when(has_hash & ~hash_ok, F.lit(HASH_MISPLACED))
        .when(plus_bad, F.lit(PLUS_IN_LEVEL))
        .otherwise(F.lit(None).cast(T.StringType()))
    )


# ---------------------------------------------------------------------------
# Plain Python forms, for connector code that routes one message at a time


def topic_matches_filter(topic: str, topic_filter: str) -> bool:
    """Does one topic string match one valid filter (the same rules as above)?"""
    f_levels = validate_filter(topic_filter).split("/")
    t_levels = topic.split("/")
    if f_levels[0] in ("+", "#") and topic.startswith("$"):
        return False
    for i, lv in enumerate(f_levels):
        if lv == "#":
            return True
        if i >= len(t_levels) or (lv != "+" and lv != t_levels[i]):
            return False
    return len(t_levels) == len(f_levels)
