"""Proximity pattern sets: validation and loading.

A pattern is an ordered list of regex terms that must all occur within
``max_distance`` tokens of an anchoring term in one sentence.  Pattern sets
live in a table ``(pattern_id, set_name, terms, max_distance)``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A pattern set is configuration that becomes literals of the query plan; a
# set larger than this is a data table, not a pattern set.
MAX_PATTERNS = 10_000


@dataclass(frozen=True)
class Pattern:
    """One proximity pattern: its number, its terms in order and its distance."""

    no: int
    terms: tuple[str, ...]
    max_distance: int

    @property
    def key(self) -> str:
        """Map key of the pattern: ``[term1,term2]``."""
        return "[" + ",".join(self.terms) + "]"


def pattern_problems(patterns: DataFrame, check_distance: bool = True) -> DataFrame:
    """Check every stored pattern: pattern_id, set_name, valid, reason.

    Checks in order: ``terms`` (null or fewer than two terms), ``repeat_term``
    (two terms equal ignoring case), ``distance`` (null or below 1) and
    ``duplicate`` (an earlier pattern of the same set has the same terms in
    order, ignoring case).  ``reason`` is the first failing check.  Without
    ``check_distance`` (a job that fixes the distance itself) the stored
    distance is not checked.
    """
    lowered = F.transform(F.col("terms"), lambda t: F.lower(t))
    earlier = Window.partitionBy("set_name", "_key").orderBy("pattern_id")
    checked = patterns.withColumn("_key", lowered).withColumn("_rank", F.row_number().over(earlier))
    reason = (
        F.when(F.col("terms").isNull() | (F.size("terms") < 2), F.lit("terms"))
        .when(F.size(F.array_distinct(F.col("_key"))) < F.size("_key"), F.lit("repeat_term"))
        .when(F.lit(check_distance) & (F.col("max_distance").isNull() | (F.col("max_distance") < 1)), F.lit("distance"))
        .when(F.col("_rank") > 1, F.lit("duplicate"))
    )
    return checked.select(
        "pattern_id", "set_name", reason.isNull().alias("valid"), reason.alias("reason")
    )


def check_patterns(patterns: list[Pattern]) -> list[Pattern]:
    """Reject an unusable in-memory pattern list before any data is read."""
    if not patterns:
        raise ValueError("the pattern list is empty")
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"{len(patterns)} patterns exceed the limit of {MAX_PATTERNS}")
    seen = set()
    for p in patterns:
        lowered = tuple(t.lower() for t in p.terms)
        if len(p.terms) < 2 or len(set(lowered)) < len(lowered):
            raise ValueError(f"pattern {p.no} needs at least two distinct terms: {list(p.terms)}")
        if p.max_distance is None or p.max_distance < 1:
            raise ValueError(f"pattern {p.no} has no usable distance")
        if lowered in seen:
            raise ValueError(f"pattern {p.no} repeats an earlier pattern")
        seen.add(lowered)
    return patterns


def load_pattern_set(patterns: DataFrame, set_name: str, max_distance: int | None = None) -> list[Pattern]:
    """The valid patterns of ``set_name`` in pattern_id order.

    Rejected patterns are logged with their reason.  ``max_distance``, when
    given, replaces each pattern's own distance.  Fails if none is valid.
    """
    wanted = patterns.where(F.col("set_name") == F.lit(set_name))
    checked = pattern_problems(wanted, check_distance=max_distance is None).join(wanted.select("pattern_id", "terms", "max_distance"), "pattern_id")
    rows = checked.orderBy("pattern_id").limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"pattern set {set_name!r} has more than {MAX_PATTERNS} patterns")
    for r in rows:
        if not r["valid"]:
            log.warning("pattern %s of set %r rejected: %s", r["pattern_id"], set_name, r["reason"])
    usable = [
        Pattern(int(r["pattern_id"]), tuple(r["terms"]), int(max_distance or r["max_distance"]))
        for r in rows
        if r["valid"]
    ]
    if not usable:
        raise ValueError(f"pattern set {set_name!r} has no valid pattern")
    return check_patterns(usable)


def numbered(pairs, max_distance: int = 10) -> list[Pattern]:
    """Patterns from a plain list of term lists, numbered from 1."""
    return check_patterns([Pattern(i + 1, tuple(t), max_distance) for i, t in enumerate(pairs)])
