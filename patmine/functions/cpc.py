"""Cooperative Patent Classification (CPC) codes and publication dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patmine.functions.text import col_of

# CPC codes of the green-plastics search: plastic waste recycling, bio-based
# and biodegradable packaging, polymer recovery and plastic waste treatment.
DEFAULT_CODES = ["Y02W30/62", "Y02W30/80", "Y02W90/10", "C08J11/14", "B29B17/00"]

_PARTS = ["section", "class", "subclass", "main-group", "subgroup"]


def format_cpc(classifications) -> Column:
    """Render classifications as ``{section}{class}{subclass}{main-group}/{subgroup}``.

    Order and repeats are kept, incomplete classifications are skipped and a
    missing list gives an empty array.
    """
    arr = col_of(classifications)
    complete = F.filter(arr, lambda c: F.greatest(*[c[p].isNull() for p in _PARTS]) == F.lit(False))
    rendered = F.transform(
        complete,
        lambda c: F.concat(c["section"], c["class"], c["subclass"], c["main-group"], F.lit("/"), c["subgroup"]),
    )
    return F.coalesce(rendered, F.array().cast("array<string>"))


def has_any_code(cpc, codes) -> Column:
    """True when the cpc array contains any of ``codes`` (exact text)."""
    wanted = F.array(*[F.lit(c) for c in codes])
    return F.exists(col_of(cpc), lambda c: F.array_contains(wanted, c))


def parse_compact_date(c) -> Column:
    """A ``yyyyMMdd`` text as a date; null when not exactly a valid date."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when not exactly a valid date."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
