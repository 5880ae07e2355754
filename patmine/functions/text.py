"""Text rules as native Column expressions.

All rules use Java regular expressions with Unicode classes, so they run
inside the JVM without a Python worker.  ``(?U)`` makes ``\\s`` and ``\\S``
mean Unicode white space; without it Java treats only ASCII as white space.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest '<' ... '>' span on one line: tags, and also stray text such as
# '< 5 and b >'.  Entities such as '&amp;' are left alone.
MARKUP = "<.*?>"

# A sentence ends after '.', '!' or '?' followed by white space.
SENTENCE_END = r"(?U)([.!?])\s+"

# A token is a run of letters and digits, or one other non-space character.
TOKEN = r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"

# A token made only of Unicode punctuation.
PUNCTUATION = r"^\p{P}+$"

# A word for density counts: a maximal run of non-white-space characters.
WORD = r"(?U)\S+"

# Leading or trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c, replacement: str = "") -> Column:
    """Replace every shortest ``<...>`` span on one line by ``replacement``."""
    return F.regexp_replace(col_of(c), F.lit(MARKUP), F.lit(replacement))


def trim_space(c) -> Column:
    """Trim Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), F.lit(EDGE_SPACE), F.lit(""))


def document_key(entity, number) -> Column:
    """Office code followed by publication number; null if either is null."""
    return F.concat(col_of(entity), col_of(number))


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters; null text counts 0."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(WORD)), F.lit(0)).cast("long")


def sentences(c) -> Column:
    """Split text into sentences: array<string>, empty pieces dropped.

    After every '.', '!' or '?' followed by white space the white-space run
    becomes a line break; the text is then split on line breaks and each piece
    trimmed.  Null text gives null, blank text an empty array.
    """
    marked = F.regexp_replace(col_of(c), F.lit(SENTENCE_END), F.lit("$1\n"))
    pieces = F.transform(F.split(marked, "\n"), trim_space)
    return F.filter(pieces, lambda s: s != F.lit(""))


def tokens(c) -> Column:
    """Tokens of a sentence, left to right: array<string>."""
    return F.regexp_extract_all(col_of(c), F.lit(TOKEN), 0)


def is_punct(c) -> Column:
    """True when every character of the token is Unicode punctuation."""
    return col_of(c).rlike(PUNCTUATION)


def term_regex(term: str) -> str:
    """Regex that matches ``term`` at the start of a token, ignoring case."""
    return "(?iu)^(?:" + term + ")"


# Regex constructs whose meaning depends on the text around a token.  A term
# using them cannot be searched for in a whole sentence without changing what
# it matches, so sentences are not pre-filtered for it.
_CONTEXT_SENSITIVE = ("^", "$", "\\b", "\\B", "\\A", "\\Z", "\\z", "\\G", "(?=", "(?!", "(?<")


# Terms that can only match from their own first letter on.
_LETTER_FIRST = re.compile(r"[A-Za-z](?![?*{])[^|]*")


def first_letters(terms) -> str:
    """Lookahead for the first letters of ``terms``, cheaper than trying each; empty if one may begin otherwise."""
    if not all(_LETTER_FIRST.fullmatch(t) for t in terms):
        return ""
    return "(?=[" + "".join(sorted({t[0].lower() for t in terms})) + "])"


def sentence_prefilter(terms) -> str | None:
    """Regex that matches, without taking any text, wherever a token of a sentence begins with a term.

    A token that begins with a term is a substring of its sentence, so a
    sentence holds no more such tokens than this has matches.  Terms that begin
    with a letter are tried only where a token begins.  Returns None when some
    term uses anchors, word boundaries, lookaround or back-references.
    """
    for t in terms:
        if any(x in t for x in _CONTEXT_SENSITIVE) or any(("\\" + d) in t for d in "123456789"):
            return None
    letters = first_letters(terms)
    start = r"(?<![\p{L}\p{N}])" + letters if letters else ""
    return "(?iu)" + start + "(?=" + "|".join("(?:" + t + ")" for t in terms) + ")"
