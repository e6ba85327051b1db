"""Tokenizer expressions.

Four tokenizing rules are in use, and each gives different counts on the
same text, so every one is kept as its own mode:

``space``
    Split on the single space character; every piece is a word, including
    the empty pieces that leading, trailing or repeated spaces produce.
``lower``
    Trim outer whitespace, lower-case, split on the single space and keep
    the pieces holding at least one Unicode letter or digit.  Pieces are
    tested but not cleaned, so ``the,`` and ``the`` stay different words.
``alnum``
    Split on runs of ASCII whitespace, delete every character outside
    A-Z, a-z and 0-9 from each piece and drop the pieces that end up empty
    (``café`` becomes ``caf``).
``boundary``
    Cut wherever a word character (Unicode letter, decimal digit or
    underscore) meets another character; whitespace touching a cut is
    dropped, and so are empty pieces.  Punctuation runs become tokens and
    may keep inner spaces: ``"a , ; b"`` gives ``a``, ``", ;"``, ``b``.

All functions return an ``array<string>`` column, empty for null input, so
one ``explode`` turns a line table into a token table inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("space", "lower", "alnum", "boundary")

# Word characters of the boundary rule, spelled out so that the rule does
# not depend on the JVM's definition of \b.
_WORD = r"\p{L}\p{Nd}_"
BOUNDARY_SPLIT = (
    r"[ \t\n\x0B\f\r]*(?:(?<=[" + _WORD + r"])(?=[^" + _WORD + r"])"
    r"|(?<=[^" + _WORD + r"])(?=[" + _WORD + r"]))[ \t\n\x0B\f\r]*"
)
# Runs of the whitespace characters the alnum rule splits on.
ASCII_SPACE_RUN = r"[ \t\n\r\f]+"
# Characters removed by the alnum rule.
NOT_ASCII_ALNUM = r"[^A-Za-z0-9]"
# Outer whitespace removed by the lower rule: the characters Python's
# str.isspace() accepts (ASCII controls 9-13 and 28-31, space, NEL, NBSP
# and the Unicode space separators).
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_SPACE = "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
# A word of the lower rule holds at least one Unicode letter or digit.
HAS_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def _null_safe(line: Column, tokens: Column) -> Column:
    return F.when(line.isNull(), F.array().cast("array<string>")).otherwise(tokens)


def space_tokens(line: Column) -> Column:
    """Split on U+0020 only; empty pieces are words."""
    return _null_safe(line, F.split(line, " ", -1))


def lower_tokens(line: Column) -> Column:
    """Trim, lower-case, split on U+0020, keep pieces with a letter or digit."""
    pieces = F.split(F.lower(F.regexp_replace(line, OUTER_SPACE, "")), " ", -1)
    return _null_safe(line, F.filter(pieces, lambda w: w.rlike(HAS_LETTER_OR_DIGIT)))


def alnum_tokens(line: Column) -> Column:
    """Split on ASCII whitespace runs, delete non-alphanumerics, drop empties."""
    pieces = F.split(line, ASCII_SPACE_RUN, -1)
    cleaned = F.transform(pieces, lambda w: F.regexp_replace(w, NOT_ASCII_ALNUM, ""))
    return _null_safe(line, F.filter(cleaned, lambda w: w != ""))


def boundary_tokens(line: Column) -> Column:
    """Cut at word/non-word meetings, drop whitespace at cuts and empties."""
    pieces = F.split(line, BOUNDARY_SPLIT, -1)
    return _null_safe(line, F.filter(pieces, lambda w: w != ""))


def tokens(line: Column, mode: str) -> Column:
    """Token array of ``line`` under one of :data:`MODES`."""
    if mode == "space":
        return space_tokens(line)
    if mode == "lower":
        return lower_tokens(line)
    if mode == "alnum":
        return alnum_tokens(line)
    if mode == "boundary":
        return boundary_tokens(line)
    raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {MODES}")


def adjacent_pairs(words: Column) -> Column:
    """``array<struct<w1, w2>>`` of consecutive elements of an array.

    Built from two shifted slices zipped together, so no window and no
    shuffle are needed; arrays shorter than two give an empty array.
    """
    n = F.size(words)
    left = F.slice(words, F.lit(1), F.greatest(n - 1, F.lit(0)))
    right = F.slice(words, F.lit(2), F.greatest(n - 1, F.lit(0)))
    return F.when(n < 2, F.array().cast("array<struct<w1:string,w2:string>>")).otherwise(
        F.arrays_zip(left.alias("w1"), right.alias("w2"))
    )
