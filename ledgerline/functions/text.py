"""Tokens and character statistics of text lines.

Tokens follow the classic split on a single space: trailing spaces are
dropped first, leading and doubled spaces leave empty tokens, tabs are
ordinary characters. An empty line has one empty token and a line of spaces
has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: ColumnOrName = "line") -> Column:
    """array<string> of the line's space-separated tokens (see module doc)."""
    line = _col(line)
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def token_count(line: ColumnOrName = "line") -> Column:
    """Number of tokens of the line, counted from its spaces without building the array.

    Equal to ``size(tokens(line))``: one more than the spaces left after
    dropping trailing ones, one for an empty line and none for a line of spaces.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return F.when(line == "", 1).when(trimmed == "", 0).otherwise(spaces + 1)


def non_space_length(line: ColumnOrName = "line") -> Column:
    """Code points other than U+0020; tabs, punctuation and emoji count."""
    return F.length(F.replace(_col(line), F.lit(" "), F.lit("")))


def ascii_digit_count(line: ColumnOrName = "line") -> Column:
    """Number of characters 0-9; other scripts' digits do not count."""
    line = _col(line)
    return F.length(line) - F.length(F.translate(line, "0123456789", ""))


def is_blank(line: ColumnOrName = "line") -> Column:
    """True for an empty line or one of U+0020 spaces only."""
    return F.rtrim(_col(line)) == ""


def words_of_length(token_array: Column, length: int, exclude: Sequence[str] = ()) -> Column:
    """The tokens of exactly ``length`` code points that are not in ``exclude``.

    The exclusion is exact and case-sensitive.
    """
    excluded = list(exclude)

    def keep(t: Column) -> Column:
        cond = F.length(t) == length
        if excluded:
            cond = cond & ~t.isin(excluded)
        return cond

    return F.filter(token_array, keep)
