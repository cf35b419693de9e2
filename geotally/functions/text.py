"""Text measures and tokenisation.

A token is a piece of the lower-cased text split at every single space.
Repeated spaces give empty tokens and the empty text gives one empty token;
punctuation, hashtags and entities stay part of their token. Spark's
``lower`` applies full Unicode rules (final sigma, dotted capital I), the
same as Python 3's ``str.lower``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: ColumnOrName) -> Column:
    """A missing string counts as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def pieces(c: ColumnOrName) -> Column:
    """The text split at every single space, empty pieces kept."""
    return F.split(blank_if_null(c), " ", -1)


def tokens(c: ColumnOrName) -> Column:
    """Lower-cased tokens of a text, in order, repeats and empty tokens kept."""
    return F.split(F.lower(blank_if_null(c)), " ", -1)


def word_set(c: ColumnOrName) -> Column:
    """Distinct lower-cased tokens of a text (the empty token included)."""
    return F.array_distinct(tokens(c))


def char_count(c: ColumnOrName) -> Column:
    """Length of a text in Unicode code points; a missing text has 0."""
    return F.length(blank_if_null(c))


def piece_count(c: ColumnOrName) -> Column:
    """Number of pieces when a text is split at every single space."""
    return F.size(pieces(c))
