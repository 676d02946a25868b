"""Text comparison under the warehouse collation.

Dimension values, job ids and adoption stages compare ignoring case, accents
and trailing spaces (Unicode collation at primary strength). Spark's
``UNICODE_CI_AI_RTRIM`` collation gives exactly that, and its joins hash on
the collation key, so a collated column can be grouped, joined and sorted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_COLLATION = "UNICODE_CI_AI_RTRIM"


def text_key(col: Column | str) -> Column:
    """The column as a collated string: equal when case, accents and trailing spaces differ."""
    return F.collate(F.col(col) if isinstance(col, str) else col, TEXT_COLLATION)


def first_word(col: Column | str) -> Column:
    """Text before the first space, punctuation kept, or the whole text without a space.

    Must be applied to the plain (uncollated) column: under a case- and
    accent-insensitive collation the search for the space character is not
    a byte search and gives different results.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)
