"""Column expressions: text keys under the warehouse collation, flags, bands and type conformance."""

from jobstar.functions.measures import (
    ai_mentioned_flag,
    ai_period,
    conform_measures,
    fits_all,
    intensity_level,
    risk_level,
)
from jobstar.functions.text import TEXT_COLLATION, first_word, text_key

__all__ = [
    "TEXT_COLLATION",
    "ai_mentioned_flag",
    "ai_period",
    "conform_measures",
    "first_word",
    "fits_all",
    "intensity_level",
    "risk_level",
    "text_key",
]
