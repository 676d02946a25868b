"""Per-posting expressions: the AI flag, era label, score bands and measure conformance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstar.functions.text import text_key

# Fact measure columns: (input column, output column, decimal places, target type).
MEASURES = [
    ("ai_intensity_score", "ai_intensity_score", 2, "decimal(10,2)"),
    ("salary_usd", "salary_usd", 0, "int"),
    ("salary_change_vs_prev_year_percent", "salary_change_vs_prev_year_percent", 4, "decimal(10,4)"),
    ("automation_risk_score", "ai_job_displacement_risk_score", 4, "decimal(10,4)"),
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ai_mentioned_flag(col: Column | str = "ai_mentioned") -> Column:
    """1 when the text is 'true' under the collation or reads as the number 1, else 0.

    NULL, empty text, 'yes', 't', '2' and junk such as '1abc' give 0; never fails.
    """
    c = _c(col)
    is_true = F.coalesce(text_key(c) == F.lit("true"), F.lit(False))
    # A plain number only: a cast alone would also take forms such as 1d or 0x1p0.
    number = F.when(F.trim(c).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), F.trim(c))
    is_one = F.coalesce(number.try_cast("double") == F.lit(1.0), F.lit(False))
    return F.when(is_true | is_one, F.lit(1)).otherwise(F.lit(0)).cast("int")


def ai_period(year: Column | str = "posting_year") -> Column:
    """AI era of a posting year: Pre-AI 2010-2015, Early AI 2016-2021, Modern AI after."""
    y = _c(year)
    return (
        F.when(y.between(2010, 2015), F.lit("Pre-AI"))
        .when(y.between(2016, 2021), F.lit("Early AI"))
        .otherwise(F.lit("Modern AI"))
    )


def rounded_intensity(col: Column | str = "ai_intensity_score") -> Column:
    """Intensity rounded half away from zero to two places (decimal rounding)."""
    return F.round(_c(col), 2)


def intensity_level(col: Column | str = "ai_intensity_score") -> Column:
    """Low up to 0.20, Medium up to 0.65, else High, on the score rounded to 2 places.

    A NULL score falls through to High, as the warehouse's banding does.
    """
    r = rounded_intensity(col)
    return (
        F.when(r <= F.lit(0.20).cast("decimal(3,2)"), F.lit("Low"))
        .when(r <= F.lit(0.65).cast("decimal(3,2)"), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def risk_level(col: Column | str = "automation_risk_score") -> Column:
    """High Risk from 0.70, Medium Risk from 0.40, else Low Risk, on the unrounded score.

    A NULL score falls through to Low Risk.
    """
    s = _c(col)
    return (
        F.when(s >= F.lit(0.70).cast("decimal(3,2)"), F.lit("High Risk"))
        .when(s >= F.lit(0.40).cast("decimal(3,2)"), F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def conform(col: Column | str, places: int, target: str) -> Column:
    """Round half away from zero to ``places`` and convert; NULL when it does not fit."""
    return F.round(_c(col), places).try_cast(target)


def conform_measures() -> list[Column]:
    """The four fact measures, rounded and converted to their declared types."""
    return [conform(src, p, t).alias(out) for src, out, p, t in MEASURES]


def fits_all() -> Column:
    """True when every non-NULL measure fits its declared type after rounding."""
    ok = F.lit(True)
    for src, _, p, t in MEASURES:
        ok = ok & (F.col(src).isNull() | conform(src, p, t).isNotNull())
    return ok


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
