"""Scalar column expressions: parsing, bucketing, flags, labels and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, after trimming.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def lenient_double(c) -> Column:
    """Parse text as a number; blank or malformed text gives NULL, never NaN.

    Accepts an optional sign, digits, an optional fraction and an optional
    exponent, around any white space. Text such as 'NaN', 'inf', '1d' or
    '1,000' is malformed.
    """
    text = strip_ws(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_exactly(c, value: str) -> Column:
    """True when the column equals `value` exactly; NULL gives false."""
    return F.coalesce(col_(c) == F.lit(value), F.lit(False))


def flag(c, value: str) -> Column:
    """1 when the column equals `value` exactly, else 0 (NULL gives 0)."""
    return is_exactly(c, value).cast("int")


def tenure_cohort(c="tenure") -> Column:
    """Report cohorts: negatives join the first, NULL joins the last."""
    t = col_(c)
    return (F.when(t <= 12, "0-12 months").when(t <= 24, "13-24 months")
            .when(t <= 48, "25-48 months").otherwise("49+ months"))


# Report cohorts in display order.
TENURE_COHORTS = ["0-12 months", "13-24 months", "25-48 months", "49+ months"]


def tenure_bucket(c="tenure") -> Column:
    """Model buckets (-1, 12], (12, 24], (24, 48], above 48; NULL or negative gives NULL."""
    t = col_(c)
    return (F.when(t < 0, None).when(t <= 12, "0-1yr").when(t <= 24, "1-2yr")
            .when(t <= 48, "2-4yr").when(t > 48, "4yr+"))


TENURE_BUCKETS = ["0-1yr", "1-2yr", "2-4yr", "4yr+"]


def effect_magnitude(c) -> Column:
    """Label an effect size by its absolute value: <0.1, <0.3, <0.5, else large."""
    a = F.abs(col_(c))
    return (F.when(a < 0.1, "negligible").when(a < 0.3, "small")
            .when(a < 0.5, "moderate").otherwise("large"))


def pct_1dp(numerator, denominator) -> Column:
    """100 * n / d rounded half away from zero to one decimal, exactly.

    Integer arithmetic avoids the binary-fraction error of rounding a double
    quotient. Defined for n >= 0 and d > 0; NULL when d is 0.
    """
    n = col_(numerator).cast("long")
    d = col_(denominator).cast("long")
    a = n * 2000 + d
    b = d * 2
    tenths = (a - F.pmod(a, b)) / b
    return F.when(d > 0, tenths / 10)


def money_sum(c) -> Column:
    """Exact decimal sum of a money column; NULL values are ignored."""
    return F.sum(col_(c).try_cast("decimal(38,10)"))


def round_money(c) -> Column:
    """Round an exact decimal half away from zero to cents, as a double."""
    return F.round(col_(c), 2).cast("double")


def bround_double(c, scale: int) -> Column:
    """Round half to even, as the analysis exports do."""
    return F.bround(col_(c), scale)
