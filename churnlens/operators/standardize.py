"""Repair feed records: one spelling per key and category, amounts as numbers."""

from __future__ import annotations

from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import lenient_double
from churnlens.operators.feed import distinct_records
from churnlens.schema import CATEGORY_LEVELS, FEED_DELIVERY_COLUMNS, KEY, RAW_COLUMNS

# Whole digits grouped in threes by commas, as in 1,234.50.
GROUPED_NUMBER = r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"


def trim_unicode(column: str) -> Column:
    """The text without Unicode white space at both ends."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")


def known_level(column: str) -> Column:
    """The attribute's level that equals the trimmed text, ASCII case aside, else NULL."""
    levels = F.create_map(*[F.lit(v) for v in chain.from_iterable((x.lower(), x) for x in CATEGORY_LEVELS[column])])
    return F.try_element_at(levels, F.translate(trim_unicode(column), ascii_uppercase, ascii_lowercase))


def amount(column: str) -> Column:
    """The text as a finite number, grouping commas removed, else NULL."""
    text = F.when(F.col(column).rlike(GROUPED_NUMBER), F.translate(column, ",", "")).otherwise(F.col(column))
    number = lenient_double(text)
    return F.when(F.abs(number) < float("inf"), number)


def standardize(feed: DataFrame) -> DataFrame:
    """One clean, typed row per distinct record; `unreadable` names the attributes whose value was lost."""
    clean = {c: known_level(c) for c in CATEGORY_LEVELS}
    clean[KEY] = F.translate(trim_unicode(KEY), ascii_lowercase, ascii_uppercase)
    clean["SeniorCitizen"] = F.when(F.col("SeniorCitizen").isin(0, 1), F.col("SeniorCitizen"))
    clean["tenure"] = F.when(F.col("tenure").between(0, 72), F.col("tenure"))
    clean["MonthlyCharges"] = F.when(~F.isnan("MonthlyCharges") & (F.col("MonthlyCharges") > 0), F.col("MonthlyCharges"))
    clean["TotalCharges"] = amount("TotalCharges")
    lost = [F.when((trim_unicode(c) != "") & clean[c].isNull(), F.lit(c)) for c in RAW_COLUMNS if c != KEY]
    delivery = [c for c in FEED_DELIVERY_COLUMNS if c != "record_id"]
    return distinct_records(feed).select(
        "record_id", *[clean[c].alias(c) for c in RAW_COLUMNS], *delivery,
        F.filter(F.array(*lost), lambda c: c.isNotNull()).alias("unreadable"))
