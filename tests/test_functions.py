"""Column expressions: lenient parsing, buckets, labels, exact percentages, tail probabilities."""

import math

import pytest

from churnlens.functions.columns import effect_magnitude, lenient_double, pct_1dp, tenure_bucket, tenure_cohort


def _one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_lenient_double(spark):
    cases = {"": None, " ": None, "NaN": None, "n/a": None, "inf": None, "1d": None, "1,000": None,
             None: None, " 1.5 ": 1.5, "1e3": 1000.0, "1.0000e+03": 1000.0, "-2": -2.0, "\t7.25\n": 7.25,
             "+3.5E-1": 0.35, ".5": None, "5.": None}
    df = _one_col(spark, list(cases), "string").select("v", lenient_double("v").alias("x"))
    got = {r["v"]: r["x"] for r in df.collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
        assert not (isinstance(got[text], float) and math.isnan(got[text]))


def test_tenure_buckets_and_cohorts(spark):
    tenures = [-1, 0, 12, 13, 24, 25, 48, 49, 72, None]
    df = _one_col(spark, tenures, "int").select("v", tenure_bucket("v").alias("b"), tenure_cohort("v").alias("c"))
    got = {r["v"]: (r["b"], r["c"]) for r in df.collect()}
    assert [got[t][0] for t in tenures] == [None, "0-1yr", "0-1yr", "1-2yr", "1-2yr", "2-4yr", "2-4yr", "4yr+",
                                           "4yr+", None]
    assert [got[t][1] for t in tenures] == ["0-12 months", "0-12 months", "0-12 months", "13-24 months",
                                           "13-24 months", "25-48 months", "25-48 months", "49+ months",
                                           "49+ months", "49+ months"]


def test_effect_labels(spark):
    values = [0.05, 0.1, 0.15, 0.3, 0.35, 0.5, 0.6, -0.6, -0.05]
    got = [r[0] for r in _one_col(spark, values, "double").select(effect_magnitude("v")).collect()]
    assert got == ["negligible", "small", "small", "moderate", "moderate", "large", "large", "large", "negligible"]


def test_pct_rounds_half_up_exactly(spark):
    rows = [(1, 8, 12.5), (1, 16, 6.3), (1, 3, 33.3), (2, 3, 66.7), (0, 5, 0.0), (5, 5, 100.0), (1, 0, None),
            (3, 2000, 0.2), (1, 2000, 0.1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "n long, d long").select(pct_1dp("n", "d"))
    assert [r[0] for r in df.collect()] == [e for _, _, e in rows]


def _chi2_sf_reference(x, k):
    """Upper tail of chi-square by the exact recurrence Q(a+1, y) = Q(a, y) + y^a e^-y / Gamma(a+1)."""
    y = x / 2.0
    if k % 2 == 0:
        a, q = 1.0, math.exp(-y)
    else:
        a, q = 0.5, math.erfc(math.sqrt(y))
    while a < k / 2.0:
        q += math.exp(a * math.log(y) - y - math.lgamma(a + 1))
        a += 1
    return q
