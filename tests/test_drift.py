"""Drift tests between the feed and the stored tables."""
from churnlens.plans import upkeep


def test_one_row_per_attribute(spark, sf001):
    assert upkeep.attribute_drift_screen(spark, sf001).select("feature").distinct().count() == 20
