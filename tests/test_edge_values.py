"""Values that used to break an operator: huge counts, constant columns, quotes, line breaks, empty keys."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from churnlens.operators.evaluation import roc_auc
from churnlens.operators.feed import approx_distinct_by_day
from churnlens.operators.validation import DECIMAL_PATTERN, KEY_PATTERN
from churnlens.sources.files import write_csv


def test_auc_of_billions_of_scores(spark, monkeypatch):
    counts = spark.createDataFrame([("m", 0.9, 3_000_000_000, 0), ("m", 0.1, 0, 5_000_000_000)],
                                   "model string, score double, pos bigint, neg bigint")
    monkeypatch.setattr("churnlens.operators.evaluation.score_counts", lambda scored: counts)
    assert roc_auc(counts).first()["roc_auc"] == pytest.approx(1.0)


def test_csv_quotes_are_doubled(spark, scratch_dir):
    text = 'Card "auto", new'
    write_csv(spark.createDataFrame([(text, 1)], "method string, n int"), f"{scratch_dir}/out", single_file=True)
    with open(glob.glob(f"{scratch_dir}/out/part-*")[0], newline="") as file:
        assert list(csv.reader(file)) == [["method", "n"], [text, "1"]]


def test_patterns_refuse_a_trailing_line_break(spark):
    row = spark.range(1).select(F.lit("1234-ABCDE\n").rlike(KEY_PATTERN), F.lit("12.5\n").rlike(DECIMAL_PATTERN),
                                F.lit("1234-ABCDE").rlike(KEY_PATTERN), F.lit("12.5").rlike(DECIMAL_PATTERN)).first()
    assert tuple(row) == (False, False, True, True)


def test_an_empty_key_counts_as_a_key(spark):
    feed = spark.sql("SELECT explode(array('', 'a')) AS customerID, timestamp'2026-01-01 10:00:00' AS as_of")
    assert approx_distinct_by_day(feed).first()["approx_subscribers"] == 2
