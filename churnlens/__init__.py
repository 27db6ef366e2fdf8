"""Customer-retention analytics on Spark.

Loads and normalizes subscriber data, audits its quality, reports on churn by
segment, cohort and revenue, screens churn drivers with chi-square and Welch
tests, derives model features, trains and evaluates churn classifiers, scores
subscribers for a dashboard, and keeps the subscriber feed current as a stream.
Every operator is a function from DataFrames to DataFrames; the work runs as
Spark SQL plans and MLlib jobs.
"""

__version__ = "0.1.0"
