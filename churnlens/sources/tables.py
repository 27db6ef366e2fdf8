"""Read the subscriber tables and the flat export with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import RAW_SCHEMA, TABLE_SCHEMAS


class MissingInputError(FileNotFoundError):
    """An input table or file does not exist; the message names it."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of `tables_dir` under its declared schema.

    Declaring the schema skips inference and lets Spark prune columns and push
    filters into the Parquet scan.
    """
    path = table_path(tables_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"input table '{name}' not found at {path}") from exc


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the flat 21-column subscriber export from CSV with a header.

    TotalCharges stays text; the lenient cast turns it into a number.
    """
    try:
        return (spark.read.schema(RAW_SCHEMA)
                .option("header", True)
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    except AnalysisException as exc:
        raise MissingInputError(f"subscriber export not found at {path}") from exc


class Tables:
    """The five subscriber tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
