"""CSV exports with a header; missing values are written as empty fields."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write `df` as CSV with a header, replacing `path`.

    `single_file` gathers the rows into one part file; use it only for small
    results such as a 19-row summary. Large exports stay split into parts.
    """
    out = df.coalesce(1) if single_file else df
    # Spark trims white space on CSV write by default; values such as ' Yes' must survive.
    (out.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
