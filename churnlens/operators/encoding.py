"""Numeric design matrix: imputed numerics and drop-first one-hot columns.

Levels are learned once, from the whole table, with a single aggregation of
per-column distinct sets; everything after that is a saveable MLlib stage, so
a later batch (even a single unlabeled row) is encoded exactly as the
training data was, and an unseen level encodes as all zeros.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schema import MODEL_CATEGORICALS, MODEL_NUMERICS

NUMBERS, PLACES = "_numbers", "_places"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class DesignSpec:
    """Ordered design: numeric columns, then each text column's kept levels."""

    numerics: list[str]
    levels: dict[str, list[str]]
    categoricals: list[str]

    @property
    def names(self) -> list[str]:
        names = list(self.numerics)
        for c in self.categoricals:
            names += [f"{c}_{level}" for level in self.levels[c]]
        return names

    @property
    def size(self) -> int:
        return len(self.names)

    def numbers(self) -> list[str]:
        """SQL for each numeric entry; missing values count as 0."""
        casts = [f"CAST({_ident(c)} AS DOUBLE)" for c in self.numerics]
        return [f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 0.0D ELSE {x} END" for x in casts]

    def places(self) -> str:
        """SQL for an array: per text column the place of its value among the kept levels, from 1 on, or 0.

        One lookup serves all columns. With one for each, the generated code gets too long for the JVM to compile.
        """
        levels = [f"array({', '.join(map(_sql_string, self.levels[c]))})" if self.levels[c] else "CAST(array() AS ARRAY<STRING>)"
                  for c in self.categoricals]
        return (f"transform(array({', '.join(map(_ident, self.categoricals))}), (value, i) -> "
                f"CAST(COALESCE(array_position(array({', '.join(levels)})[i], value), 0) AS INT))")

    def expressions(self) -> list[str]:
        """SQL for each design entry, in order, as f_0, f_1, ..."""
        exprs = self.numbers()
        for c in self.categoricals:
            for level in self.levels[c]:
                exprs.append(f"CASE WHEN {_ident(c)} = {_sql_string(level)} THEN 1.0D ELSE 0.0D END")
        return [f"{e} AS f_{i}" for i, e in enumerate(exprs)]

    def to_json(self) -> str:
        return json.dumps({"numerics": self.numerics, "categoricals": self.categoricals,
                           "levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> "DesignSpec":
        d = json.loads(text)
        return cls(d["numerics"], d["levels"], d["categoricals"])


def fit_design(df: DataFrame, numerics: list[str] = MODEL_NUMERICS,
               categoricals: list[str] = MODEL_CATEGORICALS) -> DesignSpec:
    """Learn the sorted levels of each text column; the first level is dropped.

    One aggregation of per-column distinct sets; only the sets (one entry per
    distinct level) reach the driver.
    """
    row = df.agg(*[F.collect_set(c).alias(c) for c in categoricals]).first()
    levels = {c: sorted(v for v in row[c] if v is not None)[1:] for c in categoricals}
    return DesignSpec(list(numerics), levels, list(categoricals))


def encoder_stage(spec: DesignSpec, keep: list[str]) -> SQLTransformer:
    """A saveable stage that keeps `keep` columns (["*"] for all) and adds f_0 .. f_{p-1}."""
    kept = "*" if keep == ["*"] else ", ".join(_ident(c) for c in keep)
    return SQLTransformer(statement=f"SELECT {kept}, {', '.join(spec.expressions())} FROM __THIS__")


def short_stage(spec: DesignSpec) -> SQLTransformer:
    """A saveable stage that adds the design in short: its numbers, and each text column's place among its levels."""
    return SQLTransformer(statement=f"SELECT *, array({', '.join(spec.numbers())}) AS {NUMBERS}, "
                                    f"{spec.places()} AS {PLACES} FROM __THIS__")


def label_column(target: str = "Churn", positive: str = "Yes"):
    return F.coalesce(F.col(target) == positive, F.lit(False)).cast("int")


def design_matrix(df: DataFrame, spec: DesignSpec, key: str = "customerID",
                  target: str = "Churn") -> DataFrame:
    """(key, label, features array<double>) rows, one per input row."""
    labelled = df.withColumn("label", label_column(target))
    encoded = encoder_stage(spec, [key, "label"]).transform(labelled)
    return encoded.select(key, "label", F.array(*[F.col(f"f_{i}") for i in range(spec.size)])
                          .alias("features"))
