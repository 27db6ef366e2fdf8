"""Secret scans that read each distinct text once.

Every version of a text is addressed by the SHA-256 of its content. The ledger
holds one row per scanned blob and rule version with the spans found; a scan
reads only blobs that the ledger lacks for the current rules, and findings are
joined back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.workers import thrifty

LEDGER_SCHEMA = ("blob string, rules string, "
                 "findings array<struct<kind string, start int, end int>>")


@dataclass(frozen=True)
class SecretRule:
    """Matches of `pattern` count when group `group` has at least `least` characters.

    `hints` are lower-case strings, one of which any text with a match holds.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = ()


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               6, 2, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20, 0, ("akia",)),
    # Shorter runs can't match, so the pattern skips them itself.
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]  # changed rules scan every text again


def find_secrets(text: str, rules=RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then in the order of the rules."""
    lowered = text.lower()
    found = []
    for order, rule in enumerate(rules):
        if rule.hints and not any(hint in lowered for hint in rule.hints):
            continue
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                found.append((match.start(), order, match.end()))
    return [(rules[order].kind, start, end) for start, order, end in sorted(found)]


def _blob(text_col: str):
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
                   rules=RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows for the blobs of `versions` not yet scanned under this rule version.

    Append them to the ledger to have the next run skip them. Null texts count
    as empty. However many rows hold a text, it is read by the scan once.
    """
    blobs = versions.select(_blob(text_col).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if ledger is not None:
        known = ledger.filter(F.col("rules") == rules_version).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")

    def scan(batches):
        for pdf in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, rules)] for t in pdf["text"]]
            yield pd.DataFrame({"blob": pdf["blob"], "rules": rules_version, "findings": found})

    return blobs.dropDuplicates(["blob"]).mapInPandas(thrifty(scan), LEDGER_SCHEMA)


def findings_by_path(versions: DataFrame, ledger: DataFrame, path_col: str, text_col: str = "text",
                     rules_version: str = RULES_VERSION) -> DataFrame:
    """Rows (path, findings) for every row of `versions`; no findings is an empty array."""
    hits = (ledger.filter((F.col("rules") == rules_version) & (F.size("findings") > 0))
            .dropDuplicates(["blob"]).select("blob", "findings"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (versions.select(F.col(path_col), _blob(text_col).alias("blob")).join(hits, "blob", "left")
            .select(path_col, F.coalesce("findings", empty).alias("findings")))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """`docs` with every secret in the text replaced by `mark`; overlapping secrets share one mark.

    Spans are found and joined through the ledger of distinct texts. Texts
    without a secret, and nulls, stay as they are, as do all other columns.
    """
    hits = scan_new_blobs(docs, text_col).filter(F.size("findings") > 0).select(
        F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))
    merged = F.aggregate(
        "_findings",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, f: F.struct(
            F.when(f["start"] >= acc["at"],
                   F.concat(acc["out"], F.substring(F.col(text_col), acc["at"] + 1, f["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], f["end"]).alias("at")))
    clean = F.concat(merged["out"], F.substring(F.col(text_col), merged["at"] + 1, F.length(text_col)))
    return (docs.withColumn("_blob", _blob(text_col)).join(hits, "_blob", "left")
            .withColumn(text_col, F.when(F.col("_findings").isNull(), F.col(text_col)).otherwise(clean))
            .select(*docs.columns))
