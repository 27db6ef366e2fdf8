"""Results of a stream's batches as a table that few files hold, however many batches there were.

Each batch writes a folder of its own. As soon as FEW folders of one level stand
in the index, they are merged into one of the next level, so a reader opens some
FEW folders a level, and a row is written again once a level. The index is a
small file replaced in one step. Merged folders stay on disk unread.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.store import path_exists, read_line, write_line

FEW = 8
_INDEX = "_INDEX"


class BatchLog:
    """A folder of batch results.

    `merge` may reduce the rows of several batches to fewer that say the same,
    such as the newest one per key.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge

    def folders(self) -> list[tuple[int, str]]:
        """(level, name) of the folders that hold the table, the oldest first."""
        index = f"{self.root}/{_INDEX}"
        if not path_exists(self.spark, index):
            return []
        return [tuple(entry) for entry in json.loads(read_line(self.spark, index))]

    def _keep(self, folders: list[tuple[int, str]]) -> None:
        write_line(self.spark, f"{self.root}/{_INDEX}", json.dumps(folders))

    def read(self, but: str | None = None) -> DataFrame | None:
        """The rows of all batches but the named one; None if there are no batches."""
        names = [name for _, name in self.folders() if name != but]
        return self.spark.read.parquet(*[f"{self.root}/{name}" for name in names]) if names else None

    def append(self, rows: DataFrame, name: str) -> None:
        """Write a batch's rows; a batch that is repeated after a failure replaces what it wrote before."""
        self._merge_levels(but=name)
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}")
        folders = self.folders()
        if (0, name) not in folders:
            self._keep([*folders, (0, name)])

    def _merge_levels(self, but: str) -> None:
        """Merge full levels. Only the latest batch can be repeated, so it is left out."""
        folders, level = self.folders(), 0
        while any(found >= level for found, _ in folders):
            full = [entry for entry in folders if entry[0] == level and entry[1] != but]
            if len(full) >= FEW:
                name = f"level-{level + 1}-{full[-1][1]}"
                rows = self.spark.read.parquet(*[f"{self.root}/{part}" for _, part in full])
                self.merge(rows).write.mode("overwrite").parquet(f"{self.root}/{name}")
                place = folders.index(full[0])
                folders = [entry for entry in folders if entry not in full]
                folders.insert(place, (level + 1, name))
                self._keep(folders)
            level += 1
