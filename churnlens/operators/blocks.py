"""Training rows packed into blocks of NumPy arrays, so that repeated passes over them cost little.

A row keeps its numbers and, per text column, the place of its level. The one-hot
entries of the design are only filled in where they are needed, a block at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from churnlens.operators.encoding import PLACES, NUMBERS, DesignSpec, short_stage

# Tasks run functions and classes of this module; pickled by value they need no package on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "part int, number int, numbers binary, places binary, label binary"


class Shape:
    """How many numbers a row has, and how many kept levels each text column."""

    def __init__(self, numbers: int, levels: list[int]):
        self.numbers, self.levels = numbers, levels
        self.size = self.numbers + sum(self.levels)
        self.kind = np.min_scalar_type(max(self.levels, default=0))
        self.before = self.numbers + np.cumsum([0, *self.levels[:-1]]) - 1  # the entry before each column's first

    @classmethod
    def of(cls, spec: DesignSpec) -> Shape:
        return cls(len(spec.numerics), [len(spec.levels[c]) for c in spec.categoricals])

    def unpack(self, block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers, places and labels of a block."""
        return (np.frombuffer(block.numbers).reshape(-1, self.numbers),
                np.frombuffer(block.places, self.kind).reshape(-1, len(self.levels)), np.frombuffer(block.label, np.uint8))

    def expand(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The design entries of rows, in the type of `numbers`."""
        x = np.zeros((len(numbers), self.size), numbers.dtype)
        x[:, :self.numbers] = numbers
        rows, columns = np.nonzero(places)
        x[rows, self.before[columns] + places[rows, columns]] = 1
        return x

    # Sums over the levels' entries, which are 0 or 1, need no such entries. `places` has a row per text column here.

    def level_values(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per row the sum of the `values` of its levels."""
        total = np.zeros(places.shape[1])
        for own, place in zip(self._columns(values), places):
            total += np.concatenate([[0.0], own])[place]
        return total

    def level_sums(self, places: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The summed weight of the rows of each level."""
        return np.concatenate([np.zeros(0), *(np.bincount(place, weight, n + 1)[1:] for n, place in zip(self.levels, places))])

    def level_pairs(self, places: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The summed weight of the rows that have both of two levels, for all pairs of levels."""
        pairs = np.diag(self.level_sums(places, weight))
        spans = self._columns(np.arange(self.size - self.numbers))
        for i, one in enumerate(spans):
            for j, other in enumerate(spans[:i]):
                size = len(one) + 1, len(other) + 1
                found = np.bincount(places[i] * size[1] + places[j], weight, size[0] * size[1]).reshape(size)[1:, 1:]
                pairs[np.ix_(one, other)], pairs[np.ix_(other, one)] = found, found.T
        return pairs

    def _columns(self, entries: np.ndarray) -> list[np.ndarray]:
        """What belongs to each text column."""
        return np.split(entries, np.cumsum(self.levels)[:-1]) if self.levels else []


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def pack_rows(rows: DataFrame, spec: DesignSpec) -> DataFrame:
    """Feature rows with their `label` as blocks; `part` and `number` name a block."""
    shape = Shape.of(spec)

    def pack(batches):
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if batch.num_rows:
                numbers, places = (matrix(batch.column(i), n) for i, n in enumerate((shape.numbers, len(shape.levels))))
                label = batch.column(2).to_numpy(zero_copy_only=False)
                packed = [numbers.astype(float), places.astype(shape.kind), label.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                     *(pa.array([a.tobytes()], pa.binary()) for a in packed)],
                    ["part", "number", "numbers", "places", "label"])

    short = short_stage(spec).transform(rows).select(NUMBERS, PLACES, "label")
    return short.mapInArrow(pack, _SCHEMA)
