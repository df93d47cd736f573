"""A Bloom filter for prefiltering arrays of hashes inside tasks, before an exact join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

# With more hashes than cells, more false positives reach the join. There are no false negatives.
_MOST_CELLS = 2**20

# Each hash sets four bits in one cell. Its low bits select the bits, and its high bits the cell.
_CELL_SHIFT = 24
_BIT_SHIFTS = range(0, _CELL_SHIFT, 6)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter that matches every inserted hash, with few false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "Sieve":
        """Build a filter from a materialised table with one column of well-mixed 64-bit hashes."""
        cells = np.zeros(min(hashes.count() + 1, _MOST_CELLS), np.int64)
        cell_index = pmod(shiftright("value", _CELL_SHIFT), lit(len(cells)))
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(value, {n}) & 63))" for n in _BIT_SHIFTS
        )
        cell_masks = (
            hashes.toDF("value").groupBy(cell_index).agg(bit_or(expr(mask))).toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def passes(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the values that the filter might contain."""
        indices = np.arange(len(values))
        cells = self.cells[(values >> _CELL_SHIFT) % len(self.cells)]
        for shift in _BIT_SHIFTS:
            matches = np.flatnonzero(cells >> (values >> shift & 63) & 1)
            indices = indices[matches]
            cells = cells[matches]
            values = values[matches]
        return indices
