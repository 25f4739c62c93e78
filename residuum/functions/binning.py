"""Column expressions for binning values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Right-closed intervals between ascending edges. Out-of-range values map to null."""

    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"Bands need at least two ascending edges, got {self.edges}"
            )

    @property
    def labels(self) -> list[str]:
        """The band labels in order, formatted like ``(1000, 2000]``."""
        return [f"({low}, {high}]" for low, high in pairwise(self.edges)]

    def number(self, value: Column) -> Column:
        """Return the zero-based index of the band containing ``value``."""
        return self._choose(value, range(len(self.labels)))

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``."""
        return self._choose(value, self.labels)

    def _choose(self, value: Column, band_values: Sequence[object]) -> Column:
        case_expr = F.when(value <= self.edges[0], None)
        for upper_edge, band_value in zip(self.edges[1:], band_values, strict=True):
            case_expr = case_expr.when(value <= upper_edge, band_value)
        return case_expr


def grid_bin(value: Column, low: float | None, high: float | None, bins: int) -> Column:
    """Return the equal-width bin index of ``value`` in [low, high], or 0 if ``low == high``."""
    bin_index = (
        F.lit(0) if low == high else F.floor(float(bins) * (value - low) / (high - low))
    )
    return F.when(value.isNotNull(), F.least(bin_index, F.lit(bins - 1)).cast("int"))


def round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round ``value`` to ``bits`` significant bits using Veltkamp splitting.

    The rounding is monotonic and does not depend on the value range, so it can bucket a column
    in a single pass.
    """
    clamped = F.greatest(F.least(value, F.lit(1e290)), F.lit(-1e290))
    scaled = clamped * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)
