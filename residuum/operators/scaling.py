"""Scale columns using previously fitted parameters, usually from the training split.

MLlib's scalers operate on vectors, map constant columns to 0.5 and use the sample standard
deviation. These operate on plain columns, preserve nulls, map constant columns to 0 and use the
population standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import quoted, sql_double
from residuum.operators.histograms import Range, value_ranges
from residuum.operators.shaping import cast_to_doubles


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(x - offset) / scale``, without clipping.

    A column with no values at fit time has an offset of ``None`` and is transformed to null.
    """

    offsets: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def from_dict(cls, data: Mapping) -> Scaler:
        return cls(**data)

    @classmethod
    def identity(cls, names: Sequence[str]) -> Scaler:
        """Create a scaler that leaves values unchanged."""
        return cls(dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0))

    @classmethod
    def from_ranges(cls, ranges: Mapping[str, Range]) -> Scaler:
        """Create a scaler that maps each column's range to [0, 1]."""
        offsets = {name: low for name, (low, _) in ranges.items()}
        scales = {
            name: 1.0 if low == high else high - low
            for name, (low, high) in ranges.items()
        }
        return cls(offsets, scales)

    @property
    def columns(self) -> list[str]:
        return list(self.offsets)

    def select(self, names: Sequence[str]) -> Scaler:
        """Return a scaler restricted to the given columns."""
        return Scaler(
            {n: self.offsets[n] for n in names}, {n: self.scales[n] for n in names}
        )

    def operand_sql(self, name: str) -> str:
        """Return SQL for a scaled column with null replaced by NaN, for use in long expressions.

        NaN propagates through arithmetic without the per-operator null checks that would make the
        generated code too large for the JVM to compile.
        """
        return f"coalesce({self._scaled_sql(name)}, double('NaN'))"

    def _scaled_sql(self, name: str) -> str:
        offset = sql_double(self.offsets[name])
        scale = sql_double(self.scales[name])
        return f"({quoted(name)} - {offset}) / {scale}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns(
            {name: F.expr(self._scaled_sql(name)) for name in self.columns}
        )

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        unscaled_cols = {
            name: F.expr(
                f"{quoted(name)} * {sql_double(self.scales[name])} + {sql_double(offset)}"
            )
            for name, offset in self.offsets.items()
        }
        return df.withColumns(unscaled_cols)


def fit_min_max(df: DataFrame, names: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's minimum to 0 and its maximum to 1."""
    return Scaler.from_ranges(value_ranges(df, names))


def fit_standard(df: DataFrame, names: Sequence[str]) -> Scaler:
    """Fit a scaler that converts each column to z-scores."""
    double_cols = cast_to_doubles(df, names)
    [summaries] = df.agg(
        *(statistics.summarize(double_cols[name]) for name in names)
    ).collect()
    offsets = {name: summary.mean for name, summary in zip(names, summaries)}
    scales = {
        n: (s.squares / s.n) ** 0.5 if s.squares else 1.0
        for n, s in zip(names, summaries)
    }
    return Scaler(offsets, scales)
