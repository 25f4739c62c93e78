"""Drop sparse rows and columns, and impute the remaining missing values.

Key columns, passed as ``keys``, are always retained and never count towards a threshold.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import column, count_non_null, quoted
from residuum.operators.quantiles import medians
from residuum.operators.shaping import exclude_column_names
from residuum.sources.scratch import materialize

_FLAGS_PER_LONG = 63


def required_count(threshold: float, total: int) -> int:
    """Return the minimum non-null count, ``threshold * total`` rounded half to even."""
    return round(threshold * total)


def _non_null_counts(conditions: Iterable[str]) -> Column:
    """Build an array aggregate of the total row count followed by the count for each condition."""
    return F.expr(
        f"array({', '.join(['count(*)', *(f'count_if({c})' for c in conditions)])})"
    )


def _select_dense_columns(
    names: Sequence[str], counts: Sequence[int], threshold: float
) -> list[str]:
    total, *non_null = counts
    return [
        name
        for name, n in zip(names, non_null)
        if n >= required_count(threshold, total)
    ]


def find_non_empty_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns in ``names`` that have at least one non-null value."""
    [counts] = df.agg(*(F.count(column(name)) for name in names)).collect()
    return [name for name, count in zip(names, counts) if count]


def drop_sparse_columns(
    df: DataFrame, threshold: float, keys: Collection[str] = ()
) -> DataFrame:
    """Keep the columns whose fraction of non-null values is at least ``threshold``."""
    names = exclude_column_names(df.columns, keys)
    [(counts,)] = df.agg(
        _non_null_counts(f"{quoted(name)} IS NOT NULL" for name in names)
    ).collect()
    cols_to_keep = {*keys, *_select_dense_columns(names, counts, threshold)}
    return df.selectExpr(*(quoted(name) for name in df.columns if name in cols_to_keep))


def drop_sparse_rows(
    df: DataFrame, threshold: float, keys: Collection[str] = ()
) -> DataFrame:
    """Keep the rows whose fraction of non-null values is at least ``threshold``."""
    value_cols = exclude_column_names(df.columns, keys)
    return df.where(
        count_non_null(value_cols) >= required_count(threshold, len(value_cols))
    )


def drop_sparse(
    df: DataFrame,
    column_share: float = 0.5,
    row_share: float = 0.7,
    keys: Collection[str] = (),
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    return drop_sparse_rows(
        drop_sparse_columns(df, column_share, keys), row_share, keys
    )


def fit_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median, for use with :func:`fill_missing` on any table."""
    return dict(zip(names, medians(df, [column(name) for name in names])))


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column values. Unlike ``fillna``, never truncates a fill value."""
    return df.withColumns(
        {name: F.coalesce(column(name), F.lit(v)) for name, v in fill_values.items()}
    )


@dataclass(frozen=True)
class PresenceFlags:
    """A per-row bitmask of non-null flags, with one bit per column packed into longs.

    Missing-value rules check every column, while an analysis needs only a few. Replacing the rest
    with the bitmask means a wide table is scanned once and only narrow rows are shuffled,
    materialized and read back.
    """

    names: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the bitmask columns."""
        return list(self._words())

    def add_to(self, df: DataFrame) -> DataFrame:
        """Set the bits for the columns in ``df``, preserving any bits set before a join."""
        input_cols, words = df.columns, {}
        for word, bits in self._words().items():
            flags = [
                f"if({quoted(n)} IS NULL, 0, {bits[n]}L)"
                for n in bits
                if n in input_cols
            ]
            words[word] = F.expr(
                " | ".join([word if word in input_cols else "0L", *flags])
            )
        return df.withColumns(words)

    def count(self, names: Collection[str]) -> Column:
        """Count how many of the given columns are non-null in each row."""
        masks = {
            word: sum(bits.get(n, 0) for n in names)
            for word, bits in self._words().items()
        }
        return F.expr(
            " + ".join(f"bit_count({word} & {mask}L)" for word, mask in masks.items())
        )

    def store(
        self, df: DataFrame, count_filter: Column | None = None
    ) -> tuple[DataFrame, list[int]]:
        """Materialize flagged rows to a scratch table and return it with its non-null counts.

        The counts list holds the number of rows matching ``count_filter``, followed by each
        column's non-null count among those rows.
        """
        materialized_df = materialize(df)
        words = self._words().items()
        conditions = [
            f"{word} & {bits[name]}L > 0" for word, bits in words for name in bits
        ]
        filtered_df = (
            materialized_df
            if count_filter is None
            else materialized_df.where(count_filter)
        )
        [(counts,)] = filtered_df.agg(_non_null_counts(conditions)).collect()
        return materialized_df, counts

    def dense_columns(self, counts: Sequence[int], threshold: float) -> list[str]:
        """Return the columns whose non-null fraction in ``counts`` is at least ``threshold``."""
        return _select_dense_columns(self.names, counts, threshold)

    def _words(self) -> dict[str, dict[str, int]]:
        """Map each bitmask column to the columns it tracks and their bit values."""
        words: dict[str, dict[str, int]] = {}
        for index, name in enumerate(self.names):
            word, bit = divmod(index, _FLAGS_PER_LONG)
            words.setdefault(f"_present_{word}", {})[name] = 1 << bit
        return words
