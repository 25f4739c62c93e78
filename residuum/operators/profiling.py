"""Profile a table. The number of passes does not grow with the number of columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from residuum.functions import statistics
from residuum.functions.columns import column, count_non_null
from residuum.operators.histograms import equal_width_counts
from residuum.operators.ordering import head
from residuum.operators.quantiles import QUARTILES, estimate_quantiles, quantiles
from residuum.operators.shaping import (
    columns_of_type,
    drop_columns,
    unpivot_values,
    numeric_columns,
    aggregate_per_column,
    stack,
    union_all,
    union_labelled,
    exclude_column_names,
)
from residuum.sources.scratch import literal_table, materialize_summary

_BINNED_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def _percent(part: Column, total: Column) -> Column:
    return F.try_divide(100.0 * part, total)


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the table's shape."""
    dtypes = dict(df.dtypes)
    numeric_cols = numeric_columns(df)

    def build_info_exprs(name: str) -> list[Column]:
        return [
            F.lit(list(dtypes).index(name) + 1).alias("position"),
            F.lit(dtypes[name]).alias("data_type"),
            F.lit(name in numeric_cols).alias("is_numeric"),
            F.count(column(name)).alias("non_null"),
            F.count("*").alias("num_rows"),
        ]

    return aggregate_per_column(df, dtypes, build_info_exprs).withColumn(
        "num_columns", F.lit(len(dtypes))
    )


def missing_per_column(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Return the null count and null percentage of each non-key column."""
    return _missing_counts(column_info(drop_columns(df, keys)))


def _missing_counts(info_df: DataFrame) -> DataFrame:
    null_count = F.col("num_rows") - F.col("non_null")
    return info_df.select(
        "column_name",
        null_count.alias("num_rows_missing"),
        _percent(null_count, F.col("num_rows")).alias("percent_rows_missing"),
    )


def missing_per_row(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Count rows grouped by how many of their non-key columns are null."""
    non_key_cols = exclude_column_names(df.columns, keys)
    null_count = (len(non_key_cols) - count_non_null(non_key_cols)).alias(
        "num_cols_missing"
    )
    null_pct = _percent(F.col("num_cols_missing"), F.lit(len(non_key_cols))).alias(
        "percent_cols_missing"
    )
    counts_df = df.groupBy(null_count).agg(F.count("*").alias("num_rows"))
    return counts_df.select("num_cols_missing", null_pct, "num_rows")


def compute_min_max(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Return each column's min and max, as doubles for numeric columns and strings otherwise.

    The two sets are aggregated separately, as strings would force a slower aggregation on all
    columns.
    """
    numeric_cols = numeric_columns(df, keys)

    def build_min_max_exprs(name: str) -> list[Column]:
        aggregates = {"min": F.min(column(name)), "max": F.max(column(name))}
        output_types = [
            ("number", "double", name in numeric_cols),
            ("text", "string", name not in numeric_cols),
        ]
        return [
            (value if applies else F.lit(None))
            .cast(data_type)
            .alias(f"{agg_name}_{suffix}")
            for suffix, data_type, applies in output_types
            for agg_name, value in aggregates.items()
        ]

    non_numeric_cols = exclude_column_names(df.columns, [*keys, *numeric_cols])
    return union_all(
        aggregate_per_column(df, names, build_min_max_exprs)
        for names in (numeric_cols, non_numeric_cols)
        if names
    )


def describe(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    names = numeric_columns(df, keys)
    exprs = [column(name) for name in names]
    quartiles = quantiles(df, exprs, list(QUARTILES.values()))
    quartiles_df = literal_table(
        df.sparkSession,
        [(index, name, *quartiles[index]) for index, name in enumerate(names)],
        "place int, column_name string, q1 double, median double, q3 double",
    )
    value = F.col("value")
    moments_df = (
        unpivot_values(df, exprs)
        .groupBy("place")
        .agg(
            F.count(value).alias("n"),
            statistics.mean(value).alias("mean"),
            statistics.squared_deviations(value).alias("squares"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    std = statistics.sample_stddev(F.col("squares"), F.col("n")).alias("std")
    return (
        quartiles_df.join(moments_df, "place", "left")
        .fillna({"n": 0})
        .select("column_name", "n", "mean", std, "min_value", *QUARTILES, "max_value")
    )


def approximate_quantiles(
    df: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return the exact non-null count ``n`` and the ``estimate`` per column and probability."""
    results = estimate_quantiles(
        df, [column(name) for name in names], probabilities, rank_error
    )
    rows = [
        (name, probability, n, estimate)
        for name, (n, estimates) in zip(names, results)
        for probability, estimate in zip(probabilities, estimates)
    ]
    schema = "column_name string, probability double, n bigint, estimate double"
    return literal_table(df.sparkSession, rows, schema)


def count_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` per column and distinct non-null value, with values cast to strings."""
    string_exprs = [column(name).cast("string") for name in names]
    counts_df = (
        unpivot_values(df, string_exprs, data_type="string")
        .groupBy("place", "value")
        .count()
    )
    name = F.lit(list(names)).cast("array<string>")[F.col("place")]
    return counts_df.select(
        name.alias("column_name"), "value", F.col("count").alias("num_rows")
    )


def rank_values(counts_df: DataFrame) -> DataFrame:
    """Add ``frequency_rank`` to the result of :func:`count_values`; ties share a rank.

    Ranking the values themselves would send a whole column to one task. Only the distinct counts
    are ranked and broadcast, and n rows produce at most sqrt(2n) distinct counts.
    """
    keys = ["column_name", "num_rows"]
    running_count = F.sum("count").over(
        Window.partitionBy("column_name").orderBy(F.desc("num_rows"))
    )
    rank = (running_count - F.col("count") + 1).alias("frequency_rank")
    ranks_df = counts_df.groupBy(keys).count().select(*keys, rank)
    return counts_df.join(F.broadcast(ranks_df), keys).select(
        *counts_df.columns, "frequency_rank"
    )


@dataclass(frozen=True)
class TableProfile:
    """Preview rows and summary statistics for a table."""

    head: DataFrame
    columns: DataFrame
    numbers: DataFrame
    values: DataFrame
    bins: DataFrame
    missing_per_row: DataFrame

    @property
    def missing_per_column(self) -> DataFrame:
        return _missing_counts(self.columns)

    def report(self) -> DataFrame:
        """Return all metrics in long format: ``section``, ``column_name``, ``item``, ``value``."""
        shape_df = self.columns.where("position = 1").withColumn(
            "column_name", F.lit("*")
        )
        null_count_sql = "num_rows - non_null"
        null_metrics = {
            "present": "non_null",
            "missing": null_count_sql,
            "percent_missing": f"try_divide(100D * ({null_count_sql}), num_rows)",
        }
        summary_metrics = {
            "count": "n",
            "mean": "mean",
            "std": "std",
            "min": "min_value",
            "25%": "q1",
            "50%": "median",
            "75%": "q3",
            "max": "max_value",
        }
        sections = {
            "shape": _unpivot_metrics(
                shape_df, {"rows": "num_rows", "columns": "num_columns"}
            ),
            "nulls": _unpivot_metrics(self.columns, null_metrics),
            "row_nulls": self.missing_per_row.select(
                F.lit("*"), "num_cols_missing", "num_rows"
            ),
            "describe": _unpivot_metrics(self.numbers, summary_metrics),
            "values": self.values,
            "bins": self.bins.select("column_name", "bin", "num_rows"),
        }
        cast_exprs = ("column_name", "string(item) AS item", "double(value) AS value")
        aligned_sections = {
            name: section_df.toDF("column_name", "item", "value").selectExpr(
                *cast_exprs
            )
            for name, section_df in sections.items()
        }
        return union_labelled("section", aligned_sections)


def _unpivot_metrics(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    rows = {
        item: [F.expr(f"double({expr}) AS value")] for item, expr in metrics.items()
    }
    return df.select("column_name", stack("item", rows))


def profile_table(
    df: DataFrame, keys: Sequence[str], head_rows: int = 3
) -> TableProfile:
    """Profile a table, which should be cheap to rescan. ``keys`` only order the preview rows.

    Numeric, date and timestamp columns get ten-bin histograms; all others get value counts.
    """
    non_key_df = drop_columns(df, keys)
    binned_cols = columns_of_type(non_key_df, _BINNED_TYPES)
    return TableProfile(
        head=head(df, [column(key) for key in keys], head_rows),
        columns=materialize_summary(column_info(non_key_df)),
        numbers=describe(non_key_df),
        values=count_values(
            non_key_df, exclude_column_names(non_key_df.columns, binned_cols)
        ),
        bins=equal_width_counts(non_key_df, binned_cols, closed="right"),
        missing_per_row=missing_per_row(non_key_df),
    )
