"""Select, validate and reshape DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from residuum.functions.columns import column, quoted


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns with one of the given Spark types, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, exclude)


def exclude_column_names(
    available: Sequence[str], to_drop: Collection[str]
) -> list[str]:
    """Return the column names not in ``to_drop``, raising ``ValueError`` for unknown names."""
    unknown = [name for name in to_drop if name not in available]
    if unknown:
        raise ValueError(
            f"Cannot drop columns that the table lacks: {', '.join(unknown)}"
        )
    return [name for name in available if name not in to_drop]


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    return df.selectExpr(*map(quoted, exclude_column_names(df.columns, names)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, the only missing value that the other operators handle.

    Spark treats NaN as greater than any other number, so it is counted and satisfies ``x > 0``.
    """
    float_cols = columns_of_type(df, (FloatType, DoubleType))
    templates = {True: "if(isnan({0}), NULL, {0}) AS {0}", False: "{0}"}
    return df.selectExpr(
        *(templates[name in float_cols].format(quoted(name)) for name in df.columns)
    )


def cast_to_doubles(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """Cast columns to double, converting dates to epoch days and timestamps to epoch seconds."""
    date_cols = columns_of_type(df, DateType)
    timestamp_cols = columns_of_type(df, (TimestampType, TimestampNTZType))

    def to_castable(name: str) -> Column:
        if name in date_cols:
            return F.unix_date(column(name))
        return (
            column(name).cast("timestamp") if name in timestamp_cols else column(name)
        )

    return {name: to_castable(name).cast("double") for name in names}


def select_group_and_value(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Select two columns as ``group`` and ``value`` (cast to double), dropping null values."""
    selected_df = df.select(
        column(group_col).alias("group"),
        column(value_col).cast("double").alias("value"),
    )
    return selected_df.where("value IS NOT NULL")


def unpivot_values(
    df: DataFrame, values: Sequence[Column], *id_cols: Column, data_type: str = "double"
) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with its index in ``values`` as ``place``.

    Grouping by ``place`` then handles any number of expressions in one scan and a small aggregate.
    """
    # A non-outer explode would make Spark evaluate the array twice, once to check it is non-empty.
    exploded = F.posexplode_outer("_values").alias("place", "value")
    arrays_df = df.select(
        F.array(*values).cast(f"array<{data_type}>").alias("_values"), *id_cols
    )
    return arrays_df.select(exploded, "*").drop("_values").where("value IS NOT NULL")


def stack(label_col: str, rows: Mapping[object, Sequence[Column]]) -> Column:
    """Build a generator that emits one row per entry of ``rows``, with its key in ``label_col``."""
    return F.inline(_build_struct_array(label_col, rows))


def aggregate_each(
    df: DataFrame, label_col: str, aggregates: Mapping[object, Sequence[Column]]
) -> DataFrame:
    """Compute one row per entry of ``aggregates`` in a single scan, even if ``df`` is empty."""
    return df.agg(_build_struct_array(label_col, aggregates).alias("records")).select(
        F.inline("records")
    )


def aggregate_per_column(
    df: DataFrame, names: Iterable[str], aggregates: Callable[[str], Sequence[Column]]
) -> DataFrame:
    """Compute one row of ``aggregates`` per column, identified by ``column_name``."""
    return aggregate_each(df, "column_name", {name: aggregates(name) for name in names})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, adding each DataFrame's key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def _build_struct_array(
    label_col: str, rows: Mapping[object, Sequence[Column]]
) -> Column:
    return F.array(
        *(
            F.struct(F.lit(label).alias(label_col), *fields)
            for label, fields in rows.items()
        )
    )
