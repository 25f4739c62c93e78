"""Select the first, last or latest rows per key without sending a hot key's rows to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from residuum.functions.columns import column, quoted
from residuum.operators.joins import SaltingPlan, hot_keys


def nulls_last(name: str) -> tuple[Column, Column]:
    """Return ``order_by`` keys for this module's functions that sort nulls last, not first."""
    return column(name).isNull(), column(name)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Return the first row per key in sort order, plus any ``aggregates`` over the key's rows."""
    return _select_one_per_key(df, key, F.min_by, order_by, aggregates)


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Return the last row per key in sort order, plus any ``aggregates`` over the key's rows."""
    return _select_one_per_key(df, key, F.max_by, order_by, aggregates)


def _select_one_per_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[str | Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Deduplicate by key with an aggregation, so each task shuffles at most one row per key."""
    non_key_cols = [quoted(name) for name in df.columns if name != key]
    selected_row = agg_func(
        F.expr(f"struct({', '.join(non_key_cols)})"), F.struct(*order_by)
    )
    agg_df = df.groupBy(column(key)).agg(selected_row.alias("_row"), *aggregates)
    return agg_df.select("*", "_row.*").selectExpr(
        *map(quoted, df.columns + agg_df.columns[2:])
    )


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest rows per key, including ties. Rows with a null key or time are dropped."""
    return _get_latest_salted_events(
        df, time_col, SaltingPlan(key, hot_keys(df, key), {})
    ).drop(SaltingPlan.COLUMN)


def join_latest(
    events_df: DataFrame, entities_df: DataFrame, time_col: str, salting: SaltingPlan
) -> DataFrame:
    """Join each entity to its latest events, dropping entities that have no events.

    ``salting`` defines the join key and treats the events as the left side. The ranking window and
    the join use the same partitioning, so each table is shuffled once.
    """
    joined_df = salting.join(
        _get_latest_salted_events(events_df, time_col, salting), entities_df
    )
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys(entities_df.columns + events_df.columns))
    )


def _get_latest_salted_events(
    events_df: DataFrame, time_col: str, salting: SaltingPlan
) -> DataFrame:
    """Return the latest events per key, including the salt column.

    Ranking within a salted partition would miss a hot key's other rows. The latest time of each of
    the few hot keys is therefore aggregated first, and older rows are dropped before the shuffle.
    """
    key = salting.key
    candidates_df = events_df.where(column(time_col).isNotNull())
    if salting.hot:
        hot_events_df = candidates_df.where(column(key).isin(salting.hot))
        latest_df = hot_events_df.groupBy(column(key)).agg(
            F.max(column(time_col)).alias("_newest")
        )
        is_candidate = F.col("_newest").isNull() | (
            column(time_col) == F.col("_newest")
        )
        candidates_df = candidates_df.join(F.broadcast(latest_df), key, "left").where(
            is_candidate
        )
    rank = F.rank().over(
        Window.partitionBy(*salting.keys).orderBy(column(time_col).desc())
    )
    salted_df = salting.salt_left(
        candidates_df.selectExpr(*map(quoted, events_df.columns))
    )
    return salted_df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
