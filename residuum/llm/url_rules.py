"""Match URLs against allow and block rules with a sort-merge range join in pure Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form
an interval. These intervals are either nested or disjoint, so the open intervals at any point of a
sweep in key order form a stack. Neither the rules nor the URLs need to be small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from residuum.llm.documents import temp_column_name, sanitize_text
from residuum.llm.ranges import RangeBlocks
from residuum.operators.joins import lookup_join
from residuum.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The separator never occurs in a URL host or path, and the sentinel byte never occurs in UTF-8.
_SEPARATOR = "#"
_UPPER_BOUND_SENTINEL = b"\xff"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _concat_key_parts(*parts: Column | str) -> Column:
    return F.concat_ws(_SEPARATOR, *parts)


def reverse_host(host: Column | str) -> Column:
    """Reverse a host's labels, e.g. ``www.example.net`` to ``net.example.www.``.

    The trailing dot prevents a prefix from matching part of a label.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def prefix_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each ``point`` to every ``interval`` whose ``key`` is a prefix of the point's ``key``.

    Both DataFrames are read twice. The key space is partitioned into blocks that are swept
    independently, and an interval is opened and closed in every block it overlaps. The running
    count of open intervals is the stack height, and each level holds the last interval opened there.
    """
    blocks = RangeBlocks.over(points.select("key").union(intervals.select("key")))
    start = F.col("key").cast("binary")
    end = F.concat(start, F.lit(_UPPER_BOUND_SENTINEL))
    block_intervals = intervals.withColumn(
        "block", F.explode(F.sequence(blocks.number(start), blocks.number(end)))
    )
    start_events = block_intervals.select(
        "block", start.alias("at"), F.lit(1).alias("step"), "interval"
    )
    end_events = block_intervals.select(
        "block", end.alias("at"), F.lit(-1).alias("step"), "interval"
    )
    point_events = points.select(
        blocks.number(start).alias("block"),
        start.alias("at"),
        F.lit(0).alias("step"),
        "point",
    )
    events = start_events.union(end_events).unionByName(
        point_events, allowMissingColumns=True
    )

    def sweep_window(*partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy("at", F.desc("step"))
        return window.rowsBetween(Window.unboundedPreceding, 0)

    step, height = F.col("step"), F.col("height")
    lowest_level = F.when(step == 0, 1).otherwise(height)
    return (
        events.withColumn("height", F.sum(step).over(sweep_window("block")))
        .where((step >= 0) & (height > 0))
        .withColumn("level", F.explode(F.sequence(lowest_level, height)))
        .withColumn(
            "interval", F.last("interval", True).over(sweep_window("block", "level"))
        )
        .where(step == 0)
        .select("point", "interval")
    )


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the highest-precedence rule for each address with prefix joins on host, then path."""
    rule_hosts = rules.select(reverse_host("host").alias("key")).distinct()
    host_matches = prefix_join(
        addresses.select(
            _concat_key_parts(reverse_host("host"), "path").alias("key"),
            F.struct("host", "path").alias("point"),
        ),
        rule_hosts.withColumn("interval", F.col("key")),
    )
    # Append the address's host to make the keys distinct, so they can be spread across blocks.
    path_key = _concat_key_parts("interval", "point.path", "point.host")
    precedence = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("rule"),
    )
    path_matches = prefix_join(
        materialize(host_matches.select(path_key.alias("key"), "point")),
        rules.select(
            _concat_key_parts(reverse_host("host"), "path").alias("key"),
            precedence.alias("interval"),
        ),
    )
    return path_matches.groupBy(_concat_key_parts("point.host", "point.path")).agg(
        F.max("interval")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add or replace ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host, then ``block`` over ``allow``. A null path matches every path, and rules with a null host
    or verdict are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each row of ``pages`` is returned exactly once, including duplicates, and empty input yields no
    rows. URLs are never truncated. Each distinct (host, path) pair is evaluated only once.
    """
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    valid_rules = (
        valid_rules.dropna()
        .where(~F.concat("host", "path").contains(_SEPARATOR))
        .distinct()
    )
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(
                F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
            ),
            "path": F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2),
        }
    )
    addresses = materialize(parsed_df.select("host", "path").distinct())

    join_key = temp_column_name()
    rule_col = temp_column_name()
    best_rules = materialize(
        _find_best_matching_rules(addresses, materialize(valid_rules)).toDF(
            join_key, rule_col
        )
    )
    joined_df = lookup_join(
        parsed_df.withColumn(join_key, _concat_key_parts("host", "path")),
        best_rules,
        join_key,
    )
    verdict = F.coalesce(F.col(rule_col)["verdict"], F.lit(default))
    return joined_df.withColumns(
        {"rule": F.col(rule_col)["rule"], "verdict": verdict}
    ).drop(join_key, rule_col)
