"""Tests for URL rule matching against a brute-force comparison of every URL with every rule."""

from __future__ import annotations

import random
import re

import duckdb
from pyspark.sql import functions as F

from residuum.definitions import get_sql_definition
from residuum.llm.jobs import URL_RULES, url_verdicts
from residuum.llm.ranges import RangeBlocks
from residuum.llm.tables import read_table
from residuum.llm.url_rules import RULE_SCHEMA, apply_url_rules, prefix_join
from residuum.sources.scratch import literal_table
from tests.llm.corpus import executed_plan


def _get_url_verdicts(spark, urls, rules, **options):
    pages = literal_table(spark, enumerate(urls), "page_id long, url string")
    conflicting_df = pages.withColumns({"rule": F.lit(1), "key": F.lit(2)})
    verdicts_df = apply_url_rules(
        conflicting_df, literal_table(spark, rules, RULE_SCHEMA), **options
    )
    assert verdicts_df.columns == [
        "page_id",
        "url",
        "rule",
        "key",
        "host",
        "path",
        "verdict",
    ]
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(verdicts_df.collect())]


def test_many_nested_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def generate_address(max_parts):
        labels = rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_parts))
        path_chars = rng.choices("/a!\U0010ffff", k=rng.randint(0, max_parts))
        return ".".join(labels), "/" + "".join(path_chars)

    def get_expected_row(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        return host, path, best and best[0] + best[1], best[2] if best else "block"

    rules = [(*generate_address(3), rng.choice(["allow", "block"])) for _ in range(150)]
    addresses = [generate_address(5) for _ in range(1500)] + [generate_address(2)] * 700
    urls = [f"http://{host}{path}?q" for host, path in addresses]
    assert _get_url_verdicts(spark, urls, rules, default="block") == [
        get_expected_row(*a) for a in addresses
    ]


def test_edge_case_urls_and_rules(spark):
    long_host = "a." * 5000 + "example.net"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://Example.NET": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://É.example.net/en/#a?b": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://internet/x://net/\n": ("internet", "/x://net/\n", None, "allow"),
        "ftp://any.test": ("any.test", "", "test", "block"),
        f"http://{long_host}/en/": (long_host, "/en/", "example.net/en/", "allow"),
    }
    edge_case_rules = [("TEST", None, "block"), ("test", "", "allow")]
    edge_case_rules += [(None, "/", "block"), ("net", "/e", None)]
    assert (
        _get_url_verdicts(spark, [*cases] * 2, [*URL_RULES * 2, *edge_case_rules])
        == [*cases.values()] * 2
    )


def test_empty_tables(spark):
    assert _get_url_verdicts(spark, [], URL_RULES) == []
    assert _get_url_verdicts(spark, ["http://a/b"], []) == [("a", "/b", None, "allow")]


def test_prefix_join_avoids_python_udfs_and_join_operators(spark):
    points = literal_table(spark, [("abc", 1), ("b", 2)], "key string, point int")
    intervals = literal_table(
        spark, [("", 7), ("ab", 8), ("abc", 9)], "key string, interval int"
    )
    pairs = prefix_join(points, intervals)
    assert sorted(pairs.collect()) == [(1, 7), (1, 8), (1, 9), (2, 7)]
    assert not re.search("Python|Arrow|Join|SinglePartition", executed_plan(pairs))


def test_blocks_are_consecutive_ranges(spark):
    block_ids = spark.range(12).select(
        RangeBlocks([3, 4, 9], "bigint").number(F.col("id"))
    )
    assert [row[0] for row in block_ids.collect()] == [
        0,
        0,
        0,
        1,
        2,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
    ]


def test_url_verdicts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("pages", read_table(spark, data_dir, "pages").toArrow())
        expected = connection.sql(get_sql_definition("url_verdicts")).fetchall()
    assert sorted(url_verdicts(spark, data_dir).collect()) == sorted(expected)
