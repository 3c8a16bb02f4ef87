"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duebook.llm import queries
from duebook.llm.url_filter import apply_url_rules
from tests.llm.corpus import assert_matches_duckdb, table
from tests.support import LARGE_SCALE_PLAN_CONF, assert_same_rows, override_spark_conf


def run_url_filter(spark, urls, rules, **options):
    pages_df = table(spark, {"url": pa.string()}, [(url,) for url in urls])
    conflicting_columns_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "digest", "a.b"], F.lit(1))
    )
    rules_df = table(
        spark, dict.fromkeys(["host", "path", "verdict"], pa.string()), rules
    )
    result_df = apply_url_rules(conflicting_columns_df, rules_df, **options)
    return result_df.select("url", "host", "path", "rule", "verdict").collect()


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_PLAN_CONF], ids=["small", "large"]
)
def test_matches_brute_force_with_hash_prefix_collisions(spark, settings):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3, 7)
        for labels in product(["a", "ba"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/", repeat=n)),
    ]
    host_path_pairs = list(product(hosts[:20], paths))
    rules = [
        (*rng.choice(host_path_pairs), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]

    expected = []
    for host, path in host_path_pairs:
        matching_rules = [
            (len(h + p), verdict == "block", len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(matching_rules, default=(None, "allow"))[-2:]
        expected.append((f"http://{host}{path}", host, path, *best_match))
    with override_spark_conf(spark, settings):
        actual = run_url_filter(
            spark, [row[0] for row in expected], rules, prefix_bytes=1
        )
    assert_same_rows(actual, expected)


def test_handles_edge_case_urls_and_rules(spark):
    deep_path = "/a" * 50_000
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("example.net/en/", "", "", None, "block"),
        ("http://example.net", "example.net", "", None, "block"),
        ("http://example.net?/en/", "example.net", "", None, "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "block"),
        ("x://É.Example.NET/A#://b/", "É.example.net", "/A", "net/", "allow"),
        *[("://a.org", "a.org", "", "org", "allow")] * 2,
        (f"http://net{deep_path}", "net", deep_path, "net/", "allow"),
    ]
    rules = [
        ("NET", "/", "allow"),
        ("org", None, "allow"),
        (None, "/", "block"),
        ("", "", "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], rules, default="block"),
        expected,
    )


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, [], [("net", "/", "block")]) == []
    assert run_url_filter(spark, ["a://b/c"], []) == [
        ("a://b/c", "b", "/c", None, "allow")
    ]


@pytest.mark.parametrize("rule", [("net", "en", "block"), ("net", "/", None)])
def test_malformed_rule_fails_job(spark, rule):
    with pytest.raises(Exception, match="malformed URL rule"):
        run_url_filter(spark, ["a://b/c"], [rule])


def test_query_matches_duckdb_on_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_duckdb(
        queries.url_verdicts(spark, data_dir), "url_verdicts", data_dir
    )
