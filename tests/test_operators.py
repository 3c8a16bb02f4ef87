"""Test the skew-aware operators against their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import functions as F

from duebook.operators.components import connected_components
from duebook.operators.running import (
    with_running_aggregates,
    with_range_partitioned_aggregates,
    previous_max,
    running_min,
    running_sum,
)
from duebook.operators.sieve import bloom_semi_join, bloom_anti_join
from duebook.operators.skew import (
    collect_hot_key_hashes,
    lookup_join,
    split_by_hot_keys,
)
from duebook.sources.schemas import ID, columns
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_max_task_share,
    override_spark_conf,
)

pytestmark = pytest.mark.usefixtures("large_scale_plans")

N_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 60% of rows have key 0, 20% a null key and 20% infrequent keys."""
    key_expr = "CASE WHEN id % 5 < 3 THEN 0 WHEN id % 5 = 3 THEN 1 + id % 97 END AS key"
    value_expr = "nullif(id * 7 % 11 - 5, 3) AS value"
    return spark.range(N_ROWS, numPartitions=12).selectExpr("id", key_expr, value_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr(
        "cast(nullif(id % 50, 7) AS int) AS key", "id AS label"
    )
    actual_df = lookup_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("spread_by", [["id"], []], ids=["distinct rows", "copies"])
def test_lookup_join_distributes_hot_key_across_tasks(skewed, spread_by):
    df = skewed.select("key", *spread_by)
    lookup_df = skewed.groupBy("key").count()
    assert get_max_task_share(df.join(lookup_df, "key", "left")) >= 0.6
    joined_df = lookup_join(df, lookup_df, ["key"], "left", spread_by=spread_by)
    assert get_max_task_share(joined_df) < 0.45


@pytest.mark.parametrize("n_others", [0, 40, 4000], ids=["empty", "sparse", "overfull"])
def test_bloom_joins_match_standard_joins(spark, skewed, n_others):
    join_keys = ["key", "value"]
    right_df = spark.range(n_others).selectExpr(
        "int(nullif(id, 7)) AS key", "id % 9 - 4 AS value"
    )
    for bloom_join, how in (
        (bloom_semi_join, "left_semi"),
        (bloom_anti_join, "left_anti"),
    ):
        actual_df = bloom_join(skewed, right_df, join_keys).select(skewed.columns)
        expected_df = skewed.join(right_df, join_keys, how).select(skewed.columns)
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_hot_keys_are_selected_by_row_share_without_fixed_limit(spark):
    df = spark.range(N_ROWS).selectExpr("id % 50 AS key")
    assert collect_hot_key_hashes(df, ["key"]) == []
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert len(collect_hot_key_hashes(df, ["key"])) == 50


def test_lookup_join_rejects_join_types_that_would_duplicate_unmatched_lookup_rows(
    skewed,
):
    with pytest.raises(ValueError, match="not full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_split_by_hot_keys_treats_null_as_key(skewed):
    cold_df, hot_df = split_by_hot_keys(skewed, ["key"])
    assert {row.key for row in hot_df.collect()} == {0, None}
    assert cold_df.count() == N_ROWS // 5
    assert split_by_hot_keys(skewed, ["id"])[1] is None


@pytest.mark.parametrize("by", [[], ["key"]], ids=["whole table", "per key"])
def test_range_partitioned_aggregates_match_single_window_and_reduce_skew(skewed, by):
    aggs = {
        "total": running_sum("value"),
        "lowest": running_min(F.when(F.col("id") % 400 == 0, F.col("value"))),
        "before": previous_max(F.struct(-F.col("id"), "value")),
    }
    actual_df = with_range_partitioned_aggregates(skewed, by, [F.desc("id")], **aggs)
    assert_same_rows(
        actual_df.collect(),
        with_running_aggregates(skewed, by, [F.desc("id")], **aggs).collect(),
    )
    assert get_max_task_share(actual_df) < 0.45


def test_connected_components_of_long_path_star_cycle_and_isolated_nodes(spark):
    ids = random.Random(3).sample(range(-500, 500), 400)
    path = ids[:100]
    star = ids[100:300]
    cycle = ids[300:303]
    isolated = ids[303:]
    edges = [*zip(path, path[1:]), *[(max(star), leaf) for leaf in star]]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2 + [
        (isolated[0], isolated[0]),
        (isolated[1], None),
    ]
    components_df = connected_components(
        create_dataframe(spark, columns(node=ID), [{"node": node} for node in ids]),
        create_dataframe(
            spark,
            columns(left=ID, right=ID),
            [{"left": a, "right": b} for a, b in edges],
        ),
    )
    members = {}
    for row in components_df.collect():
        members.setdefault(row.component, []).append(row.node)
    expected = [path, star, cycle, *[[node] for node in isolated]]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in members.items())
