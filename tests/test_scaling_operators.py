"""Tests comparing the operators that handle hot keys and large groups with their naive equivalents."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sunledger.operators.components import label_components
from sunledger.operators.documents import nest_pages
from sunledger.operators.ordering import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    exact_median,
    agg_cumulative,
)
from sunledger.operators.packing import pack
from sunledger.operators.skew import hot_keys, salted_join, with_group_aggregates
from tests.support import collect_sorted_rows


def make_df(session, rows, *columns):
    return session.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), columns)
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def wide(strained):
    session = strained.newSession()
    for name, value in {
        **strained.conf.getAll,
        "spark.sql.shuffle.partitions": "16",
    }.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return wide.range(0, 3000, 1, 16).selectExpr(key_expr, "id % 7 AS value")


def test_hot_keys_detects_only_skewed_keys(spark, wide, skewed):
    assert sorted(hot_keys(skewed, ["key"]).values()) == [22, 22]
    assert hot_keys(wide.range(3000), ["id"]) == {}
    assert hot_keys(spark.range(3000).selectExpr("0 AS key"), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(wide, skewed, how):
    lookup_df = wide.range(4000).selectExpr("id DIV 2 AS key", "id AS found")
    salted_df = salted_join(skewed, lookup_df, "key", how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert (salted_df.columns, collect_sorted_rows(salted_df)) == (
        plain_df.columns,
        collect_sorted_rows(plain_df),
    )
    assert largest_task_share(salted_df) < 0.2 < 0.3 < largest_task_share(plain_df)


def test_hot_key_in_single_input_partition_is_salted(wide):
    clustered_df = wide.range(0, 3000, 1, 3).selectExpr(
        "IF(id < 1000, 0, id) AS key", "id"
    )
    assert (
        largest_task_share(
            salted_join(clustered_df, wide.range(3000).toDF("key"), "key")
        )
        < 0.2
    )


def test_salted_inner_join_handles_skew_on_both_sides(wide, skewed):
    key_expr = "CASE WHEN id % 250 = 0 THEN 0 WHEN id % 2 = 0 THEN 1 ELSE id END AS key"
    right_df = wide.range(0, 3000, 1, 16).selectExpr(key_expr)
    left_df = skewed.where("key <> 0 OR value = 0")
    salted_df = salted_join(left_df, right_df, "key", both=True)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(salted_df) < 0.2
    with pytest.raises(ValueError, match="both sides of a left join"):
        salted_join(left_df, right_df, "key", "left", both=True)
    with pytest.raises(ValueError, match="same types"):
        salted_join(left_df, right_df.selectExpr("int(key) AS key"), "key")


def test_salted_join_is_correct_after_shuffle_file_loss(wide, skewed):
    lookup_df = wide.range(4000).selectExpr("id DIV 2 AS key", "id AS found")
    spark_env = wide._jvm.org.apache.spark.SparkEnv.get()
    joined_rdd = salted_join(skewed.repartition("value"), lookup_df, "key").rdd
    rows = []
    for partition_ids in (range(5), range(5, joined_rdd.getNumPartitions())):
        rows += wide.sparkContext.runJob(joined_rdd, list, list(partition_ids))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(rows) == collect_sorted_rows(skewed.join(lookup_df, "key"))


def test_group_aggregates_match_window_without_partition_skew(skewed):
    df = skewed.where("key IS NOT NULL")
    totals_df = with_group_aggregates(df, "key", total=F.sum("value"))
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    )
    assert largest_task_share(totals_df) < 0.2


def test_running_aggregates_match_window_functions_across_slices(wide):
    df = wide.range(500).selectExpr(
        "IF(id % 4 > 0, NULL, id % 20) AS key", "id", "nullif(hash(id) % 9, 3) AS value"
    )
    result = OrderedGroups.of(df, ["key"], ["id"]).running(
        total=agg_cumulative("sum", "value"),
        highest=agg_preceding("max", "value"),
        lowest=agg_following("min", "value"),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_columns = {
        "total": F.coalesce(F.sum("value").over(window), F.lit(0)),
        "highest": F.max("value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "lowest": F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    }
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(
        df.withColumns(expected_columns)
    )


def test_exact_median(skewed):
    df = skewed.selectExpr("key % 5 AS key", "value * value AS value")
    expected_df = df.groupBy("key").agg(F.count("*"), F.median("value"))
    assert collect_sorted_rows(
        exact_median(df, ["key"], "value")
    ) == collect_sorted_rows(expected_df)


def test_duplicate_rows_are_paginated_across_slices(wide):
    duplicates_df = wide.range(0, 1050, 1, 16).selectExpr(
        "1 AS plant", "'same' AS record"
    )
    pages_df = nest_pages(duplicates_df, "records", ["plant"], 100).select(
        "page_no", F.size("records")
    )
    assert collect_sorted_rows(pages_df) == [
        *((page, 100) for page in range(1, 11)),
        (11, 50),
    ]


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1000, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    nodes = sorted(
        {node for edge in chain + star + cycle for node in edge} | {5000, 5001}
    )
    nodes_df = make_df(spark, [(node,) for node in nodes], "id")
    components = defaultdict(set)
    for row in label_components(
        nodes_df, "id", make_df(spark, chain + star + cycle + [(5000, 5000)], "a", "b")
    ).collect():
        components[row.component].add(row.id)
    expected = [{-1, -2, -3}, set(range(301)), set(range(1000, 1200)), {5000}, {5001}]
    assert sorted(components.values(), key=min) == expected


def test_bin_packing_with_small_blocks_assigns_every_item_that_fits(spark):
    rng = random.Random(3)
    items = [
        (
            rng.choice([1, 1, 2, 3]),
            item_id,
            rng.choice([5, 20, 90, 400]) + rng.randrange(9),
        )
        for item_id in range(900)
    ]
    bins = [(1, bin_id, rng.randrange(1, 600)) for bin_id in range(120)] + [
        (2, 500, 15_000),
        (4, 501, 100),
    ]
    input_dfs = [make_df(spark, rows, "market", "id", "size") for rows in (items, bins)]
    assignments = collect_sorted_rows(pack(*input_dfs, block_size=60))
    bin_by_item = dict(assignments)
    assert len(bin_by_item) == len(assignments)

    free_capacity = Counter({(market, bin_id): size for market, bin_id, size in bins})
    for market, item_id, size in items:
        if item_id in bin_by_item:
            free_capacity[market, bin_by_item[item_id]] -= size
    assert min(free_capacity.values()) >= 0
    unassigned = [
        (market, size) for market, item_id, size in items if item_id not in bin_by_item
    ]
    assert {market for market, _ in unassigned} == {1, 2, 3}
    assert all(
        free < size
        for market, size in unassigned
        for (bin_market, _), free in free_capacity.items()
        if bin_market == market
    )
