"""Check that skew-handling operators return exact results and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from scorebook.operators import running
from scorebook.operators.components import connected_components
from scorebook.operators.joins import HotKeys, lookup_join, aggregate_by_key
from scorebook.runtime import filesystem, scratch
from scorebook.runtime.session import ROWS_PER_TASK
from tests.compare import assert_rows, executed_plan, collect_rows

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """A DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 200 END"
    return spark.range(ROWS, numPartitions=24).selectExpr(
        f"{key} AS key", "id", "id % 7 AS runs"
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(150).selectExpr("int(id) AS key", "concat('name ', id) AS name")


def max_partition_size(df):
    return max(Counter(collect_rows(df.select(spark_partition_id()))).values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, as_if_huge, how):
    assert_rows(lookup_join(skewed, names, how=how), skewed.join(names, "key", how))


def test_salted_lookup_spreads_duplicates_across_partitions(
    skewed, names, as_if_huge, configure
):
    configure({ROWS_PER_TASK: "100"})
    duplicates_df = skewed.select("key")
    assert len(HotKeys.find(duplicates_df, ["key"]).hashes) == 2
    assert max_partition_size(duplicates_df.join(names, "key", "left")) >= ROWS / 2
    assert max_partition_size(lookup_join(duplicates_df, names)) < ROWS / 4


def test_lookup_join_broadcasts_only_when_measured_size_is_small(
    skewed, names, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_names = names.withColumn("name", repeat("name", 40_000))
    assert "BroadcastHashJoin" in executed_plan(lookup_join(skewed, names))
    assert "BroadcastHashJoin" not in executed_plan(
        lookup_join(skewed, long_names).select("id")
    )


def test_aqe_splits_skewed_join_with_aggregate(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = skewed.join(aggregate_by_key(skewed, ["key"], count("*")), "key")
    assert "skew=true" in executed_plan(joined_df)


def test_running_totals_match_window_aggregates(skewed, as_if_huge):
    window = Window.partitionBy("key").orderBy(desc("id"))
    df = running.running_totals(
        skewed, ["key"], [desc("id")], n=lit(1), total=col("runs")
    )
    assert_rows(
        df, skewed.select("*", count("*").over(window), F.sum("runs").over(window))
    )
    assert max_partition_size(df) < ROWS / 2


def test_row_numbering_without_partition_keys(skewed, as_if_huge):
    numbered_df = running.with_row_number(skewed, [], ["id"], "n")
    assert_rows(numbered_df, skewed.selectExpr("*", "id + 1"))


@pytest.mark.parametrize("run_length", [1, 40, 2500])
def test_consecutive_runs_are_numbered_across_block_boundaries(
    skewed, as_if_huge, run_length
):
    df = skewed.withColumn("team", expr(f"id div {run_length} % 3"))
    window = Window.partitionBy("key").orderBy("id")
    flagged_df = df.withColumn("moved", ~equal_null("team", lag("team").over(window)))
    expected = flagged_df.withColumn("moved", count_if("moved").over(window))
    assert_rows(
        running.number_consecutive_runs(df, ["key"], ["id"], "team", "spell"), expected
    )


@pytest.mark.parametrize("offset", [-9, -5, 1])
def test_offset_values_match_lead_and_lag_across_block_boundaries(
    skewed, as_if_huge, offset
):
    window = Window.partitionBy("key").orderBy("id")
    df = skewed.withColumn("n", row_number().over(window))
    actual = running.with_offset_values(df, ["key"], "n", offset, other="id")
    assert_rows(actual, df.select("*", lead("id", offset).over(window)))


def test_connected_components_converge_quickly_on_long_chains_and_large_stars(
    spark, monkeypatch
):
    chain = random.Random(1).sample(range(1000), 1000)
    star = [(5000, leaf) for leaf in range(2000, 4000)]
    edges = [*zip(chain, chain[1:]), *star, *star, (9000, 9000), (9001, None)]
    write_dirs = []

    def record_write(workspace, df, label, write=scratch.Workspace.table):
        write_dirs.append(workspace.folder)
        return write(workspace, df, label)

    monkeypatch.setattr(scratch.Workspace, "table", record_write)
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    expected = [(node, 0) for node in range(1, 1000)]
    assert_rows(
        actual, expected + [(node, 2000) for node in [*range(2001, 4000), 5000]]
    )
    assert 1 < len(write_dirs) <= 12
    assert not filesystem.exists(spark, write_dirs[0])
