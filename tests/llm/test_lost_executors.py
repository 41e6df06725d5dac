"""Test that a result still in use is recomputed consistently after executor loss."""

import pytest

from scorebook.llm import queries
from tests.compare import assert_rows


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_executor_loss_recomputes_completed_stages(spark):
    uuids = (
        spark.range(3)
        .selectExpr("reflect('java.util.UUID', 'randomUUID')")
        .repartition(2)
    )
    original_rows = set(uuids.collect())
    assert set(uuids.collect()) == original_rows
    simulate_executor_loss(spark)
    assert original_rows.isdisjoint(uuids.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.personal_data,
        queries.nearest_neighbours,
        queries.simhash_near_duplicates,
        queries.packed_pieces,
        queries.source_mix,
        queries.repeated_passages,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, small_data, as_if_huge, query):
    result = query(spark, small_data)
    original_rows = result.collect()
    simulate_executor_loss(spark)
    assert original_rows
    assert_rows(result.collect(), original_rows)
