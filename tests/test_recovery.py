"""Results must not change when executor data is lost and has to be recomputed."""

import pytest

from gamesift.plans.expected import load_expected_sql
from gamesift.plans.index import discover_queries
from tests.compare import assert_rows_equal, collect_dicts, run_sql


@pytest.mark.parametrize(
    "name", ["fraud_balance_jumps", "match_errors_to_events", "similarity_search"]
)
def test_result_is_recomputed_after_shuffle_output_loss(spark, odd_dir, name):
    result_df = discover_queries()[name](spark, odd_dir)
    collect_dicts(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert_rows_equal(
        collect_dicts(result_df), run_sql(load_expected_sql(name), odd_dir)
    )
