"""Tests that the salted join matches a regular join and balances a skewed key across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetlens.operators.joins import salted_join
from tests.builders import values


@pytest.fixture
def crowded_rows(spark):
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 5000, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, crowded_rows, how):
    right_df = spark.range(20).selectExpr("nullif(id div 2, 0) AS key", "id AS value")
    expected_df = crowded_rows.join(right_df, "key", how)
    joined_df = salted_join(crowded_rows, right_df, ["key"], how)
    assert values(joined_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_balances_skewed_key_across_partitions(
    spark, crowded_rows, request
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.enabled"))
    joined_df = salted_join(crowded_rows, spark.range(5000).toDF("key"), ["key"])
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 1.35 * 30_000 / 8
    )
