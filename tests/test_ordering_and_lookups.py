"""Test the ordering and lookup operators that handle skew by spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from fitloom.operators.layout import partition_by_task, ensure_parallelism
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    top_n_per_group,
    running_max,
    running_min,
    running_sum,
)
from tests.support import assert_rows_equal, get_physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the keys and some of the values are null."""
    return spark.range(0, 600, numPartitions=4).select(
        "id",
        when(col("id") % 2 == 1, col("id") % 14).alias("key"),
        when(col("id") % 5 != 0, F.hash("id") % 100).alias("value"),
    )


def test_running_aggregates_match_window_functions(skewed, as_if_large):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    scan_result = groups.scan(
        before=running_sum(value),
        after=running_min(value, WindowFrame.AFTER),
        whole=running_max(value, WindowFrame.WHOLE),
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.max(value).over(Window.partitionBy("key")),
    )
    assert_rows_equal(scan_result.rows, expected_df)
    assert (
        groups.frame.where("key IS NULL")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("partial_limit", ["1000", "2"])
def test_top_n_per_group_matches_row_number(spark, skewed, partial_limit):
    rank = row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": partial_limit}
    ):
        top_n_df = top_n_per_group(skewed, ["id"], 3, "place", ["key"])
        assert_rows_equal(top_n_df, skewed.withColumn("place", rank).where("place < 3"))


def test_lookup_is_broadcast_only_below_threshold(spark, skewed):
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (3, "three")], "key long, name string"
    )
    lookup = Lookup.store(lookup_df, ["key"])
    expected_name = when(isnull("key"), "hot").when(col("key") == 3, "three")
    for threshold, is_broadcast in (("1KB", True), ("50b", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = lookup.attach(skewed)
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
            assert_rows_equal(joined_df, skewed.withColumn("name", expected_name))


def test_shuffle_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup = Lookup.store(skewed.select("key").distinct(), ["key"])
    joined_rows = lookup.attach(skewed).select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in joined_rows if key is None}) > 1


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(spark.range(9, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(99, numPartitions=2 * parallelism))
    )


def test_partition_by_task_assigns_one_partition_per_task_without_extra_shuffle(spark):
    partitioned_df = partition_by_task(
        spark.range(40).withColumn("task", (col("id") % 5).cast("int")), "task", 5
    )
    assert all(
        task == partition_id
        for task, partition_id in partitioned_df.select(
            "task", spark_partition_id()
        ).collect()
    )
    assert (
        get_physical_plan(partitioned_df.groupBy("task").count()).count("Exchange") == 1
    )
