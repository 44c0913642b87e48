"""Tests for the physical plan properties that performance at scale depends on."""

import pytest

from orgweave import runtime
from orgweave.catalog import get_all_jobs
from orgweave.operators.bundles import bundle_and_tile
from orgweave.operators.cleaning import clean_and_trim, filter_non_null_records
from orgweave.operators.skew import skew_safe_join, split_by_group_size
from orgweave.runtime import default_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_runs_each_rule_once_without_shuffle_or_python_udf(odd, plan_of):
    plan = plan_of(
        filter_non_null_records(clean_and_trim(odd.sources(spread=False), odd.rules()))
    )
    assert plan.count("SUITE $1") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_address_lookup_prunes_unused_columns(spark, odd_dir, plan_of):
    assert "ReadSchema: struct<address1:string>" in plan_of(
        get_all_jobs()["address_lookup"](spark, odd_dir)
    )


def test_small_blocks_are_bundled_and_tiled_in_one_shuffle(spark, plan_of):
    df = spark.range(600).selectExpr("id % 50 AS place", "id", "string(id % 3) AS text")
    bundles_df, tiles_df = bundle_and_tile(df, ["place"])
    assert plan_of(tiles_df).count("Exchange") == 1
    assert (bundles_df.count(), tiles_df.count()) == (150, 50)


def test_skewed_group_does_not_increase_task_count_for_small_groups(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    split = split_by_group_size(
        spark.range(3_000).selectExpr("if(id < 1000, -1, id) AS key"), ["key"], limit=10
    )
    assert (split.small_tasks, split.all_tasks) == (20, 1_020)


def test_skewed_partition_is_split_when_joined_to_own_aggregate(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, id, -1) AS key"
    )
    with default_settings(spark, skew_join_conf):
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
