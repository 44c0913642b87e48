"""Tests for the shuffle volume of the cleaning funnel."""

from orgweave.functions.rules import RuleSet
from orgweave.plans.profiling.sources import measure_stages
from tests.support import assert_same_rows
from tests.traffic import collect_operator_metrics


def test_records_are_shuffled_once_for_all_cleaning_stages(spark):
    records_df = spark.range(1_000).selectExpr(
        "'Shop ' || id % 10 AS entity",
        "id || ' Elm St' AS address",
        "'Town' AS city",
        "string(id % 50) AS zipcode",
    )
    funnel_df = measure_stages(records_df, RuleSet())
    assert_same_rows(
        funnel_df,
        [
            (stage_no, 1_000 * (stage_no == 2), 10, 1_000, 1_000)
            for stage_no in range(1, 6)
        ],
    )
    assert (
        sum(collect_operator_metrics(funnel_df, "Exchange", "shuffleRecordsWritten"))
        < 1_500
    )
