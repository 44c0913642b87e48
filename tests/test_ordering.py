"""Tests that range-partitioned ordering matches a single global window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orgweave.operators.ordering import number_rows_with_cumulative_share
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return two large groups and many small ones, with a sparse ``note`` that is all null in some partitions."""
    return spark.range(3_000).selectExpr(
        "xxhash64(id) AS turn",
        "if(id % 10 = 0, id DIV 20, -1 - id % 2) AS key",
        "if(id % 997 = 3, id, NULL) AS note",
        "id % 7 AS weight",
    )


def test_row_numbers_and_cumulative_shares_match_global_window(rows, uncoalesced):
    global_window = Window.orderBy(F.desc("turn"))
    cumulative_share = F.sum("weight").over(global_window) / F.sum("weight").over(
        Window.partitionBy()
    )
    assert_same_rows(
        number_rows_with_cumulative_share(
            rows, [F.desc("turn")], "number", "weight", "share"
        ),
        rows.withColumns(
            {"number": F.row_number().over(global_window), "share": cumulative_share}
        ),
    )
