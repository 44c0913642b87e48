"""Helpers for measuring a job's data movement using operator metrics from its executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each operator whose name ends in ``operator``."""

    def iter_metric_values(plan) -> Iterator[int]:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from iter_metric_values(plan.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_metric_values(plan.plan())
        elif name.endswith(operator) and plan.metrics().contains(metric):
            yield plan.metrics().apply(metric).value()
        for i in range(plan.children().size()):
            yield from iter_metric_values(plan.children().apply(i))

    df = df.select("*")
    df.collect()
    return list(iter_metric_values(df._jdf.queryExecution().executedPlan()))


@contextmanager
def tables_stored_by(module) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that ``module`` passes to ``checkpoint_as_table`` while the context is active."""
    captured_dfs = []
    original_checkpoint = module.checkpoint_as_table

    def capture_and_checkpoint(df: DataFrame, **options: str) -> DataFrame:
        captured_dfs.append(df)
        return original_checkpoint(df, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "checkpoint_as_table", capture_and_checkpoint)
        yield captured_dfs
