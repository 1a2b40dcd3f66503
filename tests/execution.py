"""Helpers for inspecting the broadcasts and shuffles in a DataFrame's executed plan."""

from collections.abc import Callable, Iterator
from types import ModuleType

import pytest
from pyspark.sql import DataFrame


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for child in _seq_to_list(plan.children()):
        yield from _walk_plan(child)


def _get_operator_metrics(
    df: DataFrame, node_name: str, metric: str
) -> list[tuple[set[str], int]]:
    df.collect()
    return [
        (
            {column.name() for column in _seq_to_list(node.output())},
            node.metrics().apply(metric).value(),
        )
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
    ]


def broadcasts(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the columns and row count of each broadcast exchange."""
    return _get_operator_metrics(df, "BroadcastExchange", "numOutputRows")


def shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the columns and row count of each shuffle exchange."""
    return _get_operator_metrics(df, "Exchange", "shuffleRecordsWritten")


def spy_on_dataframes(
    monkeypatch: pytest.MonkeyPatch,
    module: ModuleType,
    func_name: str,
    inspect_df: Callable[[DataFrame], list],
) -> list:
    """Patch `func_name` in `module` to record `inspect_df` results for each input DataFrame."""
    recorded = []
    original = getattr(module, func_name)

    def wrapper(df, *args, **kwargs):
        recorded.extend(inspect_df(df))
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, wrapper)
    return recorded
