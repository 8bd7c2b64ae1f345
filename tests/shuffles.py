"""Helpers for reading shuffle metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame


def _written(node) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _written(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _written(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        _written(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    return _written(df._jdf.queryExecution().executedPlan())
