"""What a finished query did, read from its executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _nodes(node):
    yield node
    name = node.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        yield from _nodes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _nodes(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def joined_rows(df: DataFrame) -> int:
    """Run the query and return how many rows its joins made."""
    df.collect()
    joins = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if "Join" in n.nodeName()]
    return sum(n.metrics().apply("numOutputRows").value() for n in joins)


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
