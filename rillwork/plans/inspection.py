"""Helpers for inspecting a DataFrame's query plan without executing it.

PySpark has no public API for this, so the few JVM calls required are isolated here.
"""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the source relations of `df`, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaf.stats().sizeInBytes()) for leaf in _seq_to_list(leaves))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which assumes that filters keep every row."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def find_implicit_casts(df: DataFrame) -> Iterator[tuple[str, str]]:
    """Yield the source and target type of each implicit cast in the analyzed plan."""
    cast_class = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.expressions.Cast"
    )
    explicit_cast_tag = cast_class.USER_SPECIFIED_CAST()
    for operator in _walk_tree(df._jdf.queryExecution().analyzed()):
        for expression in _seq_to_list(operator.expressions()):
            for node in _walk_tree(expression):
                if (
                    node.nodeName() == "Cast"
                    and node.getTagValue(explicit_cast_tag).isEmpty()
                ):
                    yield node.child().dataType().typeName(), node.dataType().typeName()


def _seq_to_list(scala_seq: Any) -> list[Any]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _walk_tree(node: Any) -> Iterator[Any]:
    yield node
    for child in _seq_to_list(node.children()):
        yield from _walk_tree(child)
