"""DataFrame helpers shared by all operators. Expressions are passed as Spark SQL strings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``computed`` ones."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add the ``computed`` columns, replacing existing columns of the same name."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def extend_once(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. Wrapping the
    expressions in a generator prevents this.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(computed))})))"
    )


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``pos``.

    Spark also applies the limit before the shuffle, so a skewed group is never shuffled in full.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return project(rows, "*", pos=row_number_expr).where(f"pos <= {limit:d}")


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order_by, 1).drop("pos")


def union(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
