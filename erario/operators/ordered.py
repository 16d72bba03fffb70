"""Window calculations over groups that may be too large for one task.

Spark evaluates each window partition in a single task. To avoid this, large groups are first range
partitioned by sort order, with the partition ID stored in ``slab``. The window runs within each range
partition, and the local results are adjusted using a summary with one row per group and partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.frames import extend, project, summarize, union
from erario.operators.skew import build_hot_key_predicate
from erario.sources.scratch import materialize


@dataclass(frozen=True)
class WindowCalculation:
    """A window function over ``value``, decomposed into SQL templates so it can run per range partition.

    ``own`` computes the local result over a partition's ``{rows}`` window. ``summary`` aggregates a
    partition, ``carried`` computes a carry-over value from a group's summaries over the ``{slabs}``
    window, and ``combined`` merges the local result with that carry-over.
    """

    value: str
    own: str
    summary: str
    carried: str
    combined: str


def lag(value: str) -> WindowCalculation:
    """Compute the previous row's ``value``, or null for a group's first row. ``value`` must be non-null."""
    return WindowCalculation(
        value,
        own="lag({value}) OVER ({rows})",
        summary="max_by({value}, {order})",
        carried="lag({summary}) OVER ({slabs})",
        combined="coalesce({own}, {carried})",
    )


def lead(value: str) -> WindowCalculation:
    """Compute the next row's ``value``, or null for a group's last row. ``value`` must be non-null."""
    return WindowCalculation(
        value,
        own="lead({value}) OVER ({rows})",
        summary="min_by({value}, {order})",
        carried="lead({summary}) OVER ({slabs})",
        combined="coalesce({own}, {carried})",
    )


def running_sum(value: str) -> WindowCalculation:
    """Compute the cumulative sum of ``value``, including the current row."""
    return WindowCalculation(
        value,
        own="sum({value}) OVER ({rows} ROWS UNBOUNDED PRECEDING)",
        summary="sum({value})",
        carried="sum({summary}) OVER ({slabs} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        combined="{own} + coalesce({carried}, 0)",
    )


def running_max(value: str) -> WindowCalculation:
    """Compute the cumulative maximum of ``value``, including the current row and ignoring nulls."""
    return WindowCalculation(
        value,
        own="max({value}) OVER ({rows} ROWS UNBOUNDED PRECEDING)",
        summary="max({value})",
        carried="max({summary}) OVER ({slabs} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        combined="greatest({own}, {carried})",
    )


def group_sum(value: str) -> WindowCalculation:
    """Compute the sum of ``value`` over the whole group."""
    return WindowCalculation(
        value,
        own="sum({value}) OVER ({rows} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        summary="sum({value})",
        carried="sum({summary}) OVER ({slabs} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        combined="coalesce({carried}, {own})",
    )


POSITION = running_sum("1")
GROUP_SIZE = group_sum("1")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    ``rows`` has an extra ``slab`` column with the range partition ID, null for groups that were not
    split. Calculations return a new instance, so they can be chained.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_slabs: bool

    @classmethod
    def cut_all(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range partition every group. Intended for a few large groups, such as years.

        Spark picks range boundaries by random sampling, so the result is materialized to keep them stable.
        """
        partitioned = extend(
            rows.repartitionByRange(*keys, *order), slab="spark_partition_id()"
        )
        return cls(materialize(partitioned, "slabs"), keys, order, has_slabs=True)

    @classmethod
    def cut_hot(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_rows: int | None = None,
        sample_from: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Range partition only groups of about ``hot_rows`` rows or more; use plain windows if there are none.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``sample_from``
        for hot key detection. Each row is then computed only once.
        """
        is_hot = build_hot_key_predicate(
            rows if sample_from is None else sample_from, keys, hot_rows
        )
        unsplit_rows = extend(rows, slab="CAST(NULL AS INT)")
        if is_hot is None:
            return cls(unsplit_rows, keys, order, has_slabs=False)
        hot_key_rows = rows.where(is_hot)
        split_groups = cls.cut_all(
            (
                hot_key_rows
                if sample_from is None
                else materialize(hot_key_rows, "hot-groups")
            ),
            keys,
            order,
        )
        return replace(
            split_groups,
            rows=union(unsplit_rows.where(f"NOT {is_hot}"), split_groups.rows),
        )

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def subdivide(self, **keys: str) -> "OrderedGroups":
        """Add computed grouping keys. Rows with equal values must be contiguous in the sort order."""
        return replace(self, rows=extend(self.rows, **keys), keys=[*self.keys, *keys])

    def calculate(self, **calculations: WindowCalculation) -> "OrderedGroups":
        """Add a column for each calculation, evaluating them together in one pass over the rows."""
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        window_params = {
            "rows": f"PARTITION BY {keys}, slab ORDER BY {order}",
            "slabs": "PARTITION BY group_key ORDER BY slab",
            "order": f"struct({order})",
        }
        local_exprs = {}
        summary_exprs = {}
        carry_exprs = {}
        combined_exprs = {}
        for name, calculation in calculations.items():
            params = {
                **window_params,
                "value": calculation.value,
                "own": name,
                "summary": name,
                "carried": f"carried_{name}",
            }
            local_exprs[name] = calculation.own.format(**params)
            summary_exprs[name] = calculation.summary.format(**params)
            carry_exprs[params["carried"]] = calculation.carried.format(**params)
            combined_exprs[name] = calculation.combined.format(**params)

        local_results = project(self.rows, "*", **local_exprs)
        if not self.has_slabs:
            return replace(self, rows=local_results)

        # A struct join key is null-safe: fields are compared with nulls equal, as in GROUP BY.
        group_key_expr = f"struct({keys})"
        split_rows = extend(
            self.rows.where("slab IS NOT NULL"), group_key=group_key_expr
        )
        summaries = summarize(split_rows, ["group_key", "slab"], **summary_exprs)
        carry_values = project(
            summaries,
            "group_key",
            "slab",
            n_slabs="count(*) OVER (PARTITION BY group_key)",
            **carry_exprs,
        )
        # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
        corrections = F.broadcast(carry_values.where("n_slabs > 1").drop("n_slabs"))
        joined = extend(local_results, group_key=group_key_expr).join(
            corrections, ["group_key", "slab"], "left"
        )
        return replace(
            self, rows=extend(joined, **combined_exprs).drop("group_key", *carry_exprs)
        )
