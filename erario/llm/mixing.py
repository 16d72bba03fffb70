"""Mix data sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its documents in random order. A document's virtual finish time is the cumulative size of its
queue up to and including it, divided by the source's target. Merging the queues by finish time keeps every prefix of
the mix at the target proportions. A queue stops once it reaches its target, and the mix stops at the total budget.

Only ids and sizes are sorted. Both running sums are range-partitioned, so no source has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from erario.llm.documents import DOC_ID, TEXT, add_row_key, restore_original_columns
from erario.operators.frames import extend, project, summarize, union
from erario.operators.ordered import POSITION, OrderedGroups, running_sum
from erario.operators.skew import Lookup
from erario.sources.scratch import materialize

WORD_COUNT = rf"regexp_count({TEXT}, r'[^\x20\x09-\x0D]+')"

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "named_struct('source', CAST(source AS STRING))"
_MIX_ROW_KEY = f"named_struct('id', {DOC_ID}, 'digest', xxhash64({TEXT}, source IS NULL, CAST(source AS STRING)))"
_SCHEDULE_ORDER = ["finish", "epoch", "draw", "key"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``schedule`` has one row per sampled document copy, with its ``start`` offset in the mix."""

    docs: DataFrame
    sizes: DataFrame
    repeated: Lookup
    targets: Lookup
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per row."""
        with_copies = self.sizes.join(
            summarize(self.schedule, ["key"], copies="count(*)"), "key", "left"
        )
        return project(
            self.targets.join(with_copies, spread_by="key"),
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            taken="size * coalesce(copies, 0)",
            source="queue.source",
            copies="coalesce(copies, 0)",
        )

    def documents(self, in_order: bool = False) -> DataFrame:
        """Return one row per sampled document copy, with all original columns.

        With ``in_order``, every prefix of the result has the target proportions, at the cost of a global sort of
        the texts.
        """
        keyed_docs = _disambiguate_keys(
            add_row_key(self.docs, _MIX_ROW_KEY).drop("text"), self.repeated
        )
        sampled = Lookup.shuffled(self.schedule, ["key"]).join(
            keyed_docs, spread_by=None
        )
        return restore_original_columns(
            sampled.orderBy(*_SCHEDULE_ORDER) if in_order else sampled, self.docs
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: str = WORD_COUNT,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the corpus size. ``docs`` must have a ``source`` column.

    ``weights`` has columns ``source`` and ``weight``. The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its own size and the excess redistributed to the others. ``size`` is a SQL expression that
    defaults to the word count. Each source ends up within one document of its target. The result is deterministic
    for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source or id, and null text has size 0. Sources with no positive weight or with zero
    size contribute nothing. Duplicate rows are all counted and sampled individually. Ties in finish time are broken
    by the seeded random order.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget may not be negative, and at least one epoch is needed"
        )
    raw_sizes = project(
        docs,
        key=_MIX_ROW_KEY,
        queue=_SOURCE_KEY,
        size=f"CAST(coalesce({size}, 0) AS BIGINT)",
    )
    raw_sizes = materialize(raw_sizes, "sizes")
    duplicate_keys = Lookup.computed(
        summarize(raw_sizes, ["key"], n="count(*)").where("n > 1").drop("n"), ["key"]
    )
    sizes = _disambiguate_keys(raw_sizes, duplicate_keys)

    source_weights = summarize(
        project(weights, "weight", queue=_SOURCE_KEY),
        ["queue"],
        weight="CAST(max(weight) AS DOUBLE)",
    )
    sources = summarize(sizes, ["queue"], source_size="sum(size)").join(
        source_weights, "queue", "left"
    )
    sources = extend(
        sources, weight="greatest(weight, 0D)", most=f"source_size * {max_epochs:d}"
    )
    sources = materialize(sources, "sources")
    budget = budget_share * (sources.selectExpr("sum(source_size)").first()[0] or 0)
    target_expr = f"least(most, weight * {_size_per_weight(sources, budget)!r}D)"
    targets = Lookup.of(
        project(sources, "queue", "source_size", target=target_expr), ["queue"]
    )

    randomized = extend(sizes, draw=f"xxhash64({seed:d}, key)")
    queues = OrderedGroups.cut_all(randomized, ["queue"], ["draw", "key"]).calculate(
        queued=running_sum("size")
    )
    epoch_rows = extend(
        targets.join(queues.rows, spread_by="key"),
        epoch=f"explode(sequence(0, {max_epochs - 1}))",
    )
    eligible = extend(epoch_rows, queued="epoch * source_size + queued").where(
        "queued - size < target"
    )
    finish_times = project(
        eligible, "key", "draw", "epoch", "size", finish="queued / target", mix="0"
    )
    ordered = OrderedGroups.cut_all(finish_times, ["mix"], _SCHEDULE_ORDER)
    within_budget = ordered.calculate(spent=running_sum("size")).rows.where(
        f"spent <= {budget!r}D"
    )
    return MixPlan(
        docs,
        sizes,
        duplicate_keys,
        targets,
        project(within_budget, *_SCHEDULE_ORDER, start="spent - size"),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the distinct sources, sorted by code point with nulls last."""
    sources = project(docs, source="CAST(source AS STRING)").distinct()
    ordered = OrderedGroups.cut_all(
        extend(sources, mix="0", is_null="source IS NULL"),
        ["mix"],
        ["is_null", "source"],
    )
    weight_literals = ", ".join(f"{float(weight)!r}D" for weight in pattern)
    numbered = ordered.calculate(position=POSITION).rows
    return project(
        numbered,
        "source",
        weight=f"array({weight_literals})[(position - 1) % {len(pattern)}]",
    )


def _disambiguate_keys(df: DataFrame, duplicate_keys: Lookup) -> DataFrame:
    """Make ``key`` unique by adding a sequence number. Rows that share a key are numbered in content hash order."""
    numbered = extend(df, twin="1L")
    if not duplicate_keys.entries.isEmpty():
        # Salt by partition id, the only thing that distinguishes identical rows.
        unique_rows, duplicates = (
            duplicate_keys.join(df, spread_by="spark_partition_id()", how=how)
            for how in ("anti", "semi")
        )
        duplicates = project(
            duplicates,
            "*",
            content="xxhash64(to_json(struct(*)))",
            serial="monotonically_increasing_id()",
        )
        ordered = OrderedGroups.cut_hot(
            materialize(duplicates, "twins"), ["key"], ["content", "serial"]
        )
        numbered_duplicates = ordered.calculate(twin=POSITION).rows.select(
            *numbered.columns
        )
        numbered = union(extend(unique_rows, twin="1L"), numbered_duplicates)
    return extend(numbered, key="struct(key.id, key.digest, twin)").drop("twin")


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the allocation per unit of weight by water-filling, redistributing the excess from capped sources."""
    unit_size, n_capped = 0.0, -1
    while True:
        is_capped = f"most <= weight * {unit_size!r}D"
        stats = sources.selectExpr(
            f"count_if({is_capped}) AS n_full",
            f"sum(if({is_capped}, most, 0)) AS given",
            f"sum(if({is_capped}, 0, weight)) AS open_weight",
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return unit_size
        unit_size = max(unit_size, (budget - stats.given) / stats.open_weight)
        n_capped = stats.n_full
