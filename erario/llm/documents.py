"""Helpers for joining annotations back to their source documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.frames import first_per_group, project, summarize
from erario.operators.skew import Lookup

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "CAST(text AS STRING)"
# Join key that distinguishes rows even when ids are null or duplicated. Struct comparison is null-safe.
ROW_KEY = f"named_struct('id', {DOC_ID}, 'digest', xxhash64({TEXT}))"
ROW_KEY_TYPE = "STRUCT<id: BIGINT, digest: BIGINT>"


def annotate(docs: DataFrame, annotations: Lookup, /, **columns: str) -> DataFrame:
    """Add ``columns`` to the documents, replacing existing columns of the same name in place.

    ``annotations`` has at most one row per ``key``, a ``ROW_KEY``. The expressions can reference ``text`` and the
    annotation columns, which are null for documents without an annotation.
    """
    existing = [
        (columns.get(name.lower(), f"own_{index}"), name)
        for index, name in enumerate(docs.columns)
    ]
    existing_names = {name.lower() for name in docs.columns}
    added = [
        (expr, name) for name, expr in columns.items() if name not in existing_names
    ]
    return _join_annotations(add_row_key(docs), annotations).select(
        *(F.expr(expr).alias(name) for expr, name in existing + added)
    )


def filter_documents(docs: DataFrame, annotations: Lookup, condition: str) -> DataFrame:
    """Filter documents by their annotations, leaving rows unchanged. ``condition`` is an expression as in ``annotate``."""
    return restore_original_columns(
        _join_annotations(add_row_key(docs), annotations).where(condition), docs
    )


def add_row_key(docs: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Add ``text`` and ``key``, renaming the original columns by position to avoid name collisions."""
    return docs.selectExpr("*", TEXT, key).toDF(
        *_positional_column_names(docs), "text", "key"
    )


def restore_original_columns(keyed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the original columns from a DataFrame derived from ``add_row_key(docs)`` and restore their names."""
    return keyed_docs.select(*_positional_column_names(docs)).toDF(*docs.columns)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping ``[start, stop)`` spans. Each key group must belong to a single document."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start, stop"
    # Deduplicate spans from duplicate rows before the shuffle, so a window holds at most one document's spans.
    deduped = spans.select(*keys, "start", "stop").distinct()
    with_max_stop = project(
        deduped,
        "*",
        reach=f"max(stop) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    with_run_id = project(
        with_max_stop, "*", run=f"sum(if(start <= reach, 0, 1)) OVER ({window})"
    )
    return summarize(
        with_run_id, [*keys, "run"], start="min(start)", stop="max(stop)"
    ).drop("run")


def collect_spans_by_document(spans: DataFrame) -> Lookup:
    """Collect the merged spans for each ``key`` into a sorted ``spans`` array."""
    merged = merge_spans(spans, ["key"])
    return Lookup.computed(
        summarize(
            merged, ["key"], spans="sort_array(collect_list(struct(start, stop)))"
        ),
        ["key"],
    )


def total_span_length(spans: str) -> str:
    """Return an expression for the total length of an array of disjoint spans; 0 if the array is null."""
    return f"coalesce(aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start), 0)"


def span_gaps(spans: str, length: str) -> str:
    """Return an expression for the gaps before, between and after sorted spans, up to ``length``."""
    start = f"coalesce(get({spans}, n - 1).stop, 0)"
    stop = f"coalesce(get({spans}, n).start, {length})"
    return f"transform(sequence(0, size({spans})), n -> named_struct('start', {start}, 'stop', {stop}))"


def bind_variable(name: str, value: str, expression: str) -> str:
    """Bind ``value`` to ``name`` in ``expression``. Unlike a column, it is not re-evaluated or copied in a lambda."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    Documents are deduplicated by id, keeping the text that sorts first.
    """
    valid_labels = project(
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)"), "label", doc_id=DOC_ID
    )
    deduped_labels = summarize(
        valid_labels, ["doc_id"], label="CAST(max(label) AS INT)"
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = project(docs, doc_id=DOC_ID, text=TEXT).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return first_per_group(labelled_docs, ["doc_id"], "text")


def _join_annotations(keyed_docs: DataFrame, annotations: Lookup) -> DataFrame:
    return annotations.join(keyed_docs, spread_by=None, how="left")


def _positional_column_names(docs: DataFrame) -> list[str]:
    return [f"own_{index}" for index in range(len(docs.columns))]
