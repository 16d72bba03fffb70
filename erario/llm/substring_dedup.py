"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle in every merge pass. Instead, Spark co-locates text that could
contain duplicate substrings, and each task merges the BWTs of its own shards (``kernels.bwt``):

1. Every window gets an *anchor* that depends only on its bytes. A window with a unique anchor cannot be a duplicate.
2. Each remaining anchor is assigned an *owner*, one of the regions in which it occurs. Consecutive windows of a text
   with the same owner form a *passage*, so identical windows always fall in passages with the same owner.
3. Distinct passages are partitioned by owner. Oversized owners, such as those with thousands of near-duplicates, have
   their passages processed recursively, with longer anchors and smaller regions.
4. Each distinct passage carries the position of its first occurrence through the merge. All other occurrences are
   exact duplicates of it, so the merge results never need to be joined back to them.

Anchors only determine which windows are compared. Duplicates are confirmed on the actual bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.functions.batches import iter_sorted_groups
from erario.llm.documents import (
    ROW_KEY,
    ROW_KEY_TYPE,
    TEXT,
    annotate,
    total_span_length,
    span_gaps,
    bind_variable,
    merge_spans,
    collect_spans_by_document,
)
from erario.llm.kernels.anchors import find_anchor_runs
from erario.llm.kernels.batches import collect_texts, iter_row_slices
from erario.llm.kernels.bwt import find_repeated_spans
from erario.operators.frames import extend, project, summarize, union
from erario.operators.skew import Lookup
from erario.sources.scratch import Materializer, working_tables

# Maximum total size of one owner's passages. A merge uses about 150 times as much memory.
MAX_OWNER_BYTES = 2**20
# Small owners are batched into a single merge until they reach this size.
_MERGE_BYTES = 2**17
# Identifies the windows of a document whose start offsets are in ``[start, stop)``.
_SPAN_COLUMNS = ["doc", "start", "stop"]


@dataclass(frozen=True)
class _AnchorLevel:
    """Anchor settings for one recursion level.

    Anchors are ``slack`` bytes shorter than a window. Regions and passages hold at most ``region`` windows.
    """

    slack: int
    region: int


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Returns the documents with ``n_bytes``, ``n_removed``, ``removed`` (maximal spans, as UTF-8 byte offsets) and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end mid-character. All occurrences are
    removed, including the first. They may overlap or share a document, but never cross a document boundary.

    Null text is treated as empty. Ids are ignored and may be null. A duplicate row counts as another occurrence.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string has at least one byte")
    # At the last level an anchor is the whole window, so an owner has only as many distinct windows as its region.
    levels = [
        _AnchorLevel(min_bytes // 2, 2**14),
        _AnchorLevel(min_bytes // 16, 2**5),
        _AnchorLevel(0, 4),
    ]
    texts = project(
        docs, key=ROW_KEY, text=f"CAST({TEXT} AS BINARY)", is_copied="false"
    )
    with working_tables() as materialize:
        windows = _find_repeated_windows(
            extend(texts, doc="key", start="0"), min_bytes, levels, materialize
        )
        removed_spans = collect_spans_by_document(_windows_to_spans(windows, min_bytes))

    segment_expr = (
        "CAST(substring(bytes, gap.start + 1, gap.stop - gap.start) AS STRING)"
    )
    concat_expr = f"array_join(transform({span_gaps('spans', 'length(bytes)')}, gap -> {segment_expr}), '')"
    remaining_text_expr = f"if(spans IS NULL, coalesce(text, ''), {bind_variable('bytes', 'CAST(text AS BINARY)', concat_expr)})"
    return annotate(
        docs,
        removed_spans,
        n_bytes="CAST(coalesce(octet_length(text), 0) AS BIGINT)",
        n_removed=total_span_length("spans"),
        removed="coalesce(spans, array())",
        kept=f"CAST({remaining_text_expr} AS BINARY)",
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, levels: Sequence[_AnchorLevel], keep: Materializer
) -> DataFrame:
    """Return window spans with a ``weight``. A window's total weight is positive if it is duplicated, otherwise 0.

    Each text begins at byte offset ``start`` of ``doc``. Texts flagged ``is_copied`` are known duplicates.
    """
    level, *finer_levels = levels
    passages = keep(_find_candidate_passages(texts, length, level, keep), "passages")
    distinct_passages = summarize(
        passages,
        ["owner", "key", "text"],
        is_copied="count(*) > 1 OR any(is_copied)",
        place=f"min(struct({', '.join(_SPAN_COLUMNS)}))",
    )
    distinct_passages = keep(
        distinct_passages.select("owner", "key", "text", "is_copied", "place.*"),
        "distinct-passages",
    )

    # Every occurrence of a passage counts as a duplicate except the first, which counts only where a merge flags it.
    weighted_spans = [
        project(passages, *_SPAN_COLUMNS, weight="1"),
        project(distinct_passages, *_SPAN_COLUMNS, weight="-1"),
    ]
    if finer_levels:
        owner_sizes = summarize(
            distinct_passages, ["owner"], n_bytes="sum(length(text))"
        )
        oversized_owners = Lookup.computed(
            owner_sizes.where(f"n_bytes > {MAX_OWNER_BYTES}").select("owner"), ["owner"]
        )
        if not oversized_owners.entries.isEmpty():
            weighted_spans.append(
                _find_repeated_windows(
                    oversized_owners.join(distinct_passages, "key", "semi").drop(
                        "owner"
                    ),
                    length,
                    finer_levels,
                    keep,
                )
            )
            distinct_passages = oversized_owners.join(distinct_passages, "key", "anti")
    by_owner = distinct_passages.repartition("owner").sortWithinPartitions("owner")
    repeated_spans = by_owner.mapInArrow(
        partial(_find_repeats_by_owner, length),
        f"doc {ROW_KEY_TYPE}, start INT, stop INT",
    )
    return union(*weighted_spans, extend(repeated_spans, weight="1"))


def _windows_to_spans(windows: DataFrame, length: int) -> DataFrame:
    """Convert each run of repeated windows to a byte span with ``key``, ``start`` and ``stop``."""
    boundaries = windows.selectExpr(
        "doc AS key", "stack(2, start, weight, stop, -weight) AS (edge, step)"
    )
    # All repeated windows in a document have the same total weight, so positive and negative deltas alternate.
    deltas = summarize(boundaries, ["key", "edge"], step="sum(step)").where("step <> 0")
    stop_expr = f"lead(edge) OVER (PARTITION BY key ORDER BY edge) + {length - 1}"
    return (
        project(deltas, "key", "step", start="edge", stop=stop_expr)
        .where("step > 0")
        .drop("step")
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, level: _AnchorLevel, keep: Materializer
) -> DataFrame:
    """Return passages that may be duplicated, with their position, ``owner``, ``text`` and text hash as ``key``."""
    schema = texts.selectExpr(
        "key", "0 AS start", "0 AS stop", "0L AS anchor", "is_copied"
    ).schema.toNullable()
    find_anchors = partial(_find_anchors, length, length - level.slack)
    anchor_runs = keep(
        texts.select("key", "text", "is_copied").mapInArrow(find_anchors, schema),
        "anchors",
    )
    anchors = summarize(
        anchor_runs,
        ["anchor"],
        owner=f"min(xxhash64(key, start DIV {level.region}))",
        shared="count(*) > 1 OR any(is_copied)",
    )
    owners = Lookup.shuffled(
        keep(anchors.where("shared").drop("shared"), "owners"), ["anchor"]
    )
    owner_spans = merge_spans(
        owners.join(anchor_runs, spread_by="key, start"), ["key", "owner"]
    )
    chunks = extend(
        owner_spans, offset=f"explode(sequence(start, stop - 1, {level.region}))"
    )
    passage_ranges = project(
        chunks,
        "key",
        "owner",
        "offset",
        size=f"least(stop - offset, {level.region}) + {length - 1}",
    )
    ranges_by_text = summarize(
        passage_ranges, ["key"], wanted="collect_list(struct(owner, offset, size))"
    )

    texts_with_ranges = Lookup.of(
        keep(ranges_by_text, "wanted-passages"), ["key"]
    ).join(texts, spread_by=None)
    slice_expr = "transform(wanted, part -> struct(part.owner, part.offset, substring(bytes, part.offset + 1, part.size)))"
    passages = texts_with_ranges.selectExpr(
        "doc",
        "start",
        "is_copied",
        f"inline({bind_variable('bytes', 'text', slice_expr)}) AS (owner, offset, text)",
    )
    stop_expr = f"start + offset + length(text) - {length - 1}"
    return extend(
        passages, key="unhex(sha2(text, 256))", start="start + offset", stop=stop_expr
    ).drop("offset")


def _find_anchors(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_slices(batches):
        text_indices, starts, stops, anchors = find_anchor_runs(
            texts, length, anchor_bytes
        )
        yield pa.record_batch(
            {
                "key": rows["key"].take(text_indices),
                "start": starts.astype(np.int32),
                "stop": stops.astype(np.int32),
                "anchor": anchors,
                "is_copied": rows["is_copied"].take(text_indices),
            }
        )


def _find_repeats_by_owner(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for _, passages in iter_sorted_groups(batches, "owner"):
        buffer.append(passages)
        buffered_bytes += passages["text"].nbytes
        if buffered_bytes >= _MERGE_BYTES:
            yield _find_repeats_in_passages(pa.concat_tables(buffer), length)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_repeats_in_passages(pa.concat_tables(buffer), length)


def _find_repeats_in_passages(passages: pa.Table, length: int) -> pa.RecordBatch:
    passage_indices, starts, stops = find_repeated_spans(
        collect_texts(passages["text"]), passages["is_copied"].to_numpy(), length
    )
    offsets = passages["start"].to_numpy()[passage_indices]
    return pa.record_batch(
        {
            "doc": passages["doc"].take(passage_indices).combine_chunks(),
            "start": (offsets + starts).astype(np.int32),
            "stop": (offsets + stops - length + 1).astype(np.int32),
        }
    )
