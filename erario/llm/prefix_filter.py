"""Prefix filtering: split many documents that share a template into small groups without losing any similar pair.

Shingles are ordered by document frequency, rarest first. The overlap of two documents is bounded by the shingles from
their first common one onwards, so if they are similar, that shingle is in a short prefix of both. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.kernels.batches import iter_row_slices
from erario.llm.kernels.minhash import shingle_sets
from erario.operators.frames import extend, project, summarize
from erario.operators.skew import Lookup
from erario.sources.scratch import Materializer


def group_by_rare_shingles(
    docs: DataFrame, shingle_words: int, min_percent: int, keep: Materializer
) -> DataFrame:
    """Group documents (``doc_id``, ``label``, ``text``) and return one row per member, with ``centre`` as the group id.

    Any two similar documents with different labels share a group in which at least one of them has ``is_core`` set.
    """

    def join_shingle_stats(
        df: DataFrame, condition: str, **aggregates: str
    ) -> DataFrame:
        shingle_stats = keep(
            summarize(df, ["shingle"], **aggregates).where(condition),
            "shingle-summaries",
        )
        return Lookup.shuffled(shingle_stats, ["shingle"]).join(df, spread_by="doc_id")

    schema = "doc_id BIGINT, label BIGINT, n_shingles BIGINT, shingle BIGINT"
    shingles = keep(
        docs.mapInArrow(partial(_explode_shingles, shingle_words), schema), "shingles"
    )
    suffix_length = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY n_holders DESC, shingle)"
    )
    ranked = extend(
        join_shingle_stats(shingles, "n_holders > 1", n_holders="count(*)"),
        n_left=suffix_length,
    )
    # Upper bound on the size of a similar document, assuming this is the first shingle the two share.
    max_match_size = f"({100 + min_percent}L * n_left - {min_percent} * n_shingles) DIV {min_percent}"
    prefixes = ranked.where(f"100L * n_left >= {min_percent} * n_shingles")
    prefixes = keep(
        project(prefixes, *shingles.columns, reach=max_match_size), "prefixes"
    )

    has_mixed_labels = "min(label) < max(label)"
    with_bounds = join_shingle_stats(
        prefixes,
        "is_mixed",
        is_mixed=has_mixed_labels,
        smallest="min(n_shingles)",
        longest_reach="max(reach)",
    )
    candidates = keep(
        with_bounds.where("reach >= smallest AND longest_reach >= n_shingles").select(
            *prefixes.columns
        ),
        "prefixes",
    )
    members = join_shingle_stats(
        candidates, "is_mixed", is_mixed=has_mixed_labels, centre="min(doc_id)"
    )
    return summarize(
        members,
        ["centre", "doc_id", "label"],
        n_shingles="max(n_shingles)",
        is_core="any(reach >= n_shingles)",
    )


def _explode_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_slices(batches):
        sets = shingle_sets(texts, shingle_words)
        sizes = np.array([len(hashes) for hashes in sets])
        doc_columns = {
            "doc_id": batch["doc_id"].to_numpy(),
            "label": batch["label"].to_numpy(),
            "n_shingles": sizes,
        }
        exploded_columns = {
            name: values.repeat(sizes) for name, values in doc_columns.items()
        }
        yield pa.record_batch(
            {**exploded_columns, "shingle": np.concatenate(sets).view(np.int64)}
        )
