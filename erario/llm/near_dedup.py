"""Near-duplicate clustering with one-permutation MinHash, LSH banding and star-shaped candidate graphs.

1. Sketch every text map-side. Among documents with identical shingle sets, only the lowest id is processed further.
2. Connect each member of an LSH bucket to the bucket's lowest id, its centre. A centre's edges form its *star*.
3. Co-locate a star's texts in one *tile* (a group compared within one task), or in several if the star is large. In each
   tile, verify the edges on the full shingle sets and compare leaves that do not match the centre with each other.
4. If a multi-tile star is still disconnected, compare its *outliers* (the leaves outside its largest component) with
   all other leaves, block by block. No candidate is lost, and a large near-duplicate cluster still takes linear work.
5. If a star has too many outliers for that, as with pages sharing a template, first split it losslessly with
   ``prefix_filter``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.functions.batches import iter_sorted_groups
from erario.llm.documents import DOC_ID, ROW_KEY, ROW_KEY_TYPE, TEXT, filter_documents
from erario.llm.kernels.batches import collect_texts, iter_row_slices
from erario.llm.kernels.minhash import MinHasher, cluster_similar_sets, shingle_sets
from erario.llm.prefix_filter import group_by_rare_shingles
from erario.operators.components import find_connected_components
from erario.operators.frames import extend, first_per_group, project, summarize, union
from erario.operators.skew import Lookup
from erario.sources.scratch import Materializer, materialize, working_tables

# Approximate size of one block of a star: this many shingles, or this many documents if they are short.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 256
# Each outlier block costs one extra shuffle of its entire star.
MAX_STRAY_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    The default banding misses about two in a million pairs at exactly 80% similarity, and far fewer above that.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 56
    band_rows: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"not a usable similarity: {self}")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document is represented by its set of
    distinct shingles, or by a single shingle of all its words if it is too short. Two documents are linked if
    the Jaccard similarity of their sets is at least ``min_percent`` percent.

    Texts that are null or contain no words are never linked. Rows with a null id are not linked either; they are
    kept and have a null component. Duplicate rows get the same result. Different texts with the same id each get
    their own result, but count as linked if that id is the lowest among the copies of both.
    """
    return _cluster_documents(docs, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all their columns, deduplicated by id and text."""
    key_counts = summarize(
        _cluster_documents(docs, similarity), ["key", "kept"], n_rows="count(*)"
    )
    duplicate_keys = Lookup.computed(
        key_counts.where("NOT kept OR n_rows > 1").drop("n_rows"), ["key"]
    )
    unique_rows = filter_documents(docs, duplicate_keys, "kept IS NULL")
    if duplicate_keys.entries.where("kept").isEmpty():
        return unique_rows
    exact_duplicates = project(
        filter_documents(docs, duplicate_keys, "kept"), whole="struct(*)", key=ROW_KEY
    )
    return unique_rows.union(
        first_per_group(exact_duplicates, ["key"], "to_json(whole)").select("whole.*")
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = project(docs, doc_id=DOC_ID, text=TEXT, key=ROW_KEY)
    with working_tables() as keep:
        schema = f"doc_id BIGINT, key {ROW_KEY_TYPE}, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
        sketches = keep(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema), "sketches"
        )
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").drop(
            "key"
        )
        representatives = keep(
            first_per_group(valid_sketches, ["digest"], "doc_id"), "originals"
        )
        stars = keep(_build_candidate_stars(representatives, keep), "stars")
        members = Lookup.of(
            keep(stars.select("doc_id").distinct(), "members"), ["doc_id"]
        )
        candidates = keep(
            members.join(texts.drop("key"), spread_by=None, how="semi"), "candidates"
        )
        if candidates.count() > members.entries.count():
            # Tiles are sized by distinct documents, so drop duplicate rows first.
            candidates = keep(candidates.distinct(), "candidates")

        roots = _find_component_roots(
            stars, candidates, similarity, keep
        ).withColumnRenamed("node", "doc_id")
        components = project(
            representatives.join(roots, "doc_id", "left"),
            "digest",
            root="coalesce(root, doc_id)",
        )
        with_roots = Lookup.shuffled(components, ["digest"]).join(
            sketches, spread_by="doc_id", how="left"
        )
        component_expr = "if(doc_id IS NULL, NULL, coalesce(root, doc_id))"
        result = project(
            with_roots,
            "key",
            "doc_id",
            "n_shingles",
            component_id=component_expr,
            kept=f"doc_id <=> {component_expr}",
        )
        return materialize(result, "near-duplicates")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(similarity.bands, similarity.band_rows)
    for batch, texts in iter_row_slices(batches):
        sets = shingle_sets(texts, similarity.shingle_words)
        buckets = hasher.buckets(sets).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_shingles": [len(hashes) for hashes in sets],
                "digest": [hashlib.sha256(hashes).digest()[:16] for hashes in sets],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(0, len(buckets) + 1, similarity.bands), buckets
                ),
            }
        )


def _build_candidate_stars(sketches: DataFrame, keep: Materializer) -> DataFrame:
    """Pair each star's ``centre`` with itself and with each of its leaves."""
    members = project(sketches, "doc_id", "n_shingles", bucket="explode(buckets)")
    buckets = summarize(
        members, ["bucket"], centre="min(doc_id)", highest="max(doc_id)"
    )
    centres = Lookup.shuffled(
        keep(buckets.where("centre < highest").drop("highest"), "centres"), ["bucket"]
    )
    return summarize(
        centres.join(members, spread_by="doc_id"),
        ["centre", "doc_id"],
        n_shingles="max(n_shingles)",
    )


def _find_component_roots(
    stars: DataFrame, texts: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest id reachable through similar documents that share a bucket."""
    star_sizes = summarize(stars, ["centre"], blocks=_block_count(_shingle_weight()))
    large_stars = Lookup.of(
        keep(star_sizes.where("blocks > 1"), "large-stars"), ["centre"]
    )
    roots = find_connected_components(
        _confirm(texts, _assign_star_tiles(stars, large_stars), similarity)
    )
    if large_stars.entries.isEmpty():
        return roots

    leaves = large_stars.join(
        stars.where("doc_id <> centre"), spread_by="doc_id", how="semi"
    )
    labelled = leaves.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    leaves = keep(
        extend(
            labelled, label="coalesce(root, doc_id)", party="coalesce(root, doc_id)"
        ),
        "leaves",
    )
    unresolved = keep(_find_unresolved_stars(leaves), "unsettled-stars")
    if unresolved.isEmpty():
        return roots

    assignments = _assign_block_pair_tiles(
        leaves, unresolved.where(f"stray_blocks <= {MAX_STRAY_BLOCKS}")
    )
    if not (
        oversized_stars := unresolved.where(f"stray_blocks > {MAX_STRAY_BLOCKS}")
    ).isEmpty():
        members = (
            Lookup.of(oversized_stars, ["centre"])
            .join(leaves, spread_by="doc_id")
            .select("doc_id", "label")
            .distinct()
        )
        member_texts = texts.join(members, "doc_id")
        subgroups = group_by_rare_shingles(
            member_texts, similarity.shingle_words, similarity.min_percent, keep
        )
        subgroups = keep(
            extend(subgroups, party="if(is_core, label, NULL)"), "split-stars"
        )
        assignments = union(
            assignments,
            _assign_block_pair_tiles(
                subgroups, keep(_find_unresolved_stars(subgroups), "unsettled-stars")
            ),
        )
    merged_roots = find_connected_components(_confirm(texts, assignments, similarity))
    remapped = Lookup.shuffled(merged_roots.toDF("root", "lower"), ["root"]).join(
        roots, spread_by="node", how="left"
    )
    return union(project(remapped, "node", root="coalesce(lower, root)"), merged_roots)


def _shingle_weight() -> str:
    """Return a SQL aggregate that sums shingle counts for block sizing, with a minimum weight per document."""
    return f"sum(greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_DOCUMENTS}))"


def _block_count(weight: str) -> str:
    return f"ceil(({weight}) / {BLOCK_SHINGLES})"


def _assign_star_tiles(stars: DataFrame, large: Lookup) -> DataFrame:
    """Assign each leaf to one tile of its star and replicate the centre to all of them."""
    with_blocks = extend(
        large.join(stars, spread_by="doc_id", how="left"), blocks="coalesce(blocks, 1)"
    )
    blocks_expr = "if(doc_id = centre, sequence(0, blocks - 1), array(pmod(xxhash64(centre, doc_id), blocks)))"
    return project(
        extend(with_blocks, block=f"explode({blocks_expr})"),
        "doc_id",
        label="doc_id",
        tile="xxhash64(centre, block)",
    )


def _find_unresolved_stars(leaves: DataFrame) -> DataFrame:
    """Return the stars that have outliers, with their ``largest`` group and block counts for it and the outliers.

    Leaves are grouped by ``party``. Leaves in the same group need no comparison, because they are already
    connected or cannot be similar.
    """
    return summarize(
        summarize(leaves, ["centre", "party"], weight=_shingle_weight()),
        ["centre"],
        largest="max_by(party, struct(weight, party))",
        main_blocks=_block_count("max(weight)"),
        stray_blocks=_block_count("sum(weight) - max(weight)"),
    ).where("stray_blocks > 0")


def _assign_block_pair_tiles(leaves: DataFrame, stars: DataFrame) -> DataFrame:
    """Assign the stars' leaves to two-block tiles with at least one outlier block. Outlier blocks are numbered first."""
    with_blocks = Lookup.of(stars, ["centre"]).join(leaves, spread_by="doc_id")
    block_pairs = extend(
        extend(with_blocks, is_stray="NOT party <=> largest", draw="hash(doc_id)"),
        block="if(is_stray, pmod(draw, stray_blocks), stray_blocks + pmod(draw, main_blocks))",
        other="explode(sequence(0, stray_blocks + if(is_stray, main_blocks, 0) - 1))",
    ).where("block <> other")
    return project(
        block_pairs,
        "doc_id",
        "label",
        tile="xxhash64(centre, least(block, other), greatest(block, other))",
    )


def _confirm(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates and return (``node``, ``root``) edges linking the labels of similar documents in each tile.

    ``seats`` holds the document-to-tile assignments.
    """
    tiles = (
        texts.join(seats, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return tiles.mapInArrow(
        partial(_cluster_within_tiles, similarity), "node BIGINT, root BIGINT"
    )


def _cluster_within_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(similarity.bands, similarity.band_rows)
    for _, tile in iter_sorted_groups(batches, "tile"):
        labels = tile["label"].to_numpy()
        sets = shingle_sets(collect_texts(tile["text"]), similarity.shingle_words)
        roots = cluster_similar_sets(
            labels, sets, hasher.buckets(sets), similarity.min_percent
        )
        if (changed := roots != labels).any():
            yield pa.record_batch({"node": labels[changed], "root": roots[changed]})
