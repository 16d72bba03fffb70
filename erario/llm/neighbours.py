"""Approximate nearest-neighbour search by inner product, using random-projection forests.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task builds the forest for
one shard, calibrates against brute force how many leaves the target recall requires, and runs one block of queries.
Candidates are reranked by exact score, and each task emits only the top k per query.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from erario.llm.kernels.forest import RandomProjectionForest, exact_top_k
from erario.operators.frames import extend, project, summarize, top_per_group, union
from erario.operators.skew import build_hot_key_predicate

# Takes k, a shard's vectors and (query, indices of rows with the query's id) pairs; yields (indices, scores) per query.
_SearchFn = Callable[
    [int, np.ndarray, Iterable[tuple[np.ndarray, np.ndarray]]],
    Iterable[tuple[np.ndarray, np.ndarray]],
]

# Approximate number of vector elements per shard and of queries per block.
SHARD_VALUES = 2**22
BLOCK_QUERIES = 2**14
# Replicating a shard to another task and building its forest there costs about as much as this many queries.
_QUERIES_PER_FOREST = 2**10
# Identical rows hash to the same shard, so ids with roughly this many rows are hot keys and are deduplicated first.
_CROWD_ROWS = 2**12


@dataclass(frozen=True)
class ForestConfig:
    """Forest index parameters. More trees need fewer candidates for the same ``recall`` but take longer to build."""

    n_trees: int = 32
    leaf_rows: int = 128
    recall: float = 0.97
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.leaf_rows < 2 or not 0 < self.recall <= 1:
            raise ValueError(f"not a usable forest: {self}")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's approximate top ``count`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have columns ``vec_id`` and ``embedding``. The score is the exact inner product in double precision,
    ties go to the lower id, and a query never matches its own id. If there are too few candidates, all are returned.

    Rows are ignored if their id is null or their vector is null, empty or all zeros, or contains a null or non-finite
    value. Vectors of different dimensions never match. An id with several rows appears at most once per query, with
    its best score.
    """
    return _run_search(vectors, queries, count, partial(_search_forest, forest))


def measure_recall(
    found: DataFrame, vectors: DataFrame, queries: DataFrame, count: int = 20
) -> float:
    """Return the recall of ``found`` against a brute-force search, or 1 if the queries have no true neighbours."""
    ground_truth = _run_search(vectors, queries, count, _search_brute_force)
    with_hits = ground_truth.join(
        project(found, "query_id", "vec_id", is_found="1D"),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.selectExpr("coalesce(avg(coalesce(is_found, 0)), 1)").first()[0]


def _run_search(
    vectors: DataFrame, queries: DataFrame, count: int, search: _SearchFn
) -> DataFrame:
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = math.ceil(
        (vectors.selectExpr("sum(length)").first()[0] or 1) / SHARD_VALUES
    )
    n_queries, n_query_values = queries.selectExpr(
        "count(*)", "coalesce(sum(length), 1)"
    ).first()
    n_blocks = math.ceil(max(n_queries / BLOCK_QUERIES, n_query_values / SHARD_VALUES))
    # Use smaller blocks to fill idle cores, as long as each block has enough queries to amortize building a forest.
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // n_shards
    n_blocks = max(n_blocks, min(cores_per_shard, n_queries // _QUERIES_PER_FOREST))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        tile_cols = {
            bucket_col: f"pmod(hash(vec_id, embedding), {n_buckets})",
            replica_col: f"explode(sequence(0, {n_replicas - 1}))",
        }
        tiled = extend(
            extend(df, **tile_cols), tile=f"shard * {n_blocks} + block"
        ).drop(*tile_cols)
        # Tiles are small but compute-heavy, so give each one its own partition.
        return tiled.repartitionById(n_shards * n_blocks, "tile").groupBy(
            "tile", "length"
        )

    shards = group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    matches = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_tile(shard, block, count, search),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    # Deduplicate across tiles, since rows with the same id may land in different ones.
    deduplicated = summarize(
        matches.repartition("query_id"), ["query_id", "vec_id"], score="max(score)"
    )
    top_matches = top_per_group(deduplicated, ["query_id"], "score DESC, vec_id", count)
    return project(top_matches, "query_id", "pos AS rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # This also drops vectors with a null element, for which array_contains returns null.
    has_no_nan = "NOT array_contains(embedding, float('NaN'))"
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    with_length = project(
        rows, "CAST(vec_id AS BIGINT) AS vec_id", "embedding", length="size(embedding)"
    )
    valid = with_length.where(
        f"vec_id IS NOT NULL AND {has_no_nan} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )
    if is_hot_key := build_hot_key_predicate(with_length, ["vec_id"], _CROWD_ROWS):
        return union(
            valid.where(f"NOT {is_hot_key}"), valid.where(is_hot_key).distinct()
        )
    return valid


def _search_tile(
    shard: pa.Table, block: pa.Table, count: int, search: _SearchFn
) -> pa.Table:
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _to_deduplicated_arrays(
            shard
        ), _to_deduplicated_arrays(block)
        self_indices = map(
            np.arange, ids.searchsorted(query_ids), ids.searchsorted(query_ids, "right")
        )
        # Fetch enough rows to cover ``count`` distinct ids in the worst case.
        n_rows = int(np.sort(np.unique_counts(ids).counts)[-count:].sum())
        for query_id, (indices, scores) in zip(
            query_ids, search(n_rows, vectors, zip(queries, self_indices))
        ):
            matches.append((np.full(len(indices), query_id), ids[indices], scores))
    return _top_k_ids(
        pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        ),
        count,
    )


def _top_k_ids(matches: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` distinct vector ids per query id, each with its highest score."""
    deduplicated = matches.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = deduplicated.rename_columns(matches.column_names).sort_by(sort_keys)
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(ranked)) - query_ids.searchsorted(query_ids) < count
    )


def _to_deduplicated_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors as NumPy arrays sorted by id, with duplicate rows removed."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    _, unique_indices = np.unique(ids, return_index=True)
    if len(unique_indices) < len(ids):
        _, unique_indices = np.unique(
            np.column_stack([ids, vectors.view(np.int64)]), axis=0, return_index=True
        )
    return ids[unique_indices], vectors[unique_indices]


def _search_forest(
    settings: ForestConfig, count: int, vectors: np.ndarray, queries: Iterable
) -> Iterable:
    forest = RandomProjectionForest(
        vectors, settings.n_trees, settings.leaf_rows, settings.seed
    )
    return forest.search(
        queries, count, forest.leaves_for_recall(count, settings.recall)
    )


def _search_brute_force(count: int, vectors: np.ndarray, queries: Iterable) -> Iterable:
    for query, self_indices in queries:
        indices, scores = exact_top_k(vectors, query, count + len(self_indices))
        non_self = np.flatnonzero(~np.isin(indices, self_indices))[:count]
        yield indices[non_self], scores[non_self]
