"""Find peer districts by the cosine similarity of their budgets per function.

District pairs are never materialized as rows. Districts are compared in *tiles* of bounded size, each a
matrix product that returns only the top k matches per district; the per-tile results are then merged.
Codes are also hashed into bounded buckets called *parts*. A profile (budget vector) has one row per part,
and each tile accumulates its product across parts, so neither rows nor matrices grow with the number of codes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from erario.functions.batches import iter_sorted_groups
from erario.functions.profiles import (
    to_weight_matrix,
    top_k_per_row,
    get_distinct_codes,
)
from erario.operators.facts import (
    BY_FUNCTION_FILTER,
    DISTRICT_FILTER,
    get_current_figures,
)
from erario.operators.frames import extend, project, summarize, top_per_group, union
from erario.operators.skew import Lookup
from erario.sources.scratch import materialize

TILE_SIZE = 2_000
CODES_PER_PART = 256
# Similarities equal to this many decimal places are ties, broken by lowest ubigeo.
_TIE_DECIMALS = 9


def find_provincial_peers(
    facts: DataFrame, count: int = 3, tile_side: int = TILE_SIZE
) -> DataFrame:
    """For each district and year, find the exact nearest neighbours in its province that share a code with it."""
    profiles = extend(
        _build_profiles(facts, ["ubigeo", "anio"]), province="substr(ubigeo, 1, 4)"
    )
    search_profiles = extend(
        materialize(profiles, "profiles"), is_seeker="explode(array(true, false))"
    )
    matches = _find_top_matches(
        search_profiles, ["province", "anio"], count, tile_side
    ).where("similarity > 0")
    return _rank_matches(matches, ["ubigeo", "anio"], count)


def find_national_peers(
    facts: DataFrame, count: int = 5, probes: int = 24, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Find each district's approximate nearest neighbours nationwide, using its budget over all years.

    Similarities are exact, but candidates come from an inverted file (IVF) index. About 2 * sqrt(n) of
    the n districts serve as landmarks. Each district is assigned to its nearest landmark and compared
    with the districts assigned to its ``probes`` nearest landmarks.
    """
    fingerprinted = extend(
        _build_profiles(facts, ["ubigeo"]),
        shape="bit_xor(xxhash64(profile)) OVER (PARTITION BY ubigeo)",
    )
    profiles = materialize(fingerprinted, "profiles")
    # Districts with identical profiles are interchangeable as peers, so cap the duplicates to avoid extra work.
    candidates = top_per_group(
        profiles.where("part = 0").select("ubigeo", "shape"),
        ["shape"],
        "ubigeo",
        count + 1,
    )
    candidates = materialize(candidates, "findable")

    # Each landmark is assigned to itself, so probing count + 1 of them always finds enough peers.
    n_landmarks = max(2 * math.isqrt(candidates.count()), count) + 1
    probes = max(probes, count + 1)
    landmarks = materialize(
        candidates.where("pos = 1")
        .orderBy("shape")
        .limit(n_landmarks)
        .select("ubigeo"),
        "landmarks",
    )
    nearest_landmarks = materialize(
        _find_nearest_landmarks(profiles, landmarks, probes, tile_side),
        "nearest-landmarks",
    )

    indexed_candidates = nearest_landmarks.where("pos = 1").join(
        candidates, "ubigeo", "semi"
    )
    assignments = union(
        extend(nearest_landmarks, is_seeker="true"),
        extend(indexed_candidates, is_seeker="false"),
    ).drop("pos")
    search_profiles = assignments.join(profiles.drop("shape"), "ubigeo")
    return _rank_matches(
        _find_top_matches(search_profiles, ["landmark"], count, tile_side),
        ["ubigeo"],
        count,
    )


def _build_profiles(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build vectors of budget per function, with one row per combination of ``keys`` and ``part``.

    Vectors are L2-normalized, so dot products are cosine similarities. A code used by only one district
    contributes to the norm but not to any dot product, so its entry is omitted. Every profile has a
    part 0, even if it is empty.
    """
    rows = facts.where(
        f"{DISTRICT_FILTER} AND {BY_FUNCTION_FILTER} AND codigo IS NOT NULL"
    )
    code_usage = summarize(rows, ["codigo"], is_shared="min(ubigeo) < max(ubigeo)")
    shared_codes = Lookup.computed(code_usage.where("is_shared"), ["codigo"])
    budgets = summarize(
        get_current_figures(rows).where("pim > 0"),
        [*keys, "codigo"],
        pim="sum(double(pim))",
    )
    n_parts = shared_codes.entries.count() // CODES_PER_PART + 1
    bucketed = extend(
        shared_codes.join(budgets, spread_by="ubigeo", how="left"),
        home=f"if(is_shared, pmod(hash(codigo), {n_parts}), 0)",
    )
    parts = summarize(
        extend(bucketed, part="explode(array_distinct(array(0, home)))"),
        [*keys, "part"],
        entries="sort_array(collect_list(struct(codigo, pim)) FILTER (WHERE is_shared AND part = home))",
        square="sum(if(part = home, pim * pim, 0))",
    )
    with_norms = extend(
        parts, length=f"sqrt(sum(square) OVER (PARTITION BY {', '.join(keys)}))"
    )
    weights = "transform(entries, entry -> struct(entry.codigo, entry.pim / length AS weight))"
    return project(with_norms, *keys, "part", profile=weights)


def _find_nearest_landmarks(
    profiles: DataFrame, landmarks: DataFrame, probes: int, tile_side: int
) -> DataFrame:
    """Return the ``probes`` nearest landmarks for each ``ubigeo`` as ``landmark``, ranked by ``pos``."""
    queries = project(
        profiles, "ubigeo", "part", "profile", country="0", is_seeker="true"
    )
    candidates = extend(queries.join(landmarks, "ubigeo", "semi"), is_seeker="false")
    matches = _find_top_matches(
        union(queries, candidates), ["country"], probes, tile_side
    )
    self_matches = project(
        landmarks, "ubigeo", peer_ubigeo="ubigeo", similarity="double('infinity')"
    )
    return project(
        _rank_matches(union(matches, self_matches), ["ubigeo"], probes),
        "ubigeo",
        "pos",
        landmark="peer_ubigeo",
    )


def _find_top_matches(
    profiles: DataFrame, cell: Sequence[str], count: int, tile_side: int
) -> DataFrame:
    """Return each query's top ``count`` candidates per tile, using ``cell`` as the blocking key.

    Large blocks are tiled along both axes. ``is_seeker`` is true for queries and false for candidates.
    """
    tile_counts = summarize(
        profiles.where("part = 0"),
        cell,
        n_across=f"count_if(is_seeker) div {tile_side:d} + 1",
        n_down=f"count_if(NOT is_seeker) div {tile_side:d} + 1",
    )
    tiled = project(
        Lookup.of(tile_counts, cell).join(profiles, spread_by="ubigeo"),
        *profiles.columns,
        across="explode(if(is_seeker, array(pmod(xxhash64(ubigeo), n_across)), sequence(0, n_across - 1)))",
        down="explode(if(is_seeker, sequence(0, n_down - 1), array(pmod(xxhash64(ubigeo), n_down))))",
    )
    tile_keys = [*cell, "across", "down"]
    schema = project(
        profiles, *cell, "ubigeo", peer_ubigeo="ubigeo", similarity="double(NULL)"
    ).schema.toNullable()
    sorted_tiles = tiled.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "part", "ubigeo"
    )
    return sorted_tiles.mapInArrow(partial(_search_tiles, cell, count), schema)


def _search_tiles(
    cell: Sequence[str], count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, parts in groupby(
        iter_sorted_groups(batches, *cell, "across", "down", "part"),
        lambda group: group[0][:-1],
    ):
        yield from _search_tile((rows for _, rows in parts), cell, count).to_batches()


def _search_tile(
    parts: Iterator[pa.Table], cell: Sequence[str], count: int
) -> pa.Table:
    first_part = next(parts)
    queries, candidates = _split_queries_and_candidates(first_part)
    similarities = np.zeros((len(queries), len(candidates)))
    for part in chain([first_part], parts):
        (part_queries, part_candidates), codes = _split_queries_and_candidates(
            part
        ), get_distinct_codes(part["profile"])
        dot_products = (
            to_weight_matrix(part_queries["profile"], codes)
            @ to_weight_matrix(part_candidates["profile"], codes).T
        )
        similarities[
            np.ix_(
                _find_district_indices(part_queries, queries),
                _find_district_indices(part_candidates, candidates),
            )
        ] += dot_products

    scores = similarities.round(_TIE_DECIMALS)
    scores[
        _find_district_indices(queries, candidates)[:, None]
        == np.arange(len(candidates))
    ] = -np.inf
    query_indices, candidate_indices = top_k_per_row(scores, count)
    matched_queries = queries.select([*cell, "ubigeo"]).take(query_indices)
    peers = {
        "peer_ubigeo": candidates["ubigeo"].take(candidate_indices),
        "similarity": similarities[query_indices, candidate_indices],
    }
    return pa.table(
        {**dict(zip(matched_queries.column_names, matched_queries.columns)), **peers}
    )


def _split_queries_and_candidates(profiles: pa.Table) -> tuple[pa.Table, pa.Table]:
    return profiles.filter(profiles["is_seeker"]), profiles.filter(
        pc.invert(profiles["is_seeker"])
    )


def _find_district_indices(profiles: pa.Table, reference: pa.Table) -> np.ndarray:
    """Return the row index in ``reference`` of each profile's district, or -1 if it is absent."""
    return np.asarray(
        pc.index_in(profiles["ubigeo"], reference["ubigeo"]).fill_null(-1)
    )


def _rank_matches(
    matches: DataFrame, query_keys: Sequence[str], count: int
) -> DataFrame:
    top_matches = top_per_group(
        matches,
        query_keys,
        f"round(similarity, {_TIE_DECIMALS}) DESC, peer_ubigeo",
        count,
    )
    return top_matches.select(*query_keys, "pos", "peer_ubigeo", "similarity")
