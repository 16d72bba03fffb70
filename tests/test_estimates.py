"""Tests that approximate queries stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from erario import schemas
from erario.operators import peers
from erario.queries import spending, upkeep
from tests.brute_force.tables import tables_in
from tests.builders import fact, make_df
from tests.compare import assert_same_rows, collect_rows


def test_cardinalities_are_within_five_percent(spark, data_dir):
    fact_rows = tables_in(data_dir).facts
    estimates = collect_rows(upkeep.approx_fact_cardinalities(spark, data_dir))
    assert Counter(row[0] for row in estimates) == Counter(
        {None, *(row.anio for row in fact_rows)}
    )
    for year, n_rows, *estimated in estimates:
        rows = [row for row in fact_rows if year in (None, row.anio)]
        labels = {row.descri for row in rows} - {None}
        exact = [
            len({row.ubigeo for row in rows}),
            len({(row.request, row.codigo) for row in rows}),
            len(labels),
        ]
        assert n_rows == len(rows)
        assert estimated == pytest.approx(exact, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in tables_in(data_dir).current:
        if (row.pim or 0) > 0 and row.avance is not None:
            groups[row.anio, row.nivel_gobierno, row.tipo_gasto, row.acti_proy].append(
                row.avance
            )
    for *key, n, p10, p50, p90 in collect_rows(
        upkeep.approx_execution_quantiles(spark, data_dir)
    ):
        values = groups.pop(tuple(key))
        assert n == len(values)
        for quantile, estimate in [(0.1, p10), (0.5, p50), (0.9, p90)]:
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * n - 1
            )
    assert not groups


def test_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    fact_rows = tables_in(data_dir).facts
    exact = Counter(
        (name, vars(row)[name]) for row in fact_rows for name in ("ubigeo", "codigo")
    )
    reported = {
        (name, value): n
        for name, value, n in collect_rows(upkeep.approx_frequent_keys(spark, data_dir))
    }
    assert {
        key
        for key, n in exact.items()
        if key[1] is not None and n >= 0.01 * len(fact_rows)
    } <= set(reported)
    for key, n in reported.items():
        assert key[1] is not None and exact[key] >= 0.005 * len(fact_rows) >= abs(
            n - exact[key]
        )


def validate_and_compute_peer_accuracy(peers_df, budgets):
    """Validate the result's structure and return its accuracy.

    Accuracy is the fraction of peers whose cosine similarity is at most 0.01 below the exact fifth-highest.
    """
    places, codes = (
        list(dict.fromkeys(key[axis] for key in budgets)) for axis in (0, 1)
    )
    place_index = {place: index for index, place in enumerate(places)}
    vectors = np.array(
        [[budgets.get((place, code), 0) for code in codes] for place in places],
        dtype=float,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    peers_by_place = defaultdict(list)
    for place, *peer in sorted(collect_rows(peers_df)):
        peers_by_place[place].append(peer)

    n_peers = min(5, len(places) - 1)
    within_tolerance = []
    for place in places:
        cosines = vectors @ vectors[place_index[place]]
        ranks, peer_ids, similarities = zip(*peers_by_place[place])
        assert (
            ranks == tuple(range(1, n_peers + 1))
            and len(set(peer_ids) - {place}) == n_peers
        )
        assert np.allclose(
            similarities,
            sorted(
                (cosines[place_index[peer_id]] for peer_id in peer_ids), reverse=True
            ),
        )
        kth_similarity = np.sort(np.delete(cosines, place_index[place]))[-n_peers]
        within_tolerance += [
            similarity >= kth_similarity - 0.01 for similarity in similarities
        ]
    return np.mean(within_tolerance)


def test_national_peers_accuracy(spark, data_dir):
    budgets = Counter()
    for row in tables_in(data_dir).current:
        is_profile = (
            row.nivel_gobierno,
            len(row.ubigeo),
            row.tipo_gasto,
            row.acti_proy,
        ) == ("M", 6, "f", "1")
        if is_profile and row.codigo is not None and (row.pim or 0) > 0:
            budgets[row.ubigeo, row.codigo] += row.pim
    assert (
        validate_and_compute_peer_accuracy(
            spending.approx_national_peers(spark, data_dir), budgets
        )
        >= 0.95
    )


@pytest.mark.parametrize("n_districts", [2, 9_000])
def test_national_peers_with_random_profiles_and_one_third_duplicates(
    spark, n_districts
):
    rng = np.random.default_rng(5)
    amounts = (
        rng.lognormal(10, 1, (n_districts, 24)) * (rng.random((n_districts, 24)) < 0.5)
    ).astype(int)
    amounts[:, 0] += 1
    amounts[::3] = amounts[0] * rng.integers(1, 9, (len(amounts[::3]), 1))
    budgets = {
        (f"{place:06d}", f"{code:02d}"): int(pim)
        for (place, code), pim in np.ndenumerate(amounts)
        if pim
    }
    assert (
        validate_and_compute_peer_accuracy(
            peers.find_national_peers(make_districts_df(spark, budgets)), budgets
        )
        >= 0.9
    )


def make_districts_df(spark, budgets):
    rows = [
        fact(n, ubigeo=place, codigo=code, pim=pim)
        for n, ((place, code), pim) in enumerate(budgets.items())
    ]
    return make_df(spark, schemas.FACTS, rows)


def test_national_and_provincial_peers_with_hundreds_of_shared_codes(spark):
    rng = np.random.default_rng(6)
    cluster_masks = rng.random((30, 700)) < 0.3
    amounts = rng.integers(50, 100, (300, 700)) * cluster_masks.repeat(10, axis=0)
    # The largest amounts are identical in every district, so only the many small ones distinguish districts.
    amounts[:, :80] = 120
    budgets = {
        (f"01{place:04d}", f"{code:03d}"): int(pim)
        for (place, code), pim in np.ndenumerate(amounts)
        if pim
    }
    facts_df = make_districts_df(spark, budgets)
    assert (
        validate_and_compute_peer_accuracy(
            peers.find_national_peers(facts_df, probes=6, tile_side=70), budgets
        )
        >= 0.9
    )

    vectors = amounts / np.linalg.norm(amounts, axis=1, keepdims=True)
    cosines = (
        vectors
        @ vectors.T
        * (np.arange(300)[:, None] // 100 == np.arange(300) // 100)
        * (1 - np.eye(300))
    )
    expected = [
        (f"01{place:04d}", 2024, rank, f"01{peer:04d}", float(row[peer]))
        for place, row in enumerate(cosines)
        for rank, peer in enumerate(np.argsort(-row)[:3], 1)
    ]
    assert_same_rows(peers.find_provincial_peers(facts_df, tile_side=40), expected)


def test_national_peers_distinguish_nearly_identical_profiles(spark):
    budgets = {
        (f"{place:06d}", f"0{code}"): 10**6 + 50 * place * code
        for place in range(20)
        for code in (0, 1)
    }
    peers_df = peers.find_national_peers(make_districts_df(spark, budgets)).where(
        "ubigeo = '000019'"
    )
    assert_same_rows(
        peers_df.select("peer_ubigeo"), [(f"{place:06d}",) for place in range(14, 19)]
    )


@pytest.mark.parametrize("n_sharing", [0, 250])
def test_national_peers_with_district_specific_codes(spark, n_sharing):
    budgets = {(f"{place:06d}", f"own {place}"): 100 + place for place in range(300)}
    budgets |= {(f"{place:06d}", f"0{place % 2}"): 300 for place in range(n_sharing)}
    budgets |= {("000000", f"many {code}"): 1 for code in range(500)}
    assert (
        validate_and_compute_peer_accuracy(
            peers.find_national_peers(make_districts_df(spark, budgets)), budgets
        )
        >= 0.9
    )
