"""Tests that the models satisfy their defining equations and meet accuracy targets on held-out data."""

import random
from collections import defaultdict
from itertools import product
from statistics import mean

import numpy as np
import pytest

from erario import schemas
from erario.models import clustering, forecasts
from erario.operators.frames import extend
from erario.queries import models
from erario.sources.dataset import Dataset
from tests.brute_force.tables import tables_in
from tests.builders import fact, make_df
from tests.compare import collect_rows


def get_function_budget_lines(data_dir, modes):
    return [
        row
        for row in tables_in(data_dir).current
        if row.tipo_gasto == "f"
        and row.acti_proy in modes
        and row.codigo is not None
        and (row.pim or 0) > 0
    ]


def rates(data_dir, modes):
    lines_with_spending = [
        row
        for row in get_function_budget_lines(data_dir, modes)
        if row.devengado is not None
    ]
    return [
        (row, min(1, max(0, row.devengado / row.pim))) for row in lines_with_spending
    ]


@pytest.fixture
def realistic(data_root):
    return str(data_root / "sf0.01")


def test_each_execution_effect_is_optimal_given_other_effects(spark, data_dir):
    fitted = {
        (kind, member): rest
        for kind, member, *rest in collect_rows(
            models.execution_effects(spark, data_dir)
        )
    }
    lines = rates(data_dir, ["2"])
    mean_rate = 100 * mean(rate for _, rate in lines)
    residuals_by_member = defaultdict(list)
    for row, rate in lines:
        government = ("government", f"{row.nivel_gobierno}:{row.ubigeo}")
        function = ("function", row.codigo)
        residuals_by_member[government].append(
            100 * rate - mean_rate - fitted[function][2]
        )
        residuals_by_member[function].append(
            100 * rate - mean_rate - fitted[government][2]
        )

    assert set(fitted) == set(residuals_by_member)
    for member, residuals in residuals_by_member.items():
        expected_effect = sum(residuals) / (len(residuals) + 1)
        assert fitted[member] == [
            len(residuals),
            pytest.approx(mean_rate),
            pytest.approx(expected_effect, abs=0.005),
        ]


def test_clustering_converges_with_low_within_cluster_variance(
    spark, data_dir, tmp_path
):
    lines = get_function_budget_lines(data_dir, ["1"])
    codes = sorted({row.codigo for row in lines})
    budgets = defaultdict(lambda: np.zeros(len(codes)))
    for row in lines:
        budgets[row.nivel_gobierno, row.ubigeo, row.anio][
            codes.index(row.codigo)
        ] = row.pim

    result = collect_rows(
        clustering.cluster_budgets(
            Dataset(spark, data_dir).facts, str(tmp_path / "means")
        )
    )
    assert sorted(row[:3] for row in result) == sorted(budgets)
    points = np.array([budgets[row[:3]] / budgets[row[:3]].sum() for row in result])
    clusters = np.array([row[3] for row in result])
    assert set(clusters) == set(range(6))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert np.allclose(
        [row[4] for row in result], assigned_distances, rtol=0, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert np.sum(assigned_distances**2) <= 0.75 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    for cluster, code, share in collect_rows(
        spark.read.parquet(str(tmp_path / "means"))
    ):
        assert share == pytest.approx(centroids[cluster, codes.index(code)])


@pytest.mark.parametrize("n_distinct", [1, 6])
def test_clustering_assigns_few_distinct_budgets_to_separate_clusters(
    spark, tmp_path, n_distinct
):
    rows = [fact(n, ubigeo=f"{n:06d}") for n in range(300)]
    rows += [
        fact(-n, ubigeo=f"{n:06d}", codigo="02", pim=10**n)
        for n in range(1, n_distinct)
    ]
    result = collect_rows(
        clustering.cluster_budgets(
            make_df(spark, schemas.FACTS, rows), str(tmp_path / "means")
        )
    )
    assert len({row[3] for row in result}) == n_distinct
    assert max(row[4] for row in result) < 1e-12


def test_clustering_with_fewer_budgets_than_clusters_and_many_functions(
    spark, tmp_path
):
    lines = enumerate(product(range(3), range(25)))
    rows = [
        fact(n, ubigeo=f"{place:06d}", codigo=f"{code:02d}", pim=1 + place * code)
        for n, (place, code) in lines
    ]
    result = collect_rows(
        clustering.cluster_budgets(
            make_df(spark, schemas.FACTS, rows), str(tmp_path / "means")
        )
    )
    assert len(result) == len({row[3] for row in result}) == 3


def test_clustering_separates_high_dimensional_budgets_by_rare_codes(spark, tmp_path):
    # These six codes would collide under feature hashing with a small number of buckets.
    rare_codes = [
        row.code
        for row in spark.range(999)
        .selectExpr("string(id) AS code")
        .where("hash(code) % 32 = 0")
        .take(6)
    ]
    lines = [(place, f"c{code}", 1) for place, code in product(range(24), range(300))]
    lines += [(place, rare_codes[place % 6], 10_000) for place in range(24)]
    rows = [
        fact(n, ubigeo=f"{place:06d}", codigo=code, pim=pim)
        for n, (place, code, pim) in enumerate(lines)
    ]
    result = collect_rows(
        clustering.cluster_budgets(
            make_df(spark, schemas.FACTS, rows), str(tmp_path / "means")
        )
    )
    assert (
        len({row[3] for row in result})
        == len({(int(row[1]) % 6, row[3]) for row in result})
        == 6
    )


def test_forecast_outperforms_historical_mean_baseline(spark, realistic, tmp_path):
    lines = rates(realistic, ["2", "3"])
    baseline = {
        mode: mean(
            rate for row, rate in lines if row.anio < 2024 and row.acti_proy == mode
        )
        for mode in "23"
    }
    actual = {
        (*row.request[:2], row.acti_proy, row.codigo, row.pim): rate
        for row, rate in lines
        if row.anio == 2024
    }

    result = collect_rows(
        forecasts.forecast_spending(
            Dataset(spark, realistic).facts, 2024, str(tmp_path)
        )
    )
    assert len(result) == len(actual) and {row[:5]: row[5] for row in result} == actual
    assert all(
        0 <= rate <= 1 and spending == pytest.approx(rate * pim)
        for *_, pim, _, rate, spending in result
    )

    maes = mean(abs(row[6] - row[5]) for row in result), mean(
        abs(baseline[row[2]] - row[5]) for row in result
    )
    assert maes[0] <= 0.85 * maes[1]
    assert collect_rows(spark.read.parquet(str(tmp_path / "scores"))) == [
        pytest.approx((len(result), *maes))
    ]


def test_underspending_risk_meets_auc_threshold(spark, realistic, tmp_path):
    lines = rates(realistic, ["2"])
    actual = {
        (*row.request[:2], row.codigo, row.pim, rate < 0.5)
        for row, rate in lines
        if row.anio == 2024
    }
    result = collect_rows(
        forecasts.underspending_risk(
            Dataset(spark, realistic).facts, 2024, str(tmp_path)
        )
    )
    assert sorted(row[:5] for row in result) == sorted(actual)

    positives, negatives = (
        np.array([row[5] for row in result if row[4] is label])
        for label in (True, False)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives)) / 2 + 0.5
    assert auc >= 0.78
    assert collect_rows(spark.read.parquet(str(tmp_path / "scores"))) == [
        pytest.approx((len(result), len(positives), auc))
    ]


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (forecasts.forecast_spending, "predicted_rate"),
        (forecasts.underspending_risk, "risk"),
    ],
)
class TestBothPredictors:
    def test_no_target_leakage_from_forecast_year_or_later(
        self, spark, data_dir, tmp_path, job, prediction
    ):
        facts_df = Dataset(spark, data_dir).facts
        outcome_columns = [
            name for name in schemas.NUMERIC_COLUMNS if name not in ("pia", "pim")
        ]
        masked_df = extend(
            facts_df,
            **{
                name: f"if(anio >= 2024, 0 * {name}, {name})"
                for name in outcome_columns
            },
        )
        result_dfs = (
            job(df, 2024, str(tmp_path)).select(prediction)
            for df in (facts_df, masked_df)
        )
        before, after = (sorted(collect_rows(result_df)) for result_df in result_dfs)
        assert before and np.allclose(before, after)

    def test_learns_government_and_function_effects_despite_dirty_data(
        self, spark, tmp_path, job, prediction
    ):
        def compute_true_rate(place, code):
            return 0.1 + 0.1 * (int(place) % 6) + 0.06 * int(code)

        rng = random.Random(6)
        lines = [
            {
                "ubigeo": f"{place:06d}",
                "codigo": f"{code:02d}",
                "anio": year,
                "acti_proy": "2",
            }
            | {
                "devengado": round(
                    100 * rng.gauss(compute_true_rate(place, code), 0.08)
                )
            }
            for place, code, year in product(range(30), range(6), range(2020, 2025))
        ]
        anomalies = [
            {"pim": 0},
            {"pim": None},
            {"devengado": None},
            {"devengado": -5},
            {"devengado": 10**15},
            {"pia": None},
        ]
        reloads = [
            rng.choice(lines) | values
            for values in [*anomalies, {"codigo": None}, {}] * 3
        ]
        facts_df = make_df(
            spark,
            schemas.FACTS,
            [fact(n, **values) for n, values in enumerate(lines + reloads)],
        )

        result = collect_rows(
            job(facts_df, 2024, str(tmp_path)).select("ubigeo", "codigo", prediction)
        )
        correlation = np.corrcoef(
            [compute_true_rate(*row[:2]) for row in result], [row[2] for row in result]
        )[0, 1]
        assert (-correlation if prediction == "risk" else correlation) > 0.9

    def test_predicts_for_lines_without_history(self, spark, tmp_path, job, prediction):
        single_line_df = make_df(
            spark, schemas.FACTS, [fact(1, acti_proy="2", pia=None)]
        )
        ((value,),) = collect_rows(
            job(single_line_df, 2024, str(tmp_path)).select(prediction)
        )
        assert 0 <= value <= 1
