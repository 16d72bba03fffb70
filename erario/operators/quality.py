"""Data quality checks on the stored facts: row-level validation rules and cross-report consistency."""

from itertools import pairwise

from pyspark.sql import DataFrame

from erario.functions import items
from erario.functions.numbers import to_exact_decimal, total
from erario.operators.facts import DISTRICT_FILTER, get_current_figures
from erario.operators.frames import extend, project, summarize, union
from erario.operators.skew import Lookup
from erario.schemas import (
    AMOUNT_COLUMNS,
    GOVERNMENT_KEY,
    HEADLINE_AMOUNT_COLUMNS,
    LINE_KEY,
    NUMERIC_COLUMNS,
    PAGE_ROW_LIMIT,
)

# Maps each rule to its violation predicate. A predicate that evaluates to null is not a violation.
RULES = {
    "unknown_place": "is_known IS NULL",
    "bad_code": f"codigo IS NULL OR NOT {items.is_valid_code()}",
    "no_label": "descri IS NULL OR descri = ''",
    "null_number": " OR ".join(f"{name} IS NULL" for name in NUMERIC_COLUMNS),
    "negative_amount": f"least({', '.join(AMOUNT_COLUMNS)}) < 0",
    "stage_order": " OR ".join(
        f"{later} > {earlier}" for earlier, later in pairwise(AMOUNT_COLUMNS[1:])
    ),
    # |avance - 100 * devengado / pim| > 0.05, cross-multiplied to avoid rounding.
    "wrong_progress": f"pim > 0 AND 20 * abs(avance * {to_exact_decimal('pim')} - 100 * {to_exact_decimal('devengado')}) > pim",
}

# Each budget has three reports: total (1), projects (2) and activities (3).
_BUDGET_KEY = [*GOVERNMENT_KEY, "tipo_gasto", "anio"]
_MODES = "123"
_HAS_MODE = f"acti_proy IN {tuple(_MODES)}"
_MODES_PRESENT = " || ".join(
    f"if(any(acti_proy = '{mode}'), '{mode}', '')" for mode in _MODES
)


def find_rule_violations(
    facts: DataFrame, entities: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one row per stored row and violated rule, including superseded rows."""
    known_governments = union(
        project(entities, "ubigeo", nivel_gobierno="'R'"),
        project(places, "ubigeo", nivel_gobierno="'M'"),
    )
    rows = Lookup.of(
        extend(known_governments.distinct(), is_known="true"), GOVERNMENT_KEY
    ).join(facts, spread_by="id", how="left")
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    return rows.selectExpr(
        "id", f"explode(array({violation_exprs})) AS rule", "ubigeo", "anio"
    ).where("rule IS NOT NULL")


def find_activity_project_mismatches(facts: DataFrame) -> DataFrame:
    """Return codes whose total differs from the sum of their projects and activities.

    ``modes`` lists the reports present, to distinguish a missing page from a real mismatch.
    """
    gap_exprs = {
        f"{name}_gap": _gap(name, "acti_proy = '1'") for name in HEADLINE_AMOUNT_COLUMNS
    }
    codes = summarize(
        get_current_figures(facts).where(_HAS_MODE),
        [*_BUDGET_KEY, "codigo"],
        modes=_MODES_PRESENT,
        **gap_exprs,
    )
    return codes.where(" OR ".join(f"{column} <> 0" for column in gap_exprs))


def infer_missing_reports(facts: DataFrame) -> DataFrame:
    """For budgets missing exactly one of their three reports, derive its lines from the other two.

    Uses total = projects + activities, treating null amounts as 0. Codes whose derived amounts are all
    zero are omitted. A negative amount means the two reports are inconsistent, so ``is_plausible`` is false.
    """
    budgets = summarize(
        facts.where(_HAS_MODE),
        _BUDGET_KEY,
        missing=f"translate('{_MODES}', {_MODES_PRESENT}, '')",
    )
    incomplete_budgets = Lookup.computed(
        budgets.where("length(missing) = 1"), _BUDGET_KEY
    )
    stored = get_current_figures(
        incomplete_budgets.join(facts.where(_HAS_MODE), spread_by="id", how="semi")
    )
    signed = extend(
        incomplete_budgets.join(stored, spread_by="id"),
        sign="if('1' IN (missing, acti_proy), 1, -1)",
        acti_proy="missing",
    )
    derived = summarize(
        signed, LINE_KEY, **{name: total(f"sign * {name}") for name in AMOUNT_COLUMNS}
    )
    nonzero_lines = derived.where(
        " OR ".join(f"{name} <> 0" for name in AMOUNT_COLUMNS)
    )
    return extend(nonzero_lines, is_plausible=f"NOT ({RULES['negative_amount']})")


def compare_category_function_totals(facts: DataFrame) -> DataFrame:
    """Reconcile each budget's totals by category with its totals by function."""
    budgets = summarize(
        get_current_figures(facts).where("tipo_gasto IN ('c', 'f')"),
        [*GOVERNMENT_KEY, "acti_proy", "anio"],
        n_categories="count_if(tipo_gasto = 'c')",
        n_functions="count_if(tipo_gasto = 'f')",
        pim_gap=_gap("pim", "tipo_gasto = 'c'"),
        devengado_gap=_gap("devengado", "tipo_gasto = 'c'"),
    )
    return extend(
        budgets,
        status=f"""CASE
            WHEN least(n_categories, n_functions) = 0 THEN 'one_sided'
            WHEN pim_gap = 0 AND devengado_gap = 0 THEN 'match'
            WHEN greatest(n_categories, n_functions) >= {PAGE_ROW_LIMIT} THEN 'maybe_truncated'
            ELSE 'mismatch' END""",
    )


def find_progress_outliers(
    facts: DataFrame, min_peers: int = 10, max_deviations: int = 5
) -> DataFrame:
    """Return district lines whose progress is an outlier for the same function across districts.

    An outlier is more than ``max_deviations`` median absolute deviations (MAD) from the median. Both
    medians are exact. Progress has under 20,000 possible values, so they are computed from a histogram
    whose size is independent of the number of districts. Using integer tenths avoids floating-point error.
    """
    peer_keys = ["anio", "acti_proy", "codigo"]
    is_eligible = f"{DISTRICT_FILTER} AND tipo_gasto = 'f' AND codigo IS NOT NULL AND avance IS NOT NULL AND pim > 0"
    lines = extend(
        get_current_figures(facts).where(is_eligible), tenths="int(avance * 10)"
    )
    histogram = summarize(lines, [*peer_keys, "tenths"], n="count(*)")
    with_median = extend(
        histogram,
        middle=f"percentile(tenths, 0.5, n) OVER (PARTITION BY {', '.join(peer_keys)})",
    )
    peer_stats = summarize(
        with_median,
        [*peer_keys, "middle"],
        n_peers="sum(n)",
        deviation="percentile(abs(tenths - middle), 0.5, n)",
    ).where(f"n_peers >= {min_peers:d} AND deviation > 0")
    joined = Lookup.computed(peer_stats, peer_keys).join(lines, spread_by="id")
    return project(
        joined.where(f"abs(tenths - middle) > {max_deviations:d} * deviation"),
        "id",
        "ubigeo",
        *peer_keys,
        "avance",
        median_avance="middle / 10",
        mad="deviation / 10",
        score="(tenths - middle) / deviation",
    )


def _gap(amount: str, condition: str) -> str:
    """Build SQL for the sum of ``amount`` where ``condition`` is true minus the sum where it is false."""
    return (
        f"{total(amount, where=condition)} - {total(amount, where=f'NOT {condition}')}"
    )
