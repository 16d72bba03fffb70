"""Year-over-year spending trends."""

from pyspark.sql import DataFrame

from erario.functions.numbers import to_exact_decimal, percentage, total
from erario.operators.facts import (
    BY_FUNCTION_FILTER,
    PROJECTS_BY_FUNCTION_FILTER,
    get_current_figures,
    current_rows,
)
from erario.operators.frames import extend, project, summarize
from erario.operators.skew import Lookup
from erario.schemas import GOVERNMENT_KEY, GOVERNMENT_YEAR_KEY, LOOKUP_YEARS


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each government's spending per function with the previous year, including new and dropped functions.

    Two years are compared only if the government has rows in both, so a missing page is not reported as a cut.
    """
    rows = facts.where(f"{BY_FUNCTION_FILTER} AND codigo IS NOT NULL")
    coverage = summarize(
        _explode_current_and_previous(rows),
        GOVERNMENT_YEAR_KEY,
        has_both="any(is_this) AND any(NOT is_this)",
    )
    comparable_years = Lookup.computed(
        coverage.where("has_both").drop("has_both"), GOVERNMENT_YEAR_KEY
    )
    comparisons = summarize(
        _explode_current_and_previous(get_current_figures(rows)),
        [*GOVERNMENT_YEAR_KEY, "codigo"],
        status="CASE WHEN every(is_this) THEN 'new' WHEN any(is_this) THEN 'continued' ELSE 'dropped' END",
        previous_devengado=total("devengado", where="NOT is_this"),
        devengado=total("devengado", where="is_this"),
    )
    return project(
        comparable_years.join(comparisons, spread_by="codigo", how="semi"),
        *GOVERNMENT_KEY,
        "smallint(anio) AS anio",
        "codigo",
        "status",
        "devengado",
        "previous_devengado",
        growth_pct=percentage("devengado - previous_devengado", "previous_devengado"),
    )


def pivot_accrued_by_year(facts: DataFrame, years: range = LOOKUP_YEARS) -> DataFrame:
    """Pivot accrued spending into one column per year, using each code's latest label."""
    return summarize(
        current_rows(facts).where(f"anio BETWEEN {min(years):d} AND {max(years):d}"),
        [*GOVERNMENT_KEY, "tipo_gasto", "acti_proy", "codigo"],
        descri="max_by(descri, anio) FILTER (WHERE descri <> '')",
        **{
            f"dev_{year}": f"max(devengado) FILTER (WHERE anio = {year})"
            for year in years
        },
        dev_total=total("devengado"),
    )


def find_underspending_streaks(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Find consecutive years in which a government spent less than half of a function's project budget."""
    series_key = [*GOVERNMENT_KEY, "codigo"]
    is_underspent = f"pim > 0 AND 2 * {to_exact_decimal('devengado')} < pim"
    underspent = get_current_figures(facts).where(
        f"{PROJECTS_BY_FUNCTION_FILTER} AND codigo IS NOT NULL AND {is_underspent}"
    )
    # Gaps and islands: the year minus its row number is constant across consecutive years.
    islands = extend(
        underspent,
        run=f"anio - row_number() OVER (PARTITION BY {', '.join(series_key)} ORDER BY anio)",
    )
    streaks = summarize(
        islands,
        [*series_key, "run"],
        first_year="min(anio)",
        last_year="max(anio)",
        n_years="int(count(*))",
        unspent="sum(pim - devengado)",
    )
    return streaks.where(f"n_years >= {min_years:d}").drop("run")


def _explode_current_and_previous(df: DataFrame) -> DataFrame:
    """Emit each row twice to avoid a self-join: for its own year, and as the next year's prior-year value."""
    stack_expr = "stack(2, int(anio), true, anio + 1, false) AS (anio, is_this)"
    return df.selectExpr(*GOVERNMENT_KEY, "codigo", "devengado", stack_expr)
