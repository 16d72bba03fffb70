"""Yearly rankings, inequality metrics and audit sampling, computed without sorting a whole year in one task."""

from pyspark.sql import DataFrame

from erario.functions.numbers import to_exact_decimal, percentage, total, totals
from erario.operators.facts import (
    BY_CATEGORY_FILTER,
    DISTRICT_FILTER,
    PROJECTS_BY_FUNCTION_FILTER,
    get_current_figures,
)
from erario.operators.frames import extend, project, summarize
from erario.operators.ordered import (
    GROUP_SIZE,
    POSITION,
    OrderedGroups,
    group_sum,
    running_sum,
)
from erario.schemas import GOVERNMENT_KEY


def rank_project_execution(facts: DataFrame) -> DataFrame:
    """Rank districts by project budget execution rate, nationally and within their department.

    Districts with the same rounded per mille rate share a rank, so ranks are computed on a histogram
    of that rate and joined back.
    """
    lines = get_current_figures(facts).where(
        f"{DISTRICT_FILTER} AND {PROJECTS_BY_FUNCTION_FILTER}"
    )
    budgets = summarize(
        lines, ["ubigeo", "anio"], **totals(["pim", "devengado"])
    ).where("pim > 0")
    rounded_permille = f"(2000 * abs({to_exact_decimal('devengado')}) + pim) div (2 * {to_exact_decimal('greatest(pim, 1)')})"
    districts = extend(
        budgets,
        execution_permille=f"if(devengado < 0, -1, 1) * ({rounded_permille})",
        department="substr(ubigeo, 1, 2)",
    )

    histogram_keys = ["anio", "department", "execution_permille"]
    higher_rates_window = "ORDER BY execution_permille DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    ranks = project(
        summarize(districts, histogram_keys, n="count(*)"),
        *histogram_keys,
        national_rank=f"1 + coalesce(sum(n) OVER (PARTITION BY anio {higher_rates_window}), 0)",
        department_rank=f"1 + coalesce(sum(n) OVER (PARTITION BY anio, department {higher_rates_window}), 0)",
    )
    previous_year_window = "OVER (PARTITION BY ubigeo ORDER BY int(anio) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return project(
        districts.join(ranks, histogram_keys),
        *budgets.columns,
        "execution_permille",
        "national_rank",
        "department_rank",
        places_gained=f"max(national_rank) {previous_year_window} - national_rank",
    )


def compute_budget_inequality(facts: DataFrame) -> DataFrame:
    """Compute the exact median, Gini coefficient and top-decile share of district budgets per year and activity."""
    group_keys = ["anio", "acti_proy"]
    lines = get_current_figures(facts).where(f"{DISTRICT_FILTER} AND tipo_gasto = 'f'")
    budgets = summarize(lines, [*group_keys, "ubigeo"], budget=total("pim")).where(
        "budget > 0"
    )
    ranked = OrderedGroups.cut_all(budgets, group_keys, ["budget", "ubigeo"]).calculate(
        k=POSITION, n=GROUP_SIZE
    )
    return summarize(
        ranked.rows,
        group_keys,
        n_districts="count(*)",
        total_pim="sum(budget)",
        median_pim="avg(budget) FILTER (WHERE k IN ((n + 1) div 2, n div 2 + 1))",
        gini=f"double(sum((2 * k - n - 1) * {to_exact_decimal('budget')})) / count(*) / sum(budget)",
        top_tenth_pct=percentage(
            total("budget", where="k > n - (n + 9) div 10"), "sum(budget)"
        ),
    )


def draw_monetary_unit_sample(facts: DataFrame, sample_size: int = 200) -> DataFrame:
    """Draw a deterministic audit sample of category lines, weighted by accrued spending.

    Each year's cumulative spending, in key order, is divided into ``sample_size`` equal intervals with a
    selection point at each midpoint. A line gets one hit for every point within its cumulative range.
    """
    columns = ["id", "anio", *GOVERNMENT_KEY, "codigo", "devengado"]
    lines = (
        get_current_figures(facts)
        .where(f"{BY_CATEGORY_FILTER} AND devengado > 0")
        .select(*columns)
    )
    year_groups = OrderedGroups.cut_all(lines, ["anio"], [*GOVERNMENT_KEY, "codigo"])
    cumulative = year_groups.calculate(
        running_spent=running_sum("devengado"), total_spent=group_sum("devengado")
    )

    def count_points_up_to(amount: str) -> str:
        # Selection point k is at floor((2k - 1) * total / (2 * sample_size)) + 1; solve "point <= amount" for k.
        return f"(({2 * sample_size:d} * {to_exact_decimal(amount)} + total_spent - 1) div (2 * {to_exact_decimal('total_spent')}))"

    hits_expr = f"int({count_points_up_to('running_spent')} - {count_points_up_to('running_spent - devengado')})"
    return project(
        cumulative.rows, *columns, running_total="running_spent", n_hits=hits_expr
    ).where("n_hits > 0")
