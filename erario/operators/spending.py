"""Spending aggregations. Each takes the full fact table and uses only the current row of each budget line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import percentage, total, totals
from erario.operators.facts import (
    BY_CATEGORY_FILTER,
    BY_FUNCTION_FILTER,
    DISTRICT_FILTER,
    get_current_figures,
    current_rows,
)
from erario.operators.frames import extend, project, summarize, top_per_group
from erario.schemas import AMOUNT_COLUMNS, GOVERNMENT_YEAR_KEY, HEADLINE_AMOUNT_COLUMNS

# Maps each territorial tier to the length of the ubigeo prefix that identifies its areas.
TIERS = {"district": 6, "province": 4, "department": 2, "country": 0}


def government_years(facts: DataFrame) -> DataFrame:
    """Total each budget stage per government and year, with execution rate, unpaid balance and project share."""
    yearly_totals = summarize(
        get_current_figures(facts).where(
            "tipo_gasto = 'f' AND acti_proy IN ('1', '2')"
        ),
        GOVERNMENT_YEAR_KEY,
        project_pim=total("pim", where="acti_proy = '2'"),
        has_totals="any(acti_proy = '1')",
        **totals(AMOUNT_COLUMNS, where="acti_proy = '1'"),
    )
    return project(
        yearly_totals.where("has_totals"),
        *GOVERNMENT_YEAR_KEY,
        *AMOUNT_COLUMNS,
        execution_pct=percentage("devengado", "pim"),
        unpaid="devengado - girado",
        project_pct=percentage("project_pim", "pim"),
    )


def build_territory_rollup(facts: DataFrame) -> DataFrame:
    """Roll up district spending to every territorial tier, with each area's share of its parent's budget."""
    districts = summarize(
        get_current_figures(facts).where(f"{DISTRICT_FILTER} AND {BY_FUNCTION_FILTER}"),
        ["anio", "ubigeo"],
        **totals(HEADLINE_AMOUNT_COLUMNS),
    )
    stack_args = ", ".join(
        f"'{tier}', substr(ubigeo, 1, {length})" for tier, length in TIERS.items()
    )
    areas = summarize(
        districts.selectExpr("*", f"stack({len(TIERS)}, {stack_args}) AS (tier, area)"),
        ["anio", "tier", "area"],
        n_districts="count(*)",
        **totals(HEADLINE_AMOUNT_COLUMNS),
    )
    # A parent's budget is the sum of its children's. Their codes differ in two characters, so windows stay small.
    parent_pim = (
        "sum(pim) OVER (PARTITION BY anio, tier, substr(area, 1, length(area) - 2))"
    )
    return project(
        extend(areas, parent_pim=f"if(tier = 'country', NULL, {parent_pim})"),
        *areas.columns,
        execution_pct=percentage("devengado", "pim"),
        parent_pct=percentage("pim", "parent_pim"),
    )


def build_function_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of yearly regional and district spending by level, department, function and activity.

    The cube is built in two stages. Function and activity are aggregated within each government first.
    A government has one level and one department, so government counts are additive in the second stage.
    """
    scope_filter = f"tipo_gasto = 'f' AND acti_proy IN ('2', '3') AND (nivel_gobierno = 'R' OR ({DISTRICT_FILTER}))"
    lines = get_current_figures(facts).where(f"{scope_filter} AND codigo IS NOT NULL")
    sums = totals(HEADLINE_AMOUNT_COLUMNS)
    spending_dims = ["codigo", "acti_proy"]
    government_dims = ["nivel_gobierno", "department"]

    governments = extend(
        _aggregate_cube(lines, GOVERNMENT_YEAR_KEY, spending_dims, sums),
        department="substr(ubigeo, 1, 2)",
    )
    departments = summarize(
        governments,
        ["anio", *government_dims, *spending_dims],
        n_governments="count(*)",
        **sums,
    )
    cube = _aggregate_cube(
        departments,
        ["anio", *spending_dims],
        government_dims,
        {"n_governments": "sum(n_governments)", **sums},
    )
    return cube.selectExpr(*departments.columns)


def get_top_categories(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top categories by accrued spending per government and year, with their share of the total."""
    category_filter = f"{BY_CATEGORY_FILTER} AND devengado > 0"
    yearly_totals = summarize(
        get_current_figures(facts).where(category_filter),
        GOVERNMENT_YEAR_KEY,
        spent="sum(devengado)",
    )
    lines = current_rows(facts).where(category_filter)
    ranked = top_per_group(
        lines, GOVERNMENT_YEAR_KEY, "devengado DESC, codigo NULLS LAST", top_n
    )
    cumulative = extend(
        ranked,
        so_far=f"sum(devengado) OVER (PARTITION BY {', '.join(GOVERNMENT_YEAR_KEY)} ORDER BY pos)",
    )
    return project(
        cumulative.join(yearly_totals, GOVERNMENT_YEAR_KEY),
        *GOVERNMENT_YEAR_KEY,
        "pos",
        "codigo",
        "descri",
        "devengado",
        share_pct=percentage("devengado", "spent"),
        cumulative_pct=percentage("so_far", "spent"),
    )


def compute_budget_modifications(facts: DataFrame) -> DataFrame:
    """Compute increases, cuts and reallocations between categories relative to each opening budget."""
    lines = extend(
        get_current_figures(facts).where(BY_CATEGORY_FILTER),
        opening="coalesce(pia, 0)",
        modified="coalesce(pim, 0)",
    )
    increases = "sum(greatest(modified - opening, 0))"
    cuts = "sum(greatest(opening - modified, 0))"
    return summarize(
        lines,
        GOVERNMENT_YEAR_KEY,
        pia="sum(opening)",
        pim="sum(modified)",
        raised=increases,
        cut=cuts,
        reallocated=f"least({increases}, {cuts})",
        n_unplanned="count_if(opening = 0 AND modified > 0)",
        n_cancelled="count_if(opening > 0 AND modified = 0)",
    )


def _aggregate_cube(
    df: DataFrame, keys: list[str], cube_dims: list[str], aggregates: dict[str, str]
) -> DataFrame:
    """Aggregate by ``keys`` combined with every subset of the two ``cube_dims`` columns."""
    first_dim, second_dim = cube_dims
    grouping_sets = [
        [*keys, first_dim, second_dim],
        [*keys, first_dim],
        [*keys, second_dim],
        keys,
    ]
    agg_columns = [
        F.expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return df.groupingSets(grouping_sets, *keys, *cube_dims).agg(*agg_columns)
