"""Separates a government's ability to execute projects from the difficulty of its budget functions.

The model is ``rate = mean + government effect + function effect``, with a ridge penalty equivalent
to one extra budget line with zero effect. Given the function effects, each government effect has a
closed form. Substituting it leaves one unknown per function, which the conjugate gradient method
solves for in a few iterations. Its vectors are DataFrame columns, so only scalars reach the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from erario.operators.facts import PROJECTS_BY_FUNCTION_FILTER, get_current_figures
from erario.operators.frames import extend, summarize, union
from erario.operators.skew import Lookup
from erario.schemas import GOVERNMENT_KEY
from erario.sources.scratch import materialize

# How far a function's effect is from its optimum with all other effects held fixed.
_SCALED_RESIDUAL = "residual / (n_lines + 1)"


def estimate_execution_effects(facts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate the effect of every government and function on project execution, in percentage points.

    Each effect is within ``tolerance`` of its optimum with all other effects held fixed.
    """
    valid_filter = f"{PROJECTS_BY_FUNCTION_FILTER} AND codigo IS NOT NULL AND devengado IS NOT NULL AND pim > 0"
    cells = summarize(
        get_current_figures(facts).where(valid_filter),
        [*GOVERNMENT_KEY, "codigo"],
        n="count(*)",
        rate_sum="sum(least(100D, greatest(0D, 100D * devengado / pim)))",
    )
    cells = materialize(cells, "rates")
    mean_rate = cells.selectExpr("sum(rate_sum) / sum(n)").first()[0] or 0.0
    cells = extend(cells, excess=f"rate_sum - n * {mean_rate!r}D")

    function_effects = _solve_function_effects(cells, tolerance)
    government_effects = summarize(
        function_effects.join(cells, spread_by="ubigeo"),
        GOVERNMENT_KEY,
        n_lines="sum(n)",
        effect=_regularized_effect("excess - n * effect"),
    )
    all_effects = union(
        extend(
            government_effects,
            kind="'government'",
            member="concat(nivel_gobierno, ':', ubigeo)",
        ),
        extend(function_effects.entries, kind="'function'", member="codigo"),
    )
    return all_effects.selectExpr(
        "kind", "member", "n_lines", f"{mean_rate!r}D AS mean_rate", "effect"
    )


def _solve_function_effects(cells: DataFrame, tolerance: float) -> Lookup:
    """Solve for the function effects by conjugate gradient, starting at zero and preconditioning by line count."""
    government_effects = Lookup.of(
        _compute_government_effects(cells, "excess"), GOVERNMENT_KEY
    )

    def sum_residuals_by_function(
        df: DataFrame, value_expr: str, group_columns: Sequence[str]
    ) -> DataFrame:
        """Sum ``value_expr`` per function after subtracting the part explained by government effects."""
        joined = government_effects.with_entries(
            _compute_government_effects(df, value_expr)
        ).join(df, spread_by="codigo")
        residual_sums = summarize(
            joined,
            group_columns,
            n_lines="sum(n)",
            rest=f"sum({value_expr} - n * absorbed)",
        )
        return materialize(residual_sums, "effects")

    initial_state = extend(
        sum_residuals_by_function(cells, "excess", ["codigo"]),
        effect="0D",
        residual="rest",
    )
    function_effects = Lookup.of(
        extend(initial_state, direction=_SCALED_RESIDUAL), ["codigo"]
    )
    max_residual, squared_norm = _compute_convergence_metrics(initial_state)
    while max_residual > tolerance:
        state_columns = ["codigo", "effect", "residual", "direction"]
        matvec = sum_residuals_by_function(
            function_effects.join(cells, spread_by="ubigeo"),
            "n * direction",
            state_columns,
        )
        step_size = (
            squared_norm
            / matvec.selectExpr("sum(direction * (direction + rest))").first()[0]
        )
        updated_state = extend(
            matvec,
            effect=f"effect + {step_size!r}D * direction",
            residual=f"residual - {step_size!r}D * (direction + rest)",
        )
        prev_squared_norm = squared_norm
        max_residual, squared_norm = _compute_convergence_metrics(updated_state)
        next_state = extend(
            updated_state,
            direction=f"{_SCALED_RESIDUAL} + {squared_norm / prev_squared_norm!r}D * direction",
        )
        function_effects = function_effects.with_entries(next_state)
    return function_effects


def _regularized_effect(value_expr: str) -> str:
    return f"sum({value_expr}) / (sum(n) + 1)"


def _compute_government_effects(cells: DataFrame, value_expr: str) -> DataFrame:
    return summarize(cells, GOVERNMENT_KEY, absorbed=_regularized_effect(value_expr))


def _compute_convergence_metrics(state: DataFrame) -> tuple[float, float]:
    """Return the maximum absolute scaled residual and the weighted squared norm of the residuals."""
    return state.selectExpr(
        f"coalesce(max(abs({_SCALED_RESIDUAL})), 0)",
        f"sum(residual * {_SCALED_RESIDUAL})",
    ).first()
