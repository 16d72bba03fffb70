"""Approximate statistics over the fact table, using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame

from erario.functions.numbers import total
from erario.operators.facts import get_current_figures
from erario.operators.frames import project, summarize, union
from erario.schemas import LINE_KEY

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Tracking this many values bounds the error of each count to 0.03% of the total row count.
_TRACKED_VALUES = 10_000


def estimate_cardinalities(facts: DataFrame) -> DataFrame:
    """Estimate distinct places, lines and labels per year, and overall by merging the yearly sketches."""
    # Hash first so the sketch can count composite keys, and empty strings, which it would otherwise skip.
    hash_exprs = {
        "approx_places": "xxhash64(ubigeo)",
        "approx_lines": f"xxhash64({', '.join(LINE_KEY)})",
        "approx_labels": "if(descri IS NULL, NULL, xxhash64(descri))",
    }
    sketch_exprs = {
        name: f"hll_sketch_agg({expr}, {_HLL_PRECISION})"
        for name, expr in hash_exprs.items()
    }
    yearly = summarize(facts, ["anio"], n_rows="count(*)", **sketch_exprs)
    overall = summarize(
        yearly,
        [],
        n_rows=total("n_rows"),
        **{name: f"hll_union_agg({name})" for name in hash_exprs},
    )
    return project(
        union(yearly, overall),
        "anio",
        "n_rows",
        **{name: f"hll_sketch_estimate({name})" for name in hash_exprs},
    )


def estimate_progress_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of progress by year, government level and report type."""
    group_columns = ["anio", "nivel_gobierno", "tipo_gasto", "acti_proy"]
    quantiles = summarize(
        get_current_figures(facts).where("pim > 0 AND avance IS NOT NULL"),
        group_columns,
        n_lines="count(*)",
        quantiles=f"percentile_approx(avance, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})",
    )
    return project(
        quantiles,
        *group_columns,
        "n_lines",
        p10="quantiles[0]",
        p50="quantiles[1]",
        p90="quantiles[2]",
    )


def estimate_frequent_keys(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the places and codes that occur in at least ``min_share`` of all rows, with approximate counts.

    To avoid false negatives, values down to 75% of ``min_share`` are also included.
    """
    columns = ["ubigeo", "codigo"]
    threshold = 0.75 * min_share
    top_k_exprs = {
        name: f"approx_top_k({name}, {int(2 / min_share)}, {_TRACKED_VALUES})"
        for name in columns
    }
    by_column = summarize(facts, [], n_rows="count(*)", **top_k_exprs).unpivot(
        "n_rows", columns, "column_name", "leaders"
    )
    value_counts = by_column.selectExpr(
        "column_name", "n_rows", "inline(leaders) AS (value, approx_rows)"
    )
    return value_counts.where(
        f"value IS NOT NULL AND approx_rows >= {threshold} * n_rows"
    ).drop("n_rows")
