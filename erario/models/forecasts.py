"""Forecasts how much of each budget line will be spent by year end.

Both models use a line's budget and the historical performance of its government and function. To
prevent target leakage, the forecast year's outcomes are masked before any feature is computed and
are used only for evaluation. Each job saves its model and metrics under one folder, and predicts
with the model reloaded from there.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import to_exact_decimal, total
from erario.operators.facts import get_current_figures
from erario.operators.frames import extend, project, summarize, union
from erario.schemas import GOVERNMENT_KEY
from erario.sources.folders import OutputFolder
from erario.sources.scratch import materialize, materialized
from erario.sources.tables import replace_table

# Every feature is zero for a baseline budget line.
FEATURES = {
    "is_project": "double(acti_proy = '2')",
    "government_record": "government_record",
    "function_record": "function_record",
    "added_late": "1D - least(1D, greatest(0D, coalesce(pia, pim) / pim))",
    "is_unplanned": "double(pia <=> 0)",
}

# Smoothing pseudo-count: historical means are shrunk as if they had this many extra lines with zero deviation.
_PRIOR_LINES = 5
_REGULARIZATION = 1e-3


def forecast_spending(facts: DataFrame, year: int, folder: str) -> DataFrame:
    """Predict the execution rate (share spent) of every project and activity line in ``year``.

    Writes the mean absolute error of the model and of a historical-mean baseline to ``<folder>/scores``.
    """
    examples = _build_examples(facts, year, ["2", "3"])
    regression = LinearRegression(solver="normal", regParam=_REGULARIZATION)
    predictions = extend(
        _fit_and_predict(regression, examples, "rate", year, f"{folder}/model"),
        predicted_rate="least(1D, greatest(0D, prediction))",
    )
    metrics = summarize(
        predictions,
        [],
        n_lines="count(*)",
        model_error="avg(abs(predicted_rate - rate))",
        baseline_error="avg(abs(baseline - rate))",
    )
    replace_table(metrics, f"{folder}/scores")
    return predictions.selectExpr(
        *GOVERNMENT_KEY,
        "acti_proy",
        "codigo",
        "pim",
        "rate AS actual_rate",
        "predicted_rate",
        "predicted_rate * pim AS predicted_devengado",
    )


def underspending_risk(facts: DataFrame, year: int, folder: str) -> DataFrame:
    """Predict the probability that each project line in ``year`` spends less than half of its budget.

    Writes the ROC AUC to ``<folder>/scores``: the share of (underspent, not underspent) pairs in
    which the underspent line has the higher risk.
    """
    examples = _build_examples(facts, year, ["2"])
    # With so few features, fitting logistic regression as a GLM takes the fewest passes over the data.
    logistic_regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-4
    )
    predictions = _fit_and_predict(
        logistic_regression, examples, "underspent", year, f"{folder}/model"
    )
    risks = project(
        predictions, *GOVERNMENT_KEY, "codigo", "pim", "underspent", risk="prediction"
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    roc_auc = evaluator.evaluate(extend(risks, label="double(underspent)"))
    counts = summarize(
        risks, [], n_lines="count(*)", n_underspent="count_if(underspent)"
    )
    has_both_classes = F.expr("n_underspent BETWEEN 1 AND n_lines - 1")
    replace_table(
        counts.withColumn("ordered_pair_share", F.when(has_both_classes, roc_auc)),
        f"{folder}/scores",
    )
    return risks


def _build_examples(facts: DataFrame, year: int, line_types: list[str]) -> DataFrame:
    """Return the budget lines up to and including ``year``, with their outcomes and ``inputs`` feature array."""
    valid_filter = f"""tipo_gasto = 'f' AND acti_proy IN ({", ".join(map(repr, line_types))}) AND anio <= {year:d}
        AND codigo IS NOT NULL AND devengado IS NOT NULL AND pim > 0"""
    outcomes = project(
        get_current_figures(facts).where(valid_filter),
        *GOVERNMENT_KEY,
        "acti_proy",
        "anio",
        "codigo",
        "pia",
        "pim",
        rate="least(1D, greatest(0D, devengado / pim))",
        underspent=f"2 * {to_exact_decimal('devengado')} < pim",
    )
    with materialized(outcomes, "outcomes") as budget_lines:
        masked_lines = extend(
            budget_lines, known_rate=f"if(anio < {year:d}, rate, NULL)"
        )
        # Small enough to broadcast: one row per line type.
        baselines = summarize(masked_lines, ["acti_proy"], baseline="avg(known_rate)")
        with_deviation = extend(
            masked_lines.join(F.broadcast(baselines), "acti_proy"),
            deviation="known_rate - baseline",
        )
        examples = with_deviation
        for feature_name, entity_keys in [
            ("government_record", GOVERNMENT_KEY),
            ("function_record", ["codigo"]),
        ]:
            keys = [*entity_keys, "acti_proy"]
            examples = examples.join(
                _leave_one_year_out_mean(with_deviation, keys, feature_name),
                [*keys, "anio"],
            )
        features_expr = f"array({', '.join(FEATURES.values())})"
        return materialize(
            project(examples, *budget_lines.columns, "baseline", inputs=features_expr),
            "examples",
        )


def _leave_one_year_out_mean(
    budget_lines: DataFrame, keys: list[str], feature_name: str
) -> DataFrame:
    """For each key and year, compute the smoothed mean of the other years' known deviations to avoid target leakage."""
    yearly_totals = summarize(
        budget_lines,
        [*keys, "anio"],
        deviations=total("deviation"),
        n="count(deviation)",
    )
    key_window = f"OVER (PARTITION BY {', '.join(keys)})"
    mean_expr = f"(sum(deviations) {key_window} - deviations) / (sum(n) {key_window} - n + {_PRIOR_LINES})"
    return project(yearly_totals, *keys, "anio", **{feature_name: mean_expr})


def _fit_and_predict(
    estimator: Estimator,
    examples: DataFrame,
    label_column: str,
    year: int,
    model_path: str,
) -> DataFrame:
    """Fit on the years before ``year``, save the model, then reload it to predict that year's lines."""
    spark = examples.sparkSession
    training_data = project(
        examples.where(f"anio < {year:d}"), "inputs", label=f"double({label_column})"
    )
    # Add one all-zero row for each of the labels 0 and 1, so the fit is defined even without historical data.
    synthetic_rows = project(
        spark.range(2, numPartitions=1),
        inputs=f"array_repeat(0D, {len(FEATURES)})",
        label="double(id)",
    )
    model: Model = estimator.fit(
        _add_feature_vector(union(training_data, synthetic_rows))
    )
    OutputFolder(spark, model_path).replace(model.save)
    return (
        type(model)
        .load(model_path)
        .transform(_add_feature_vector(examples.where(f"anio = {year:d}")))
    )


def _add_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))
