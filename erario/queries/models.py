"""Queries that fit and apply the statistical models."""

from pyspark.sql import DataFrame, SparkSession

from erario.models import clustering, effects, forecasts
from erario.queries import LAST_CLOSED_YEAR
from erario.sources.dataset import Dataset
from erario.sources.scratch import new_scratch_folder


def execution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each government and each function on project execution."""
    return effects.estimate_execution_effects(Dataset(spark, data_dir).facts)


def cluster_spending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group yearly budgets into six clusters by their allocation across functions."""
    return clustering.cluster_budgets(
        Dataset(spark, data_dir).facts, new_scratch_folder(spark, "cluster-means")
    )


def forecast_accrued_spending(
    spark: SparkSession, data_dir: str, year: int = LAST_CLOSED_YEAR
) -> DataFrame:
    """Forecast the year's spending per budget line with a model trained on prior years."""
    return forecasts.forecast_spending(
        Dataset(spark, data_dir).facts, year, new_scratch_folder(spark, "forecast")
    )


def predict_project_underspending(
    spark: SparkSession, data_dir: str, year: int = LAST_CLOSED_YEAR
) -> DataFrame:
    """Predict the risk that each project budget ends the year less than half spent."""
    return forecasts.underspending_risk(
        Dataset(spark, data_dir).facts, year, new_scratch_folder(spark, "risk")
    )
