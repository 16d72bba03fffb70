"""Fact table maintenance queries: compaction, history, data quality checks and labels."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators import facts, labels, quality, sketches
from erario.sources.dataset import Dataset
from erario.sources.scratch import new_scratch_folder
from erario.sources.tables import replace_table


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted fact table with only the current row of each budget line."""
    current_df = facts.compacted(Dataset(spark, data_dir).facts)
    return replace_table(
        current_df, new_scratch_folder(spark, "compacted"), partition_by=["anio"]
    )


def fact_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact table counts, including rows duplicated or superseded by reruns."""
    return facts.compute_table_counts(Dataset(spark, data_dir).facts)


def budget_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every budget line."""
    return replace_table(
        facts.build_line_history(Dataset(spark, data_dir).facts),
        new_scratch_folder(spark, "history"),
    )


def reconcile_activity_project_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose total differs from the sum of their projects and activities."""
    return quality.find_activity_project_mismatches(Dataset(spark, data_dir).facts)


def derive_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the lines of reports that were never loaded, using total = projects + activities."""
    return quality.infer_missing_reports(Dataset(spark, data_dir).facts)


def reconcile_category_function_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each budget's totals by category and by function match."""
    return quality.compare_category_function_totals(Dataset(spark, data_dir).facts)


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data quality rule violations in the stored facts."""
    dataset = Dataset(spark, data_dir)
    violations_df = quality.find_rule_violations(
        dataset.facts, dataset.entities, dataset.places
    )
    return replace_table(violations_df, new_scratch_folder(spark, "violations"))


def execution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district budget lines whose execution progress is an outlier among their peers."""
    return quality.find_progress_outliers(Dataset(spark, data_dir).facts)


def code_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog of categories and functions, with one canonical label per code and year."""
    return replace_table(
        labels.catalog(Dataset(spark, data_dir).facts),
        new_scratch_folder(spark, "catalog"),
    )


def label_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical label for each budget line with a missing or corrupted label."""
    return labels.find_label_repairs(Dataset(spark, data_dir).facts)


def code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely code for each budget line with a missing or shifted code."""
    return labels.code_repairs(Dataset(spark, data_dir).facts)


def code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link categories across code and label changes."""
    return labels.build_code_lineages(Dataset(spark, data_dir).facts)


def approx_fact_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of places, budget lines and labels."""
    return sketches.estimate_cardinalities(Dataset(spark, data_dir).facts)


def approx_execution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of execution progress across budget lines."""
    return sketches.estimate_progress_quantiles(Dataset(spark, data_dir).facts)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent places and codes in the fact table."""
    return sketches.estimate_frequent_keys(Dataset(spark, data_dir).facts)
