"""Analytical queries on budgets and spending."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators import lookup, peers, rankings, spending, trends
from erario.sources.dataset import Dataset
from erario.sources.scratch import new_scratch_folder
from erario.sources.tables import replace_table


def place_spending(
    spark: SparkSession, data_dir: str, ubigeo: str = "0731", spend_type: str = "c"
) -> DataFrame:
    """Look up one place's spending, latest year first. The SQL function of the same name stays registered."""
    lookup.register_sql_function(Dataset(spark, data_dir).facts)
    query = f"SELECT * FROM {lookup.SQL_FUNCTION_NAME}(:ubigeo, :spend_type) ORDER BY ano_eje DESC"
    return spark.sql(query, args={"ubigeo": ubigeo, "spend_type": spend_type})


def place_spending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all recorded spending lookup calls."""
    dataset = Dataset(spark, data_dir)
    return lookup.resolve_calls(dataset.facts, dataset.lookup_calls)


def unanswered_lookup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded lookup calls that match no rows, with the reason and a suggested correction."""
    dataset = Dataset(spark, data_dir)
    return lookup.find_unmatched_calls(dataset.facts, dataset.lookup_calls)


def government_year_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a budget execution summary per government and year."""
    summary_df = spending.government_years(Dataset(spark, data_dir).facts)
    return replace_table(summary_df, new_scratch_folder(spark, "government-years"))


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up district spending to province, department and national totals."""
    return spending.build_territory_rollup(Dataset(spark, data_dir).facts)


def function_spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spending cube over level, department, function and project or activity."""
    return spending.build_function_cube(Dataset(spark, data_dir).facts)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five spending categories per government and year."""
    return spending.get_top_categories(Dataset(spark, data_dir).facts)


def budget_modifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each budget's in-year increases, cuts and reallocations."""
    return spending.compute_budget_modifications(Dataset(spark, data_dir).facts)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in spending per government and function."""
    return trends.compute_year_over_year(Dataset(spark, data_dir).facts)


def accrued_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot accrued spending to one column per year in the lookup's range."""
    return trends.pivot_accrued_by_year(Dataset(spark, data_dir).facts)


def chronic_underspending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions whose project budget was mostly unspent for at least three consecutive years."""
    return trends.find_underspending_streaks(Dataset(spark, data_dir).facts)


def project_execution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by project budget execution rate."""
    return rankings.rank_project_execution(Dataset(spark, data_dir).facts)


def district_budget_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure budget inequality across districts for each year."""
    return rankings.compute_budget_inequality(Dataset(spark, data_dir).facts)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit sample of 200 draws per year, with probability proportional to spending."""
    return rankings.draw_monetary_unit_sample(Dataset(spark, data_dir).facts)


def peer_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar districts in the same province for each district and year."""
    return peers.find_provincial_peers(Dataset(spark, data_dir).facts)


def approx_national_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's five approximate nearest neighbors among all districts nationwide."""
    return peers.find_national_peers(Dataset(spark, data_dir).facts)
