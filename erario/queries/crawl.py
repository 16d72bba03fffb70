"""Queries for planning the crawl and analyzing fetched pages and run logs."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators import crawl, district_map, extraction, grid, logs, staging
from erario.operators.grid import RequestGrid
from erario.plans.salvage import salvage_rows
from erario.queries import RUNNING_YEAR
from erario.sources.dataset import Dataset
from erario.sources.scratch import new_scratch_folder
from erario.sources.tables import replace_table


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request in a full load, with its URL."""
    return RequestGrid(Dataset(spark, data_dir).governments).load_urls()


def document_request_grid(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Return the URLs needed for the year's document refresh and the district map."""
    return RequestGrid(Dataset(spark, data_dir).governments, [year]).document_urls()


def parse_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request parameters from each landed page's URL and resolve them to a place."""
    dataset = Dataset(spark, data_dir)
    return grid.resolve_urls(dataset.pages, dataset.entities, dataset.district_codes)


def extract_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each page's report table as raw text."""
    return extraction.extract_raw_rows(Dataset(spark, data_dir).pages, "page_id")


def type_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each report row independently and report its first invalid column, if any."""
    typed_df = salvage_rows(
        Dataset(spark, data_dir).pages, new_scratch_folder(spark, "typed-rows")
    )
    return typed_df.drop("url", "raw", "verdict")


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the list of pages that cannot be loaded, with the rejection reason."""
    return replace_table(
        crawl.find_unloadable_pages(Dataset(spark, data_dir).pages),
        new_scratch_folder(spark, "unloadable"),
    )


def page_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return row counts per page, flagging pages truncated by the site's row limit."""
    return replace_table(
        crawl.page_metrics(Dataset(spark, data_dir).pages),
        new_scratch_folder(spark, "page-metrics"),
    )


def district_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the district list against the code map."""
    dataset = Dataset(spark, data_dir)
    return district_map.check(dataset.places, dataset.district_codes)


def district_map_changes(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Diff the current district map against one built from the year's listings."""
    dataset = Dataset(spark, data_dir)
    new_map_df = district_map.build_from_listings(
        district_map.validate_listings(dataset.pages, dataset.places, year)
    )
    return district_map.diff_district_maps(
        dataset.district_codes, new_map_df, dataset.facts
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crawl coverage of the request grid by government type, department and year."""
    dataset = Dataset(spark, data_dir)
    return crawl.coverage(RequestGrid(dataset.governments), dataset.pages)


def plan_next_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that still have no loadable page, with the reason and lookup frequency."""
    dataset = Dataset(spark, data_dir)
    return crawl.next_crawl(
        RequestGrid(dataset.governments), dataset.pages, dataset.lookup_calls
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose latest fetch failed."""
    return crawl.refetch_queue(Dataset(spark, data_dir).pages)


def extractor_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that the direct load and the CSV pipeline would parse differently."""
    return staging.find_parser_mismatches(Dataset(spark, data_dir).pages)


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect budget lines that the site added, removed or revised between fetches."""
    return crawl.detect_revisions(Dataset(spark, data_dir).pages)


def month_end_execution(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Return each report's totals as of every month end in the year."""
    return crawl.month_end_execution(Dataset(spark, data_dir).pages, year)


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text logs into a typed table of loads and errors."""
    return logs.parse_log(Dataset(spark, data_dir).log_lines)


def summarize_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize previous runs from their logs: start time, duration, pages stored and errors."""
    return logs.sessionize_load_runs(Dataset(spark, data_dir).log_lines)


def retry_list_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that failed in previous runs and are still missing from the fact table."""
    dataset = Dataset(spark, data_dir)
    return logs.find_requests_to_retry(dataset.log_lines, dataset.facts)


def reconcile_log_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged and stored row counts per request to detect lost commits."""
    dataset = Dataset(spark, data_dir)
    return logs.reconcile_with_facts(dataset.log_lines, dataset.facts)
