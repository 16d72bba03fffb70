"""CSV import and export jobs for the fact table."""

from pyspark.sql import DataFrame

from erario.operators import staging
from erario.operators.facts import current_rows
from erario.operators.frames import extend, project
from erario.operators.grid import RequestGrid
from erario.operators.skew import Lookup
from erario.schemas import FACT_COLUMNS, FACTS, STAGED_RECORD
from erario.session import run_concurrently
from erario.sources.csv_files import read_csv, write_csv
from erario.sources.scratch import materialize, materialized
from erario.sources.warehouse import LOADED_FILES, Quarantine, Warehouse


def stage_csv(
    request_grid: RequestGrid,
    pages: DataFrame,
    folder: str,
    quarantine: Quarantine,
    append: bool = False,
) -> DataFrame:
    """Stage the records of each request's latest valid page as CSV, and return the folder's contents.

    Overwrites the folder unless ``append`` is set.
    """
    with materialized(
        staging.validate_and_deduplicate_pages(request_grid.answering(pages)), "pages"
    ) as validated:
        run_concurrently(
            pages.sparkSession,
            lambda: write_csv(
                staging.records(validated), folder, keep_empty_text=False, append=append
            ),
            lambda: quarantine.add(
                "stage_csv", staging.build_quarantine_records(validated)
            ),
        )
    return read_csv(pages.sparkSession, folder, STAGED_RECORD)


def bulk_load(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append staged files to the fact table at the municipal level, atomically per file.

    One invalid line rejects its whole file. The table's ledger tracks loaded files by name and content hash, so
    reruns are idempotent, while new content under an existing name is still loaded. Returns each file's status,
    its insert totals (from this run or an earlier one) and the table's row count.
    """
    with materialized(staging.parse_lines(lines), "staged-lines") as parsed:
        ledger = project(
            warehouse.facts.loaded_files(), "file_name", "digest", seen="true"
        )
        file_stats = staging.file_verdicts(lines, parsed).join(
            ledger, ["file_name", "digest"], "left"
        )
        file_stats = materialize(file_stats, "file-verdicts")
        pending_files = file_stats.where(
            "first_bad_line IS NULL AND seen IS NULL"
        ).select(*LOADED_FILES)
        rows = Lookup.of(pending_files.select("file_name"), ["file_name"]).join(
            parsed, spread_by="line_no", how="semi"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.append(
                extend(rows, nivel_gobierno="'M'"), from_files=pending_files
            ),
            lambda: warehouse.quarantine.add(
                "bulk_load", staging.get_invalid_lines(parsed)
            ),
        )
    return file_stats.selectExpr(
        "file_name",
        "if(first_bad_line IS NULL, 'loaded', 'rolled_back') AS status",
        "n_records",
        "first_bad_line",
        "n_inserted",
        "pim_inserted",
        f"{warehouse.facts.read().count()}L AS table_rows",
    )


def salvage_lines(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return every staged line with its status and, if valid, its typed values. Invalid lines are quarantined."""
    parsed = materialize(staging.parse_lines(lines), "staged-lines")
    quarantine.add("salvage_lines", staging.get_invalid_lines(parsed))
    return parsed.drop("raw")


def export_facts(facts: DataFrame, folder: str) -> DataFrame:
    """Export the current facts as lossless CSV partitioned by year, and return the folder's contents."""
    # Partition by a copy of the year column so that each file still contains every column.
    rows = project(current_rows(facts), *FACT_COLUMNS, year="anio")
    write_csv(rows, folder, keep_empty_text=True, partition_by=["year"])
    return read_csv(
        facts.sparkSession, folder, {name: FACTS[name] for name in FACT_COLUMNS}
    )
