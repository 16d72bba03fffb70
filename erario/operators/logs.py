"""Format, parse and analyze the text logs written during loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions import times, urls
from erario.functions.numbers import totals
from erario.functions.text import extract, matches, translate
from erario.operators import grid
from erario.operators.frames import extend, extend_once, project, summarize
from erario.schemas import REQUEST_KEY

# Maps each quarantine reason to the error kind written to the log.
ERROR_KINDS = {
    "missing_table": "no table",
    "missing_cells": "no cells",
    "no_rows": "no rows",
    "processing_error": "processing failed",
    "insert_error": "insert failed",
}
# A table without cells is an empty report, not a failure.
FAILURE_KINDS = sorted(
    kind for reason, kind in ERROR_KINDS.items() if reason != "missing_cells"
)

# N rows stored: 'UBIGEO', TIME, URL
_LOAD_LINE_PATTERN = rf"[0-9]+ rows stored: '[0-9]+', {times.LOG_TIME_PATTERN}, \S+"
# ERROR_KIND [TIME] ('UBIGEO', 'SPEND', 'AP', 'YEAR') [MESSAGE,] URL
_ERROR_KIND_PATTERN = "|".join(ERROR_KINDS.values())
_ERROR_LINE_PATTERN = rf"\A({_ERROR_KIND_PATTERN}) (?:{times.LOG_TIME_PATTERN} )?\('[0-9]+'(?:, '[^']*'){{3}}\) (?s:.*, )?\S+\z"
_LINE_TIME_PATTERN = rf"\A(?:[a-z ]+|[0-9][^,]*, )({times.LOG_TIME_PATTERN})"
_LINE_UBIGEO_PATTERN = r"'([0-9]+)'"


def format_load_lines(loaded: DataFrame) -> DataFrame:
    """Build ``log_name`` and ``line`` from loaded pages with request columns, ``n_rows`` and ``loaded_at``."""
    timestamp = times.format_log_time("loaded_at")
    line = f"""format_string("%d rows stored: '%s', %s, %s", n_rows, ubigeo, {timestamp}, url)"""
    return project(loaded, log_name="'loads.log'", line=line)


def format_error_lines(rejected: DataFrame) -> DataFrame:
    """Build ``log_name`` and ``line`` from quarantine records that include their page's request columns."""
    timestamp = times.format_log_time("found_at")
    spend_param = translate("tipo_gasto", urls.SPEND_TYPE_PARAMS)
    ap_value = translate("acti_proy", urls.AP_VALUES)
    request = f"""format_string("('%s', '%s=', '%s', '%d')", ubigeo, {spend_param}, {ap_value}, anio)"""
    message = "concat('bad number in row ', position, ',')"
    line = f"concat_ws(' ', {translate('reason', ERROR_KINDS)}, {timestamp}, {request}, {message}, url)"
    return project(rejected, log_name="concat('errors_', kind, '.log')", line=line)


def parse_log(log_lines: DataFrame) -> DataFrame:
    """Parse the distinct lines of each log into typed columns, with an occurrence count."""
    return _parse_entries(
        summarize(log_lines, ["log_name", "line"], n_copies="count(*)")
    )


def find_requests_to_retry(log_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return requests that have a logged failure and still have no rows in ``facts``."""
    candidate_lines = log_lines.where(
        " OR ".join(f"startswith(line, '{kind}')" for kind in FAILURE_KINDS)
    )
    failures = _with_request_columns(
        _parse_entries(candidate_lines).where("kind <> 'other'")
    )
    kinds_seen = ", ".join(
        f"if(any(kind = '{kind}'), '{kind}', NULL)" for kind in FAILURE_KINDS
    )
    failed_requests = summarize(
        failures,
        REQUEST_KEY,
        n_errors="count(*)",
        kinds=f"concat_ws(',', {kinds_seen})",
        url="min(url)",
    )
    return failed_requests.join(
        facts.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_anti"
    )


def reconcile_with_facts(log_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile logged and stored row counts, which can differ because loads were logged before committing."""
    loads = _parse_entries(
        log_lines.select("line").where("contains(line, ' rows stored: ')").distinct()
    )
    logged_counts = summarize(
        _with_request_columns(loads.where("kind = 'stored'")),
        REQUEST_KEY,
        n_loads="count(*)",
        rows_logged="sum(n_rows)",
    )
    stored_counts = summarize(facts, REQUEST_KEY, rows_stored="count(*)")
    joined = extend(
        logged_counts.join(stored_counts, REQUEST_KEY, "left"),
        rows_stored="coalesce(rows_stored, 0)",
    )
    return extend(
        joined,
        status="""CASE
            WHEN rows_stored = rows_logged THEN 'match'
            WHEN rows_stored < rows_logged THEN 'lost_rows'
            ELSE 'unlogged_rows' END""",
    )


def sessionize_load_runs(
    log_lines: DataFrame, gap_duration: str = "30 minutes"
) -> DataFrame:
    """Sessionize log lines into runs per kind of government, with start, end, duration and outcome counts.

    A run continues while consecutive timestamps are within ``gap_duration``; duplicate lines count once.
    Lines without a valid timestamp cannot be assigned to a run and yield one row per kind with null times.
    Lines are pre-aggregated per minute, so sessionization scales with the time span rather than the line count.
    """
    entries = _parse_entries(log_lines.select("line").distinct()).where(
        "kind <> 'other'"
    )
    minute_counts = summarize(
        grid.with_request_columns(
            project(entries, "url", "logged_at", "n_rows", is_load="kind = 'stored'")
        ),
        ["kind", "logged_at"],
        n_loads="count_if(is_load)",
        n_errors="count_if(NOT is_load)",
        n_rows="sum(n_rows)",
    )
    # session_window drops null timestamps, so give those rows a sentinel timestamp and group them separately.
    events = extend(
        minute_counts,
        is_timed="logged_at IS NOT NULL",
        moment="coalesce(logged_at, timestamp_seconds(0))",
    )
    return summarize(
        events,
        ["kind", "is_timed", F.session_window("moment", gap_duration)],
        started_at="min(logged_at)",
        ended_at="max(logged_at)",
        n_minutes="(unix_seconds(max(logged_at)) - unix_seconds(min(logged_at))) div 60 + 1",
        **totals(["n_loads", "n_errors", "n_rows"]),
    ).drop("is_timed", "session_window")


def _parse_entries(lines: DataFrame) -> DataFrame:
    kind_expr = f"if({matches('line', _LOAD_LINE_PATTERN)}, 'stored', coalesce({extract('line', _ERROR_LINE_PATTERN)}, 'other'))"
    classified = extend(
        extend_once(lines, kind=kind_expr), entry="if(kind = 'other', NULL, line)"
    )
    return project(
        extend(classified, time_text=extract("entry", _LINE_TIME_PATTERN)),
        *lines.columns,
        "kind",
        ubigeo=extract("entry", _LINE_UBIGEO_PATTERN),
        url="substring_index(entry, ' ', -1)",
        n_rows="if(kind = 'stored', try_cast(substring_index(entry, ' ', 1) AS BIGINT), NULL)",
        logged_at=times.parse_log_time("time_text"),
    )


def _with_request_columns(entries: DataFrame) -> DataFrame:
    """Add request columns parsed from each entry's URL, dropping entries whose URL does not identify a request."""
    parsed = grid.with_request_columns(entries.withColumnRenamed("kind", "logged_kind"))
    valid_entries = parsed.where(f"""nivel_gobierno <> '' AND tipo_gasto IS NOT NULL
        AND acti_proy <> '{urls.UNKNOWN_ACTI_PROY}' AND anio IS NOT NULL""")
    return project(valid_entries, *REQUEST_KEY, "url", "n_rows", kind="logged_kind")
