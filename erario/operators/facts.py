"""The append-only fact table: its current rows, its history and what it holds."""

from pyspark.sql import DataFrame

from erario.functions.numbers import total
from erario.operators.frames import extend, first_per_group, project, summarize, union
from erario.operators.ordered import GROUP_SIZE, POSITION, OrderedGroups, lead, lag
from erario.schemas import (
    AMOUNT_COLUMNS,
    FACT_COLUMNS,
    FACTS,
    GOVERNMENT_YEAR_KEY,
    HEADLINE_AMOUNT_COLUMNS,
    LINE_KEY,
    LINEAGE,
    NUMERIC_COLUMNS,
    REQUEST_KEY,
)

# Slices of the facts in which no money appears twice.
BY_FUNCTION_FILTER = "tipo_gasto = 'f' AND acti_proy = '1'"
BY_CATEGORY_FILTER = "tipo_gasto = 'c' AND acti_proy = '1'"
PROJECTS_BY_FUNCTION_FILTER = "tipo_gasto = 'f' AND acti_proy = '2'"
DISTRICT_FILTER = "nivel_gobierno = 'M' AND length(ubigeo) = 6"


def current_rows(facts: DataFrame) -> DataFrame:
    """Each line's row with the highest ``id``.

    Reloads collapse before the shuffle, filters on the line's key reach the scan, and columns that
    the caller drops are never read.
    """
    return first_per_group(facts, LINE_KEY, "id DESC")


def get_current_figures(facts: DataFrame) -> DataFrame:
    """``current_rows`` without labels, which lets a hash aggregate find them without sorting."""
    return summarize(
        facts,
        LINE_KEY,
        **{name: f"max_by({name}, id)" for name in NUMERIC_COLUMNS},
        id="max(id)",
    )


def compacted(facts: DataFrame) -> DataFrame:
    """``current_rows``, and in ``n_loads`` how many rows each line has."""
    values = ", ".join(name for name in FACTS if name not in LINE_KEY)
    lines = summarize(
        facts, LINE_KEY, newest=f"max_by(struct({values}), id)", n_loads="count(*)"
    )
    return lines.selectExpr(*LINE_KEY, "newest.*", "n_loads").selectExpr(
        *FACTS, "n_loads"
    )


def build_line_history(facts: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """One row per version of a line: a run of consecutive loads with the same seven amounts."""
    loads = project(
        facts, "id", *LINE_KEY, amounts=f"struct({', '.join(AMOUNT_COLUMNS)})"
    )
    versions = (
        OrderedGroups.cut_hot(loads, LINE_KEY, ["id"], hot_rows)
        .calculate(
            earlier_amounts=lag("amounts"), load_no=POSITION, n_line_loads=GROUP_SIZE
        )
        .where("NOT amounts <=> earlier_amounts")
        .calculate(version=POSITION, successor=lead("struct(id, load_no)"))
    )
    return versions.rows.selectExpr(
        "id AS from_id",
        "successor.id AS to_id",
        *LINE_KEY,
        "int(version) AS version",
        "coalesce(successor.load_no, n_line_loads + 1) - load_no AS n_loads",
        *(f"amounts.{name}" for name in HEADLINE_AMOUNT_COLUMNS),
    )


def with_origin(facts: DataFrame) -> DataFrame:
    """Add what each row was loaded with: ``origin``, its ``position`` there, and the ``run`` that it belongs to.

    Rows of one request, origin and run came together. The origin names a page or a file, and the position is the
    row's number on its page or else its ``id``. Rows without an origin form a run as long as their ids are
    consecutive. Such a run may be several pages, but never part of one.
    """
    absent = {
        name: f"CAST(NULL AS {kind})"
        for name, kind in LINEAGE.items()
        if name not in facts.columns
    }
    page = "concat('page ', page_id, coalesce(concat(' at ', unix_micros(fetched_at)), ''))"
    placed = project(
        extend(facts, **absent),
        *facts.columns,
        origin=f"coalesce({page}, concat('file ', file_name), '')",
        position="coalesce(row_no, id)",
    )
    unnamed = (
        OrderedGroups.cut_hot(placed.where("origin = ''"), REQUEST_KEY, ["id"])
        .calculate(number=POSITION)
        .rows
    )
    return union(
        project(unnamed, *placed.columns, run="id - number"),
        extend(placed.where("origin <> ''"), run="0L"),
    )


def compute_table_counts(facts: DataFrame) -> DataFrame:
    """Exact counts per level and year and for the whole table, with the rows that reruns added.

    Rows roll up through versions, lines, requests and places, so each step shuffles less than the
    one before and no distinct count has to multiply the input.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in FACT_COLUMNS)
    versions = summarize(facts, FACT_COLUMNS, copies="count(*)")
    counts = summarize(
        versions,
        LINE_KEY,
        n_rows="sum(copies)",
        n_incomplete=total("copies", where=has_null),
        n_versions="count(*)",
    )
    carried = ["n_rows", "n_incomplete", "n_versions"]
    for keys, counted in [
        (REQUEST_KEY, "n_lines"),
        (GOVERNMENT_YEAR_KEY, "n_requests"),
    ]:
        counts = summarize(
            counts,
            keys,
            **{name: f"sum({name})" for name in carried},
            **{counted: "count(*)"},
        )
        carried.append(counted)

    figures = {
        "n_rows": total("n_rows"),
        "n_places": "count(DISTINCT ubigeo)",
        "n_requests": total("n_requests"),
        "n_lines": total("n_lines"),
        "n_repeats": total("n_rows - n_versions"),
        "n_revisions": total("n_versions - n_lines"),
        "n_incomplete": total("n_incomplete"),
    }
    return union(
        summarize(counts, ["nivel_gobierno", "anio"], **figures),
        summarize(counts, [], **figures),
    )
