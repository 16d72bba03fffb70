"""Budget codes and labels: canonical label selection, label and code repairs, and lineage of renumbered codes."""

from pyspark.sql import DataFrame

from erario.functions import items
from erario.functions.numbers import total
from erario.functions.text import folded, strip
from erario.operators.components import find_connected_components
from erario.operators.facts import current_rows
from erario.operators.frames import extend, project, summarize
from erario.operators.skew import Lookup
from erario.schemas import GOVERNMENT_KEY
from erario.sources.scratch import materialize

CODE_YEAR_KEY = ["tipo_gasto", "codigo", "anio"]


def catalog(facts: DataFrame) -> DataFrame:
    """Return the canonical label, label counts and number of governments for each code and year."""
    code_usage = (
        facts.where("codigo <> ''").select(*CODE_YEAR_KEY, *GOVERNMENT_KEY).distinct()
    )
    return _select_most_frequent_labels(facts).join(
        summarize(code_usage, CODE_YEAR_KEY, n_governments="count(*)"), CODE_YEAR_KEY
    )


def find_label_repairs(facts: DataFrame, max_edit_distance: int = 2) -> DataFrame:
    """Return current rows that lack their code's canonical label, with that label and the kind of mismatch."""
    canonical_labels = (
        _select_most_frequent_labels(facts)
        .where("label IS NOT NULL")
        .select(*CODE_YEAR_KEY, "label")
    )
    labelled = Lookup.computed(canonical_labels, CODE_YEAR_KEY).join(
        current_rows(facts), spread_by="id"
    )
    mismatched = labelled.where("NOT descri <=> label")
    return project(
        mismatched.withColumns(
            {"folded_descri": folded("descri"), "folded_label": folded("label")}
        ),
        "id",
        "descri",
        "label",
        kind=f"""CASE
            WHEN descri IS NULL OR descri = '' THEN 'missing'
            WHEN folded_descri = folded_label THEN 'formatting'
            WHEN levenshtein(folded_descri, folded_label, {max_edit_distance:d}) >= 0 THEN 'typo'
            ELSE 'different' END""",
    )


def code_repairs(facts: DataFrame) -> DataFrame:
    """Return current rows whose code is null, empty or shifted, with a replacement inferred from the label.

    Candidates are valid codes of the same type and year that have the same stripped label and the
    stripped invalid code as a prefix. The most frequent is chosen, with ties broken by lowest code.
    """
    join_keys = ["tipo_gasto", "anio", "wording", "stem"]
    rows = current_rows(facts).where("tipo_gasto IN ('c', 'f')")
    raw_label_counts = summarize(
        rows.where(items.is_valid_code()), [*CODE_YEAR_KEY, "descri"], n="count(*)"
    )
    label_counts = summarize(
        extend(raw_label_counts, wording=strip("descri")),
        [*CODE_YEAR_KEY, "wording"],
        n="sum(n)",
    )
    prefixes_expr = (
        "explode(transform(sequence(0, length(codigo)), width -> left(codigo, width)))"
    )
    best_candidates = summarize(
        extend(label_counts.where("wording <> ''"), stem=prefixes_expr),
        join_keys,
        repaired_code="min_by(codigo, struct(-n, codigo))",
        n_candidates="count(*)",
    )
    invalid_rows = extend(
        rows.where(f"{items.is_valid_code()} IS NOT TRUE"),
        wording=strip("descri"),
        stem=strip("codigo"),
    )
    matched = Lookup.computed(best_candidates, join_keys).join(
        invalid_rows.fillna("", ["stem"]), spread_by="id", how="left"
    )
    return project(
        matched,
        "id",
        "codigo",
        "descri",
        "repaired_code",
        n_candidates="coalesce(n_candidates, 0)",
    )


def build_code_lineages(facts: DataFrame) -> DataFrame:
    """Group category codes into lineages: connected components of codes linked by identical labels."""
    is_category = f"tipo_gasto = 'c' AND {items.is_valid_code()}"
    code_labels = summarize(
        current_rows(facts).where(is_category),
        ["codigo", "descri"],
        first_year="min(anio)",
        last_year="max(anio)",
        spent=total("devengado", where="acti_proy = '1'"),
    )
    code_labels = materialize(code_labels, "spellings")

    # Linking each code to its label's lowest code gives the same components as linking all pairs.
    labelled = code_labels.where("descri <> ''")
    edges = labelled.join(
        summarize(labelled, ["descri"], hub="min(codigo)"), "descri"
    ).select("codigo", "hub")
    components = find_connected_components(edges).withColumnRenamed("node", "codigo")

    codes = summarize(
        code_labels,
        ["codigo"],
        first_year="min(first_year)",
        last_year="max(last_year)",
        spent="sum(spent)",
    )
    # Codes have four digits, so a lineage's window partition never exceeds 10,000 rows.
    return extend(
        codes.join(components, "codigo", "left"), lineage="coalesce(root, codigo)"
    ).selectExpr(
        "codigo",
        "lineage",
        "count(*) OVER (PARTITION BY lineage) AS n_codes",
        "first_year",
        "last_year",
        "sum(spent) OVER (PARTITION BY lineage) AS lineage_devengado",
    )


def _select_most_frequent_labels(facts: DataFrame) -> DataFrame:
    """Select the most frequent non-empty label in current rows per code and year, breaking ties lexicographically."""
    label_counts = summarize(
        current_rows(facts).where("codigo <> ''"),
        [*CODE_YEAR_KEY, "descri"],
        n="count(*)",
    )
    return summarize(
        label_counts,
        CODE_YEAR_KEY,
        label="min_by(descri, struct(-n, descri)) FILTER (WHERE descri <> '')",
        n_lines="sum(n)",
        n_agreeing="coalesce(max(n) FILTER (WHERE descri <> ''), 0)",
        n_spellings="count_if(descri <> '')",
    )
