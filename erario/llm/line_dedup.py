"""Removing runs of lines that stood earlier in the corpus, with built-in functions only.

Only fingerprints and positions are grouped. The first place of a window is an aggregate that each task
reduces before the shuffle, so a window that most documents share costs no more than any other.
"""

from pyspark.sql import DataFrame

from erario.llm.documents import (
    ROW_KEY,
    TEXT,
    annotate,
    total_span_length,
    span_gaps,
    bind_variable,
    collect_spans_by_document,
)
from erario.operators.frames import extend_once, project, summarize
from erario.operators.skew import Lookup
from erario.sources.scratch import working_tables

_LINES_EXPR = r"split(text, '\n')"
_POSITION_EXPR = "struct(key.id IS NULL AS unnamed, key, start)"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """The documents without the lines of any window that occurred before, plus ``n_lines`` and ``n_removed``.

    A window is ``window_lines`` consecutive lines, not counting blank ones, compared without outer white
    space. Occurrences are ordered by ``doc_id`` and then by line, so a document can repeat itself. All
    but the first are removed, with the blank lines inside them. Windows are judged on the input.

    A null text stays null and has no lines; an empty one has one line. Rows without an id come last,
    and different texts under one id in the order of their hashes. Rows equal in id and text count as
    one document, and each gets its result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with working_tables() as keep:
        windows = keep(_fingerprint_windows(docs, window_lines), "line-windows")
        counted = summarize(
            windows, ["fingerprint"], first_place=f"min({_POSITION_EXPR})", n="count(*)"
        )
        repeated = Lookup.shuffled(
            keep(counted.where("n > 1").drop("n"), "repeated-windows"), ["fingerprint"]
        )
        later = repeated.join(windows, spread_by="key, start").where(
            f"{_POSITION_EXPR} > first_place"
        )
        removals = collect_spans_by_document(later.select("key", "start", "stop"))

    kept = f"transform({span_gaps('spans', 'size(lines)')}, gap -> slice(lines, gap.start + 1, gap.stop - gap.start))"
    shortened = bind_variable(
        "lines", _LINES_EXPR, rf"array_join(flatten({kept}), '\n')"
    )
    return annotate(
        docs,
        removals,
        text=f"if(spans IS NULL, text, {shortened})",
        n_lines=r"coalesce(octet_length(text) - octet_length(replace(text, '\n')) + 1L, 0)",
        n_removed=total_span_length("spans"),
    )


def _fingerprint_windows(docs: DataFrame, width: int) -> DataFrame:
    """Each window's lines from ``start`` to before ``stop``, and a fingerprint of 128 bits."""
    numbered = rf"transform({_LINES_EXPR}, (line, n) -> struct(n, btrim(line, ' \t\r') AS content))"
    lines = extend_once(
        project(docs, key=ROW_KEY, text=TEXT),
        lines=f"filter({numbered}, line -> line.content <> '')",
    )
    contents = ", ".join(f"lines[i + {offset}].content" for offset in range(width))
    window = f"""struct(
        lines[i].n AS start,
        lines[i + {width - 1}].n + 1 AS stop,
        struct(xxhash64(0, {contents}) AS high, xxhash64(1, {contents}) AS low) AS fingerprint)"""
    windows = f"if(size(lines) >= {width}, transform(sequence(0, size(lines) - {width}), i -> {window}), NULL)"
    return lines.selectExpr("key", f"inline({windows})")
