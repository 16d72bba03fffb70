"""Tests for sliding-window line deduplication."""

import random

import pytest

from erario.llm import queries
from erario.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    stored,
    with_conflicting_columns,
)


def test_query_matches_brute_force(spark, corpus_dir):
    expected = list(
        brute_force.deduplicated_lines(
            stored(corpus_dir, "documents", "doc_id", "text")
        )
    )
    assert any(n_removed for *_, n_removed in expected)
    assert_same_rows(queries.deduplicated_lines(spark, corpus_dir), expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("width", [1, 3])
def test_handles_overlapping_windows_blank_lines_and_edge_case_texts(spark, width):
    rng = random.Random(1)
    lines = ["a", "b", "ñ", "d", " a\r", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(30)) for _ in range(20_000)),
    ]
    docs = dict(enumerate(texts, -5))
    assert_same_rows(
        remove_repeated_lines(documents(spark, docs), width),
        brute_force.deduplicated_lines(docs, width),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a\nb\nc\nd"), (7, "a\nb\nc"), (7, "a\nb\nc")])
    )
    result = remove_repeated_lines(docs_df.selectExpr("*", "'replaced' AS N_LINES"))
    expected = [(None, "d", 4, 3), *[(7, "a\nb\nc", 3, 0)] * 2]
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert are_conflicting_columns_preserved(result)
