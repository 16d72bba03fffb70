"""Tests for benchmark decontamination using greedy string tiling."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import decontamination, queries
from erario.llm.decontamination import drop_contaminated, flag_contaminated
from erario.llm.kernels.tiling import find_greedy_tiles
from erario.llm.kernels.words import mix
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    stored,
    with_conflicting_columns,
)

CONTAMINATION_COLUMNS = ["doc_id", "contaminated", "n_items", "item_id", "coverage"]
SMALL_VOCABULARY_STRATEGY = st.lists(st.integers(1, 3), max_size=30)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_query_matches_brute_force(spark, corpus_dir):
    docs = stored(corpus_dir, "documents", "doc_id", "text")
    items = stored(corpus_dir, "benchmark", "item_id", "text")
    expected = list(brute_force.detect_contamination(docs, items))
    assert any(row[1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).select(
            *CONTAMINATION_COLUMNS
        ),
        expected,
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SMALL_VOCABULARY_STRATEGY, SMALL_VOCABULARY_STRATEGY, st.integers(1, 4))
def test_tiling_selects_longest_matches_first(item, text, min_length):
    hashed = (mix(np.array(words, np.uint64)) for words in (item, text))
    assert find_greedy_tiles(*hashed, min_length) == brute_force.greedy_tiles(
        item, text, min_length
    )


def test_coverage_includes_reordered_passages_without_double_counting(spark):
    words = [f"w{n}" for n in range(40)]
    phrase = "one two three four five six"
    reordered = " filler ".join(
        " ".join(words[start : start + 5]) for start in (20, 35, 0, 10, 30, 5, 25, 15)
    )
    texts = [
        reordered.upper().replace(" ", ", "),
        " ".join(words[:20]),
        " ".join(words[:19]),
        " ".join(words[:10] * 4),
    ]
    texts += [
        phrase,
        f"{generate_text(100_000, 1)} {' '.join(words)}",
        *EDGE_CASE_TEXTS,
    ]
    items = [(item_id, " ".join(words)) for item_id in (8, 3, 3)] + [
        (4, f"{phrase} " * 3),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    result = flag_contaminated(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    expected = {0: (True, 2, 3, 1.0), 1: (True, 2, 3, 0.5), 5: (True, 2, 3, 1.0)}
    assert_same_rows(
        result.select(*CONTAMINATION_COLUMNS),
        [(n, *expected.get(n, (False, 0, None, None))) for n in range(len(texts))],
    )


@pytest.mark.usefixtures("either_join")
def test_common_phrases_excluded_from_join_still_count_towards_coverage(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "STOCK_ITEMS", 3)
    rng = random.Random(2)
    common_prefix = generate_text(9, 0)
    items = {
        n: f"{common_prefix} {generate_text(rng.randrange(3, 30), n)}"
        for n in range(1, 25)
    }
    docs = {
        n: replace_random_words(rng.choice(list(items.values())), rng.randrange(6), n)
        for n in range(100)
    }
    docs |= {n: f"{generate_text(20, n)} {common_prefix}" for n in range(100, 160)}
    result = flag_contaminated(documents(spark, docs), make_benchmark_df(spark, items))
    assert_same_rows(
        result.select(*CONTAMINATION_COLUMNS),
        brute_force.detect_contamination(docs, items),
    )


def test_handles_null_ids_duplicate_rows_and_empty_benchmark(spark):
    item = generate_text(20, 1)
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, item), (1, item), (1, "a"), (None, item), *[(None, "b")] * 2]
        )
    )
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(make_benchmark_df(spark, [(None, item)]))
    )
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "a"), (None, "b"), (None, "b")]
    )
    assert are_conflicting_columns_preserved(clean_df)
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 6
