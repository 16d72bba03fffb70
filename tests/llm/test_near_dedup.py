"""Tests for near-duplicate detection using MinHash."""

import random
from unittest import mock

import numpy as np
import pytest

from erario.llm import near_dedup, queries
from erario.llm.kernels.minhash import MinHasher
from erario.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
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


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force.near_duplicates(
        stored(corpus_dir, "documents", "doc_id", "text"), width=2
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("width", [2, 5])
def test_handles_transitive_matches_threshold_boundary_and_edge_case_texts(
    spark, width
):
    chain = [generate_text(200, 0)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 4, step))
    long_text = generate_text(60_000, 1)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_random_words(long_text, 50, 1),
        "Ab  CD",
        "ab\ncd",
        "cd ab",
        "É",
        "é",
    ]
    texts += [
        " ".join(unique_words[: n_shingles + width - 1]) for n_shingles in (100, 80, 63)
    ]
    random.Random(2).shuffle(texts)
    docs = dict(enumerate(texts, -3))
    result = near_duplicate_groups(documents(spark, docs), SimilarityConfig(width))
    assert_same_rows(result, brute_force.near_duplicates(docs, width))


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("max_stray_blocks", [0, 100])
def test_finds_all_matches_in_large_bucket_of_dissimilar_documents(
    spark, monkeypatch, max_stray_blocks
):
    """With a single bucket, finding all duplicates requires comparing each unmatched document with every other leaf."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_dedup, "MAX_STRAY_BLOCKS", max_stray_blocks)
    monkeypatch.setattr(near_dedup, "MinHasher", make_single_bucket_hasher())
    texts = [generate_text(60, seed) for seed in range(30)]
    texts += [replace_random_words(text, 1, 1) for text in texts[1:]] + [
        replace_random_words(texts[5], 2, seed) for seed in range(40)
    ]
    for seed in range(100, 160):
        words = generate_text(20 + seed % 30, seed).split(" ")
        texts += [
            " ".join(words),
            replace_random_words(" ".join(words[seed % 9 :]), seed % 3, seed),
        ]
    docs = dict(enumerate(texts))
    assert_same_rows(
        near_duplicate_groups(documents(spark, docs), SimilarityConfig(2)),
        brute_force.near_duplicates(docs, 2),
    )


def make_single_bucket_hasher():
    class SingleBucketHasher(MinHasher):
        def buckets(self, shingle_sets):
            return np.zeros_like(super().buckets(shingle_sets))

    return SingleBucketHasher


def test_handles_large_groups_of_exact_and_near_duplicates(spark):
    texts = [
        [
            generate_text(80, -1),
            replace_random_words(generate_text(80, -2), 1, n),
            generate_text(80, n + 10),
        ][n % 3]
        for n in range(3_000)
    ]
    result = near_duplicate_groups(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(n, n if n % 3 == 2 else n % 3) for n in range(3_000)])


def test_finds_duplicates_among_templated_pages_without_all_pairs_comparison(spark):
    template = generate_text(170, "template")
    texts = [f"{template} {generate_text([25, 60][n % 2], n)}" for n in range(9_000)]
    texts += [
        replace_random_words(texts[2_000], 1, 1),
        replace_random_words(texts[2_001], 1, 2),
    ]
    assignment_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(texts_df, assignments_df, config):
        assignment_counts.append(assignments_df.count())
        return original_confirm(texts_df, assignments_df, config)

    with mock.patch.object(near_dedup, "_confirm", confirm_spy):
        result = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_same_rows(
        result.where("NOT kept").select("doc_id", "component_id"),
        [(9_000, 2_000), (9_001, 2_001)],
    )
    n_within_blocks, n_across_blocks = assignment_counts
    assert n_across_blocks < n_within_blocks


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, 3)
    rows = [
        (4, text),
        (4, text),
        (9, replace_random_words(text, 1, 0)),
        (None, text),
        (5, "b"),
        (5, "a"),
        (6, None),
        (7, None),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[0], *rows[3:]])
    assert are_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("n_union", [10, 200, 5_000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(n_union):
    rng = np.random.default_rng(4)
    hasher = MinHasher(56, 7)
    unions = rng.integers(2**64, size=(200, n_union), dtype=np.uint64)
    pairs = [
        (np.sort(union[n_union // 10 :]), np.sort(union[: -n_union // 10]))
        for union in unions
    ]
    estimated_jaccard = np.mean(
        [hasher.signature(left) == hasher.signature(right) for left, right in pairs]
    )
    assert estimated_jaccard == pytest.approx(0.8, abs=0.01)
    assert all(np.equal(*hasher.buckets(pair)).any() for pair in pairs)
