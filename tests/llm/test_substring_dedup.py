"""Tests for substring deduplication using merged Burrows-Wheeler transforms."""

import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import queries, substring_dedup
from erario.llm.kernels import anchors, bwt
from erario.llm.substring_dedup import remove_repeated_strings
from erario.operators.skew import Lookup
from tests.compare import assert_same_rows, collect_rows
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


def check_against_brute_force(spark, texts, length):
    docs = dict(enumerate(texts))
    result = remove_repeated_strings(documents(spark, docs), length).select(
        "doc_id", "removed", "kept"
    )
    actual = [
        (doc_id, [tuple(span.values()) for span in spans], kept)
        for doc_id, spans, kept in collect_rows(result)
    ]
    assert sorted(actual) == list(brute_force.remove_duplicate_substrings(docs, length))


def test_query_matches_brute_force(spark, corpus_dir):
    expected = list(
        brute_force.compute_substring_dedup_digests(
            stored(corpus_dir, "documents", "doc_id", "text"), 400
        )
    )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_same_rows(queries.repeated_strings(spark, corpus_dir), expected)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_bwt_merge_sorts_rotations_and_computes_lcp_array(shards, depth):
    texts = [[*shard, 0] for shard in shards]
    transforms = [bwt.Transform.of(np.array(text, np.uint16)) for text in texts]
    rotations = [
        (text * (depth + 1))[offset : offset + depth]
        for text, transform in zip(texts, transforms)
        for offset in transform.starts
    ]
    interleave, lcp = bwt.merge([transform.symbols for transform in transforms], depth)
    merged = [rotations[index] for index in interleave]
    assert merged == sorted(rotations)
    assert lcp.tolist() == [len(commonprefix(pair)) for pair in zip(merged, merged[1:])]


@pytest.mark.parametrize("anchor_bytes", [1, 5, 12])
def test_identical_windows_share_anchor_and_belong_to_distinct_runs(
    monkeypatch, anchor_bytes
):
    monkeypatch.setattr(anchors, "_CHUNK_WINDOWS", 50)
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"aaaab", k=rng.randrange(120))) for _ in range(60)]
    runs_by_window = defaultdict(list)
    for run_id, (text_index, start, stop, anchor) in enumerate(
        zip(*anchors.find_anchor_runs(texts, 12, anchor_bytes))
    ):
        for offset in range(start, stop):
            runs_by_window[texts[text_index][offset : offset + 12]].append(
                (run_id, anchor)
            )
    assert sum(map(len, runs_by_window.values())) == sum(
        max(len(text) - 11, 0) for text in texts
    )
    assert all(
        len(dict(runs)) == len(runs) and len(set(dict(runs).values())) == 1
        for runs in runs_by_window.values()
    )


@pytest.mark.usefixtures("either_join")
def test_handles_length_threshold_overlaps_boundaries_and_edge_cases(spark):
    shared = generate_text(200, 1).encode("ascii", "ignore").decode()
    long_text = generate_text(40_000, 2)
    texts = [
        f"a{shared[:400]}b",
        f"c{shared[:400]}d",
        f"e{shared[500:899]}f",
        f"g{shared[500:899]}h",
    ]
    texts += [
        "y" * 400,
        "w" * 401,
        "ab" * 300,
        shared[900:1100],
        shared[1100:1300],
        shared[900:1300],
    ]
    texts += [
        f"é{generate_text(90, 3)}ñ",
        f"©{generate_text(90, 3)}ö",
        long_text,
        replace_random_words(long_text, 300, 4),
        *EDGE_CASE_TEXTS,
    ]
    check_against_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length", [1, 40])
def test_skewed_owners_are_split_without_missing_duplicates(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "MAX_OWNER_BYTES", 300)
    monkeypatch.setattr(bwt, "SHARD_SYMBOLS", 500)
    texts = [
        replace_random_words(generate_text(40, 0), 3, seed) for seed in range(60)
    ] + [generate_text(30, 1)] * 60
    texts += [
        f"{generate_text(8, seed)} {generate_text(12, 2)} {generate_text(8, seed + 100)}"
        for seed in range(60)
    ]
    check_against_brute_force(
        spark, [*texts, generate_text(2_000, 3, ["a", "bb"])], length
    )


def test_joins_do_not_fan_out_passages_by_span(spark, monkeypatch):
    row_count_deltas, original_join = [], Lookup.join

    def counting_join(lookup, df, *args, **kwargs):
        joined = original_join(lookup, df, *args, **kwargs)
        row_count_deltas.append(joined.count() - df.count())
        return joined

    monkeypatch.setattr(Lookup, "join", counting_join)
    full_texts = [random.Random(seed).randbytes(375).hex() for seed in range(20)]
    texts = [
        text
        for full_text in full_texts
        for text in (full_text, full_text[:500], full_text[250:])
    ]
    check_against_brute_force(spark, texts + full_texts[:1] * 200, 400)
    assert max(row_count_deltas) <= 0


def test_duplicate_rows_count_as_occurrences_regardless_of_doc_id(spark):
    duplicate_text = generate_text(100, 1)
    unique_text = generate_text(100, 2)
    other_text = generate_text(100, 3)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (None, unique_text),
                (None, other_text),
            ],
        )
    )
    result = remove_repeated_strings(docs.selectExpr("*", "'replaced' AS kept"))
    expected = [
        (1, b""),
        (1, b""),
        (None, unique_text.encode()),
        (None, other_text.encode()),
    ]
    assert_same_rows(result.select("doc_id", "kept"), expected)
    assert are_conflicting_columns_preserved(result)
