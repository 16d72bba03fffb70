"""Tests that heavily duplicated rows, ids included, give correct results without skewing work onto one task."""

from unittest import mock

import numpy as np
import pytest

from erario.llm import near_dedup, neighbours
from erario.llm.decontamination import flag_contaminated
from erario.llm.documents import sample_labelled_documents, merge_spans
from erario.llm.token_store import TokenStore
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, replace_random_words, generate_text

DUPLICATE_ROWS = [(7, generate_text(60, 0))] * 3_000
VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_duplicate_rows_do_not_inflate_benchmark_item_count(spark):
    benchmark_df = documents(spark, DUPLICATE_ROWS[:1]).withColumnRenamed(
        "doc_id", "item_id"
    )
    result = flag_contaminated(documents(spark, DUPLICATE_ROWS[:30]), benchmark_df)
    assert_same_rows(result.select("doc_id", "n_items", "coverage"), [(7, 1, 1.0)] * 30)


def test_rows_are_deduplicated_before_near_duplicate_comparison(spark):
    docs_df = documents(
        spark, [*DUPLICATE_ROWS, (9, replace_random_words(DUPLICATE_ROWS[0][1], 1, 0))]
    )
    compared_ids = []
    original_confirm = near_dedup._confirm

    def confirm_spy(texts_df, assignments_df, config):
        compared_ids.extend(collect_rows(texts_df.select("doc_id")))
        return original_confirm(texts_df, assignments_df, config)

    with mock.patch.object(near_dedup, "_confirm", confirm_spy):
        result = near_dedup.near_duplicate_groups(docs_df)
    assert_same_rows(
        result.select("doc_id", "component_id"),
        [(7, 7)] * len(DUPLICATE_ROWS) + [(9, 7)],
    )
    assert sorted(compared_ids) == [(7,), (9,)]


def test_spans_are_deduplicated_before_shuffle(spark):
    spans_df = spark.range(3_000).selectExpr(
        "7 AS key", "id % 3 * 4 AS start", "id % 3 * 4 + 3 + id % 2 AS stop"
    )
    merged_df = merge_spans(spans_df, ["key"])
    pre_shuffle_plan = (
        merged_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange")[2]
    )
    assert "Aggregate" in pre_shuffle_plan
    assert_same_rows(merged_df, [(7, 0, 12)])


def test_duplicate_rows_yield_one_labelled_example(spark):
    labels_df = spark.createDataFrame([(7, 1), (8, 0)], "doc_id BIGINT, label INT")
    sample = sample_labelled_documents(
        documents(spark, [*DUPLICATE_ROWS, (8, "b"), (8, "a")]), labels_df, max_rows=2
    )
    assert_same_rows(sample, [(*DUPLICATE_ROWS[0], 1), (8, "a", 0)])


@pytest.mark.usefixtures("everything_is_large")
def test_duplicate_rows_are_distributed_across_token_shards(
    spark, tmp_path, tokenizer_file
):
    store = TokenStore.write(
        documents(spark, DUPLICATE_ROWS), str(tmp_path), tokenizer_file, end_id=2
    )
    assert (
        store.manifest.selectExpr("max(n_documents)").first()[0]
        < len(DUPLICATE_ROWS) / 2
    )
    starts, n_tokens = zip(
        *sorted(collect_rows(store.read(doc_id=7).select("start", "n_tokens")))
    )
    assert list(starts) == [n * n_tokens[0] for n in range(len(DUPLICATE_ROWS))]


def test_hot_id_does_not_skew_vector_shards(spark, monkeypatch):
    original_search_tile = neighbours._search_tile

    def search_with_size_check(shard, block, *args):
        assert max(len(shard), len(block)) < 1_500
        return original_search_tile(shard, block, *args)

    monkeypatch.setattr(neighbours, "SHARD_VALUES", 2_000)
    monkeypatch.setattr(neighbours, "_search_tile", search_with_size_check)
    same_id_rows = [(5, [3 + n / 4_000, 1.0]) for n in range(4_001)]
    vectors_df = spark.createDataFrame(
        [*[(1, [1.0, 0.0])] * 20_000, *same_id_rows, (2, [2.0, 0.0])], VECTORS_SCHEMA
    )
    result = neighbours.nearest_neighbours(vectors_df, vectors_df.where("vec_id = 1"))
    assert_same_rows(result, [(1, 1, 5, 4.0), (1, 2, 2, 2.0)])


def test_duplicate_vector_ids_leave_no_rank_gaps(spark):
    rows = [
        (n, [float(n + offset), 1.0])
        for n in range(1, 30)
        for offset in np.arange(0, 1, 0.25)
    ]
    query_df = spark.createDataFrame([(0, [1.0, 0.0])], VECTORS_SCHEMA)
    result = neighbours.nearest_neighbours(
        spark.createDataFrame(rows, VECTORS_SCHEMA), query_df, count=3
    )
    assert_same_rows(result, [(0, 1, 29, 29.75), (0, 2, 28, 28.75), (0, 3, 27, 27.75)])
