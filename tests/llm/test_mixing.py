"""Tests for source mixing using weighted fair queueing."""

import random
from collections import Counter

import pytest

from erario.llm import queries, recipe
from erario.llm.mixing import mix_sources
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    generate_text,
    stored,
    with_conflicting_columns,
)

DOCUMENTS_WITH_SOURCE_SCHEMA = {**DOCUMENTS_SCHEMA, "source": "STRING"}


def check_report(report_df, input_rows):
    sizes = [
        (doc_id, source, len(brute_force.WORD_PATTERN.findall(text or "")))
        for doc_id, text, source in input_rows
    ]
    assert_same_rows(report_df.select("doc_id", "source", "size"), sizes)
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in (report_rows := report_df.collect()):
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = brute_force.compute_source_targets(source_sizes)
    for row in report_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 2
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )
    assert (
        0
        <= 1.5 * source_sizes.total() - sampled_sizes.total()
        <= 2 * max(max_doc_sizes.values())
    )


def test_query_meets_all_source_targets(spark, corpus_dir):
    texts, sources = (
        stored(corpus_dir, "documents", "doc_id", name) for name in ("text", "source")
    )
    check_report(
        queries.source_mix(spark, corpus_dir),
        [(n, text, sources[n]) for n, text in texts.items()],
    )


@pytest.mark.usefixtures("either_join")
def test_mix_is_independent_of_partitioning_with_edge_cases_and_skewed_source(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Z", "a", "a", "", "é", "￿", "🙂", None, None]
    rows = [
        (n, generate_text(rng.randrange(60), n), rng.choice(sources))
        for n in range(900)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS]
    rows += [*rows[:5], (-1, None, "wordless"), (-2, generate_text(9_000, 0), "hot")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, rows)
    )
    mix = recipe.build_default_mix(docs_df)
    check_report(mix.report(), rows)
    assert_same_rows(
        recipe.build_default_mix(docs_df.repartition(7)).report(),
        collect_rows(mix.report()),
    )

    expected = [
        (row.doc_id, row.source)
        for row in mix.report().collect()
        for _ in range(row.copies)
    ]
    assert_same_rows(mix.documents().select("doc_id", "source"), expected)
    assert (
        mix.documents().columns == docs_df.columns
        and are_conflicting_columns_preserved(mix.documents())
    )


def test_short_documents_do_not_consume_unused_budget_of_another_source(spark):
    rows = [(n, generate_text(1_000, n), "a") for n in range(3)] + [
        (n, "two words", "b") for n in range(3, 500)
    ]
    report_df = (
        recipe.build_default_mix(make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, rows))
        .report()
        .where("source = 'b'")
    )
    assert report_df.selectExpr("abs(sum(taken) - max(target))").first()[0] <= 2


def test_mix_prefixes_match_target_proportions(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_WITH_SOURCE_SCHEMA,
        [(n, "two words", "abcd"[n % 4]) for n in range(400)],
    )
    weights_df = make_df(
        spark,
        {"source": "STRING", "weight": "BIGINT"},
        [("a", 3), ("b", 1), ("c", 0), ("absent", 9)],
    )
    mix = mix_sources(docs_df, weights_df, budget_share=0.25)
    schedule = mix.schedule.orderBy("start").collect()
    assert [entry.start for entry in schedule] == list(range(0, 200, 2))
    scheduled_sources = ["abcd"[entry.key.id % 4] for entry in schedule]
    assert all(
        Counter(scheduled_sources[:n]) == {"a": 3 * n // 4, "b": n // 4}
        for n in range(4, 101, 4)
    )
    assert [row.doc_id for row in mix.documents(in_order=True).collect()] == [
        entry.key.id for entry in schedule
    ]


@pytest.mark.usefixtures("either_join")
def test_source_with_only_duplicate_rows_meets_target(spark):
    rows = [(n, generate_text(5, n), "ac"[n % 2]) for n in range(400)] + [
        (-1, generate_text(5, -1), "b")
    ] * 200
    docs_df = make_df(
        spark,
        {**DOCUMENTS_WITH_SOURCE_SCHEMA, "n": "BIGINT"},
        [(*row, n) for n, row in enumerate(rows)],
    )
    docs_df = docs_df.selectExpr("*", "map(n, 1) AS twin", "NULL AS serial")
    mix = recipe.build_default_mix(docs_df)
    check_report(mix.report(), rows)

    sampled_rows = collect_rows(mix.documents().select("doc_id", "n"))
    copies_df = mix.report().where("copies > 0").select("doc_id", "copies")
    assert_same_rows(
        copies_df,
        [(doc_id, copies) for (doc_id, _), copies in Counter(sampled_rows).items()],
    )
    assert_same_rows(
        recipe.build_default_mix(docs_df.repartition(7))
        .documents()
        .select("doc_id", "n"),
        sampled_rows,
    )
