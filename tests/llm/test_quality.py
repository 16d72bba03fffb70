"""Tests for the k-nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest

from erario.llm import queries
from erario.llm.kernels.latent_space import VOTE_POWER, term_frequencies, knn_vote
from erario.llm.quality import QualityModel
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "BIGINT", "label": "BIGINT"}


def made_up_document(n):
    """Generate clean text for odd `n`, or one of three kinds of low-quality text for even `n`."""
    text = generate_text(30 + n % 200, n)
    return [
        text.replace(" ", " | "),
        text,
        text.upper().replace(" ", "!! "),
        text,
        f"{generate_text(3, n)} " * 30,
        text,
    ][n % 6]


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = stored(data_dir, "labels", "doc_id", "quality")
    held_out = [
        row for row in queries.quality_scores(spark, data_dir).collect() if row.held_out
    ]
    tpr, fpr = (
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == n])
        for n in (1, 0)
    )
    assert tpr >= 0.99 and fpr <= 0.03


def test_model_fit_on_bounded_sample_generalizes_to_unseen_documents(spark):
    docs_df = documents(spark, {n: made_up_document(n) for n in range(900)})
    model = QualityModel.fit(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(600)]),
        max_rows=300,
    )
    assert len(model.labels) == 300
    scored_df = model.score(docs_df.where("doc_id >= 600"))
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(n, n % 2) for n in range(600, 900)]
    )


def test_votes_are_weighted_by_similarity_and_include_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.1, 0.99], [-1, 0]])
    labels = np.array([1.0, 0, 1, 0, 0])
    vectors = np.array([[1, 0], [0, 0], [-1, 0]] * 100, float)
    tied_weight = 0.6**VOTE_POWER
    assert knn_vote(vectors, examples, labels, n_neighbours=2) == pytest.approx(
        [(1 + tied_weight) / (1 + 2 * tied_weight), 0.4, 0] * 100
    )


def test_term_frequencies_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, *map(made_up_document, range(6))]
    ]
    assert np.array_equal(
        term_frequencies(texts), np.vstack([term_frequencies([text]) for text in texts])
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(200_000, 1)),
        (3, "x"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels = [(0, 0), (3, 0), (3, 0), (4, None), (None, 1), (50, 1), (99, 1)]
    model = QualityModel.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    scored_df = model.score(docs_df.selectExpr("*", "'replaced' AS score"))
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    assert model.labels.tolist() == [0, 0, 1] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(
        scores[None]
    )
    assert scored_df.count() == len(rows) and are_conflicting_columns_preserved(
        scored_df
    )

    empty_model = QualityModel.fit(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert_same_rows(
        empty_model.score(docs_df).select("score", "predicted").distinct(), [(0.5, 1)]
    )
