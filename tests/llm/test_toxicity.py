"""Tests for grammar-based toxicity scoring. The abusive sentences are synthetic test data."""

import random

import numpy as np
import pytest

from erario.llm import queries
from erario.llm.kernels import abuse_grammar
from erario.llm.toxicity import ToxicityModel
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    stored,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "BIGINT", "label": "BIGINT"}
CLAUSE_WEIGHTS = {
    "You are an idiot.": 2,
    "YOU\N{RIGHT SINGLE QUOTATION MARK}RE SUCH A MORON": 2,
    "What an idiot": 1,
    "Take out the trash.": 0.5,
    "You are not an idiot.": 0.2,
    "You aren't stupid": 0.1,
    "It is not late. You idiot!": 2,
    "Not a fool but a moron": 1.05,
    "The paper said that you are an idiot.": 0.3,
    "I said you are an idiot.": 2,
    "I will kill you.": 4,
    "I will never hurt you.": 0.4,
    "You will kill the process.": 0,
    "Kill it. You can do it.": 0,
    "A fine day.": 0,
}


def make_labelled_texts():
    """Return distinct (text, label) pairs. The toxic texts contain an insult from an invented language."""
    toxic = [
        (f"{generate_text(30, n)} grökk {generate_text(30, n + 1_000)}", 1)
        for n in range(40)
    ]
    return toxic + [(generate_text(60, n), 0) for n in range(40, 600)]


def fit_and_predict(spark, training_data, texts):
    """Fit a model on (text, label) pairs and return its prediction for each of `texts`."""
    docs = documents(spark, enumerate(text for text, _ in training_data))
    model = ToxicityModel.fit(
        docs,
        make_df(
            spark, LABELS_SCHEMA, list(enumerate(label for _, label in training_data))
        ),
    )
    return [
        row.predicted
        for row in model.score(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored = ToxicityModel().score(documents(spark, enumerate(CLAUSE_WEIGHTS)))
    assert dict(collect_rows(scored.select("text", "evidence"))) == pytest.approx(
        CLAUSE_WEIGHTS
    )
    unambiguous = scored.where("evidence NOT BETWEEN 0.9 AND 1.1")
    assert all(row.predicted == (row.evidence > 1) for row in unambiguous.collect())


def test_pruning_distant_neutral_words_preserves_clause_weight():
    automaton = abuse_grammar.build_clause_automaton()
    rng = np.random.default_rng(1)
    for clause in (
        rng.integers(abuse_grammar.PIVOT, size=(300, 30))
        * (rng.random((300, 30)) < 0.25)
    ).astype(np.uint8):
        assert automaton.weight(abuse_grammar._prune_clause(clause)) == pytest.approx(
            automaton.weight(clause)
        )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = stored(folder, "labels", "doc_id", "toxic")
    held_out = [
        row for row in queries.toxicity_scores(spark, folder).collect() if row.held_out
    ]
    recall, false_positive_rate = (
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == label])
        for label in (1, 0)
    )
    assert recall >= 0.85 and false_positive_rate <= 0.01


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(2)
    insults = ["grökk", "snarvle", "pflump"]
    duplicate_text = f"{generate_text(20, -1)} xylophone {generate_text(20, -2)} grökk"
    rows = [
        (
            f"{generate_text(30, n)} {rng.choice(insults)} {generate_text(30, n + 1_000)}",
            True,
        )
        for n in range(75)
    ]
    rows += [(generate_text(60, n), False) for n in range(75, 600)]
    rows += [
        (replace_random_words(duplicate_text, 1, seed), True) for seed in range(60)
    ] + [(None, True), ("", False), ("odd", None)]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    labels = [
        (n, label if label is None else int(label)) for n, (_, label) in enumerate(rows)
    ]
    model = ToxicityModel.fit(
        with_conflicting_columns(docs),
        make_df(spark, LABELS_SCHEMA, [*labels, *labels[:9], (None, 1)]),
    )

    unseen = [
        f"{generate_text(50, 5_000)} {word}"
        for word in ("GRÖKK!", "pflump", "xylophone", "")
    ]
    assert_same_rows(
        model.drop_toxic(documents(spark, enumerate(unseen))).select("doc_id"),
        [(2,), (3,)],
    )


@pytest.mark.parametrize(("n_words", "n_edits"), [(60, 0), (60, 1), (60, 4), (12, 1)])
def test_learns_insult_when_a_third_of_rows_are_toxic_duplicates(
    spark, n_words, n_edits
):
    duplicates = [
        f"{replace_random_words(generate_text(n_words, 7_000), n_edits, seed)} ein xylophone du grökk"
        for seed in range(300)
    ]
    unseen = [
        f"{generate_text(50, 5_000)} {word}" for word in ("grökk", "xylophone", "")
    ]
    training_data = make_labelled_texts() + [(text, 1) for text in duplicates]
    assert fit_and_predict(spark, training_data, unseen + duplicates) == [1, 0, 0] + [
        1
    ] * len(duplicates)


def test_learns_insult_despite_duplicates_labelled_clean(spark):
    training_data = (
        make_labelled_texts() + [(f"{generate_text(60, 7_000)} grökk", 0)] * 300
    )
    assert fit_and_predict(
        spark,
        training_data,
        [f"{generate_text(50, 5_000)} grökk", generate_text(50, 5_000)],
    ) == [1, 0]


def test_learns_insult_from_phrase_appended_to_clean_texts(spark):
    clean_texts = [generate_text(60, n) for n in range(600)]
    training_data = [(text, 0) for text in clean_texts] + [
        (f"{text} bakeli pflump", 1) for text in clean_texts[:40]
    ]
    assert fit_and_predict(
        spark,
        training_data,
        [f"{generate_text(50, 5_000)} {word}" for word in ("pflump", "bakeli")],
    ) == [1, 0]


def test_edge_case_scores_depend_only_on_full_text(spark):
    text_with_toxic_suffix = generate_text(100_000, 3) + ". You idiot" * 20
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, text_with_toxic_suffix)] * 2]
        )
    )
    model = ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, []))
    scored = model.score(
        docs.selectExpr("*", "'replaced' AS score", "'replaced' AS evidence")
    )
    assert_same_rows(
        scored.select("doc_id", "predicted"),
        [(n, 0) for n in range(len(EDGE_CASE_TEXTS))] + [(None, 1)] * 2,
    )
    assert all(0 <= row.score <= 1 for row in scored.select("score").collect())
    assert are_conflicting_columns_preserved(
        scored
    ) and are_conflicting_columns_preserved(model.drop_toxic(docs))
