"""Toxicity scoring with a weighted finite-state clause grammar.

The grammar in ``kernels.abuse_grammar`` covers common English insults and threats. Training on labelled documents adds
insults in any language and calibrates how much evidence makes a document toxic. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.documents import TEXT, sample_labelled_documents
from erario.llm.kernels import abuse_grammar as grammar
from erario.llm.kernels.batches import iter_row_slices, iter_text_slices
from erario.llm.kernels.words import HASH_MULTIPLIER, Words
from erario.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from erario.operators.frames import extend, project, summarize, union
from erario.sources.scratch import working_tables

# To be learned, a term must reach both this log-likelihood ratio and this share of occurrences in toxic documents.
_MIN_LIKELIHOOD_RATIO = 11.0
_MIN_TOXIC_SHARE = {grammar.INSULT: 0.9, grammar.MILD: 0.7}
# Strength of the L2 regularization towards the untrained coefficients.
_PRIOR_STRENGTH = 0.1
# Near-duplicate settings for labelled texts. Looser than for corpus deduplication, because a single edit changes
# much of a short text.
_DEDUP_SIMILARITY = SimilarityConfig(shingle_words=2, min_percent=50, band_rows=5)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons that map word and stem hashes to grammar symbols, and coefficients that map clause weights to a score.

    Defaults to the untrained English grammar.
    """

    words: Mapping[int, int] = field(
        default_factory=lambda: grammar.build_hashed_lexicon(grammar.SEED_WORDS)
    )
    stems: Mapping[int, int] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-3.0, 2.0, 1.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_terms: int = 50_000,
    ) -> "ToxicityModel":
        """Learn up to ``max_terms`` insults and calibrate the score on at most ``max_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Returns the untrained model unless both classes are
        present. Exact and near-duplicates with the same label count as one document.
        """
        untrained = cls()
        with working_tables() as materialize:
            sample = materialize(
                sample_labelled_documents(docs, labels, max_rows), "toxicity-sample"
            )
            n_rows, n_toxic = sample.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            if not 0 < n_toxic < n_rows:
                return untrained
            sample = materialize(_deduplicate_sample(sample), "distinct-sample")
            ranked_terms = _select_toxic_terms(
                materialize(_compute_document_frequencies(sample), "word-uses")
            ).orderBy(F.desc("ratio"), "term")
            top_terms = ranked_terms.limit(max_terms).collect()
            words = {
                row.term % 2**64: row.symbol
                for row in top_terms
                if row.symbol == grammar.INSULT
            }
            stems = {
                row.term % 2**64: row.symbol
                for row in top_terms
                if row.symbol == grammar.MILD
            }
            model = replace(untrained, words={**untrained.words, **words}, stems=stems)
            scored = sample.select("label", model._judgement().alias("judged")).select(
                "label", "judged.*"
            )
            example_counts = (
                scored.groupBy("label", "evidence", "n_words").count().toArrow()
            )
        sorted_counts = example_counts.sort_by(
            [(name, "ascending") for name in example_counts.column_names]
        )
        label, evidence, n_words, count = (
            column.to_numpy() for column in sorted_counts.columns
        )
        return replace(
            model,
            coefficients=_calibrate(
                _build_features(evidence, n_words), label, count, model.coefficients
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and clause ``evidence`` columns.

        Scores depend only on the text, so duplicate rows get the same score and ids may be null. Null text is
        treated as empty.
        """
        scored = docs.withColumn("score", self._judgement())
        score = F.col("score.score")
        return scored.withColumns(
            {
                "score": score,
                "predicted": (score >= 0.5).cast("int"),
                "evidence": F.col("score.evidence"),
            }
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the documents that score below 0.5, unchanged."""
        return docs.where(self._judgement().score < 0.5)

    def _judgement(self) -> Column:
        automaton = grammar.build_clause_automaton()
        words = self.words
        stems = self.stems
        coefficients = self.coefficients

        @F.arrow_udf("score DOUBLE, evidence DOUBLE, n_words BIGINT")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = grammar.ClauseScorer(automaton, words, stems)
            for batch in batches:
                evidence, n_words = map(
                    np.concatenate, zip(*map(scorer.evidence, iter_text_slices(batch)))
                )
                score = _sigmoid(
                    (_build_features(evidence, n_words) * coefficients).sum(axis=1)
                )
                yield pa.StructArray.from_arrays(
                    [score, evidence, n_words], ["score", "evidence", "n_words"]
                )

        return score_texts(F.expr(TEXT))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one row per label in each group of exact and near-duplicates.

    This stops a duplicated text from making its rare words look like insults or outweighing other texts. Each label is
    deduplicated separately because an insult may be the only difference between a toxic text and a clean one.
    """
    duplicate_groups = near_duplicate_groups(sample, _DEDUP_SIMILARITY).join(
        sample.select("doc_id", "label"), "doc_id"
    )
    representative_ids = summarize(
        duplicate_groups, ["component_id", "label"], doc_id="min(doc_id)"
    ).select("doc_id")
    return sample.join(F.broadcast(representative_ids), "doc_id", "semi")


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``stem`` and the number of ``toxic`` and ``clean`` documents containing it."""
    partial_counts = sample.mapInArrow(
        _count_documents_per_word, "word BIGINT, stem BIGINT, label INT, n BIGINT"
    )
    return summarize(
        partial_counts,
        ["word", "stem"],
        toxic="sum(n * label)",
        clean="sum(n * (1 - label))",
    )


def _count_documents_per_word(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per word and label."""
    for rows, texts in iter_row_slices(batches, max_bytes=2**21):
        words = Words.folded(texts)
        hashes = words.hashes()
        text_index = words.text_index
        _, first_indices = np.unique(
            hashes + text_index.view(np.uint64) * HASH_MULTIPLIER, return_index=True
        )
        occurrences = {
            "word": hashes[first_indices].view(np.int64),
            "stem": words.hashes(grammar.STEM_BYTES)[first_indices].view(np.int64),
            "label": rows["label"].to_numpy()[text_index[first_indices]],
        }
        counts = (
            pa.table(occurrences)
            .group_by(list(occurrences), use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns([*occurrences, "n"]).to_batches()


def _select_toxic_terms(doc_frequencies: DataFrame) -> DataFrame:
    """Select words that predict toxicity as insults, then predictive stems of the remaining words as mild insults."""
    base_rate = doc_frequencies.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)"
    ).first()[0]

    def score_terms(counts: DataFrame, symbol: int) -> DataFrame:
        toxic_llr = (
            f"if(toxic > 0, toxic * ln(toxic / (toxic + clean) / {base_rate!r}D), 0)"
        )
        clean_llr = f"if(clean > 0, clean * ln(clean / (toxic + clean) / {1 - base_rate!r}D), 0)"
        meets_min_share = (
            f"toxic / (toxic + clean) >= {max(_MIN_TOXIC_SHARE[symbol], base_rate)!r}D"
        )
        with_ratio = extend(
            counts, symbol=str(symbol), ratio=f"{toxic_llr} + {clean_llr}"
        )
        return extend(
            with_ratio,
            is_telling=f"{meets_min_share} AND ratio >= {_MIN_LIKELIHOOD_RATIO}",
        )

    words = score_terms(extend(doc_frequencies, term="word"), grammar.INSULT)
    remaining_words = project(
        words.where("NOT is_telling"), "toxic", "clean", term="stem"
    )
    stems = score_terms(
        summarize(remaining_words, ["term"], toxic="sum(toxic)", clean="sum(clean)"),
        grammar.MILD,
    )
    return union(words, stems).where("is_telling").select("term", "symbol", "ratio")


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, log-scaled evidence, and log-scaled evidence per hundred words."""
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(100 * evidence / (n_words + 20)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: tuple[float, ...],
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps.

    The evidence coefficients are constrained to be non-negative, so more evidence never lowers a score.
    """
    coefficients = np.array(prior)
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        free_indices = np.flatnonzero((coefficients != 0) | (gradient < 0))
        step = np.linalg.solve(
            hessian[np.ix_(free_indices, free_indices)], gradient[free_indices]
        )
        coefficients[free_indices] -= step / max(1.0, np.abs(step).max())
        coefficients[1:] = coefficients[1:].clip(0)
    return tuple(coefficients.tolist())
