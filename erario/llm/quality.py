"""Document quality scoring with a k-nearest-neighbour classifier in a latent semantic space.

The labelled training set is bounded in size and broadcast. Each document is compared with every example map-side,
using exact cosine similarity computed in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.documents import TEXT, sample_labelled_documents
from erario.llm.kernels.batches import iter_row_slices, iter_text_slices
from erario.llm.kernels.latent_space import (
    N_TERMS,
    embed,
    fit_projection,
    term_frequencies,
    knn_vote,
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the projection from term frequencies to the latent space, and training embeddings and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8_192,
        n_dimensions: int = 64,
    ) -> "QualityModel":
        """Fit the latent space on a sample of at most ``max_rows`` labelled documents, using one text per id.

        ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality). Only the examples' term frequencies,
        6 KB each, are collected to the driver.
        """
        sample = sample_labelled_documents(docs, labels, max_rows)
        examples = sample.mapInArrow(
            _add_term_frequencies, "doc_id BIGINT, label INT, terms ARRAY<FLOAT>"
        ).toArrow()
        examples = examples.sort_by("doc_id")
        term_matrix = (
            examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, N_TERMS)
        )
        projection = fit_projection(term_matrix, min(n_dimensions, len(term_matrix)))
        return cls(
            projection,
            embed(term_matrix, projection),
            examples["label"].to_numpy().astype(float),
        )

    def score(self, docs: DataFrame, n_neighbours: int = 15) -> DataFrame:
        """Add ``score``, the similarity-weighted mean label of each document's neighbours, and ``predicted``.

        ``predicted`` is 1 if the score is at least 0.5. Examples tied with the k-th neighbour also vote. The score
        depends only on the text, so duplicate rows score the same and ids may be null. Null text is scored as empty.
        A text with no similar example gets the mean training label, or 0.5 if the training set is empty.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.examples, self.labels)
        )

        @F.arrow_udf("double")
        def compute_knn_scores(column: pa.Array) -> pa.Array:
            projection, examples, labels = broadcast_model.value
            vectors = np.concatenate(
                [
                    embed(term_frequencies(texts), projection)
                    for texts in iter_text_slices(column)
                ]
            )
            return pa.array(knn_vote(vectors, examples, labels, n_neighbours))

        scored = docs.withColumn("score", compute_knn_scores(F.expr(TEXT)))
        return scored.withColumn("predicted", F.expr("CAST(score >= 0.5 AS INT)"))


def _add_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_slices(batches):
        term_vectors = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_TERMS, term_frequencies(texts).ravel()
        )
        yield batch.select(["doc_id", "label"]).append_column("terms", term_vectors)
