"""Predefined queries that run each corpus operator with default parameters, given a session and an input directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from erario.llm import recipe
from erario.llm.decontamination import flag_contaminated
from erario.llm.line_dedup import remove_repeated_lines
from erario.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from erario.llm.neighbours import nearest_neighbours
from erario.llm.pseudonyms import pseudonymize
from erario.llm.substring_dedup import remove_repeated_strings
from erario.operators.frames import project

KEY_ENV_VAR = "ERARIO_PSEUDONYM_KEY"
# This key is public, so anyone can reverse the pseudonyms generated with it.
_DEMO_KEY = "a public key for trial runs only"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir), window_lines=3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 80% Jaccard similarity on word bigrams."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, min_percent=80),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = recipe.train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return project(
        scored,
        "doc_id",
        f"{recipe.TOXICITY_HELD_OUT} AS held_out",
        "score",
        "predicted",
        "evidence",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and return each document's offset, token count and read-back checksum."""
    return recipe.write_and_digest_tokens(_read_documents(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = recipe.read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = recipe.train_quality_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return project(
        scored, "doc_id", f"{recipe.QUALITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by duplicate 400-byte substrings, with a SHA-256 of the remainder."""
    deduplicated = remove_repeated_strings(
        _read_documents(spark, data_dir), min_bytes=400
    )
    n_spans = "CAST(size(removed) AS BIGINT)"
    return project(
        deduplicated,
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans=n_spans,
        kept_sha256="sha2(kept, 256)",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report where the match occurs."""
    benchmark = recipe.read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix."""
    return recipe.build_default_mix(
        recipe.read_table(spark, data_dir, "documents")
    ).report()


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text. For real data, set ``ERARIO_PSEUDONYM_KEY`` to a secret key."""
    return pseudonymize(
        _read_documents(spark, data_dir),
        os.environ.get(KEY_ENV_VAR, _DEMO_KEY).encode(),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.read_table(spark, data_dir, "documents").select("doc_id", "text")
