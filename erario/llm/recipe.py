"""Default inputs and parameters for the corpus operators, shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from erario.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from erario.llm.quality import QualityModel
from erario.llm.token_store import TokenStore
from erario.llm.toxicity import ToxicityModel
from erario.operators.frames import project
from erario.sources.scratch import new_scratch_folder

# Predicates that select each classifier's holdout set, which is excluded from training and used to measure accuracy.
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the grammar-based toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return ToxicityModel.fit(
        read_table(spark, data_dir, "documents"),
        project(train_labels, "doc_id", label="toxic"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(
        f"NOT {QUALITY_HELD_OUT}"
    )
    return QualityModel.fit(
        read_table(spark, data_dir, "documents"),
        project(train_labels, "doc_id", label="quality"),
    )


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1, 2, a budget of 150% of all words, and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, [3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def write_and_digest_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a new token store, then read back each one's offset, token count and CRC32 checksum.

    ``path`` defaults to a new scratch directory.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(
        docs,
        path or new_scratch_folder(docs.sparkSession, "tokens"),
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    return project(store.read(), "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")
