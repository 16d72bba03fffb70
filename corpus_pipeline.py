"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Each result is
materialized as Parquet, so losing an executor only requires recomputing tasks in the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from erario.llm import recipe
from erario.llm.decontamination import drop_contaminated
from erario.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from erario.session import build_session
from erario.sources.scratch import materialize, scratch_scope, working_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null and empty texts are kept."""
    return recipe.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id per group. Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix weights. Null counts as its own source."""
    return recipe.build_default_mix(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token ids and return a digest of each row as read back.

    Null text is treated as empty.
    """
    return recipe.write_and_digest_tokens(docs, store)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Token files are written to ``store``, which defaults to a scratch directory.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    *earlier_stages, (last_name, last_stage) = STAGES
    with working_tables() as materialize_intermediate:
        for name, stage in earlier_stages:
            docs = materialize_intermediate(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir, store), last_name)


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--store", required=True, help="new folder for the token files")
    args = parser.parse_args()
    with scratch_scope(spark := build_session()):
        run(spark, args.data, args.store).selectExpr(
            "count(*) AS n_documents", "sum(n_tokens) AS n_tokens"
        ).show()


if __name__ == "__main__":
    main()
