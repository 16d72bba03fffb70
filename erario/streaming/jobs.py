"""File stream sources and the streaming job runner."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from erario.schemas import Schema, to_ddl
from erario.session import temporary_settings


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` handler and required SQL settings.

    ``on_caught_up`` completes any work that the batch handler deferred.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    on_caught_up: Callable[[], None] = lambda: None

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` (e.g. ``"5 minutes"``) or else until caught up."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.on_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with temporary_settings(self.stream.sparkSession, self.settings):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, checkpoint: str) -> None:
        """Process all currently available data and return."""
        self.start(checkpoint).awaitTermination()
        self.on_caught_up()


def read_file_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, folder: str, schema: Schema, n_batches: int = 3
) -> DataFrame:
    """Write ``df`` to a new folder and stream it back in approximately ``n_batches`` micro-batches."""
    spark = df.sparkSession
    rows_per_file = math.ceil(
        df.count() / n_batches / spark.sparkContext.defaultParallelism
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files = len(spark.read.schema(to_ddl(schema)).parquet(folder).inputFiles())
    return read_file_stream(spark, folder, schema, math.ceil(n_files / n_batches))
