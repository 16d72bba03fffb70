"""Stores a corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

Documents are range-partitioned by id, and each task streams its range into one shard (see ``kernels.token_files``).
Every task attempt writes to unique file names. Only shards listed in the manifest belong to the store, and Spark
commits the manifest last, so failed or retried tasks cannot corrupt it.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erario.llm.documents import DOC_ID, TEXT
from erario.llm.kernels.batches import iter_row_slices
from erario.llm.kernels.token_encoder import get_encoder
from erario.llm.kernels.token_files import ShardIndex
from erario.operators.frames import extend, project
from erario.sources.folders import FileSystem, resolve_arrow_path

_SHARD_SCHEMA = "shard INT, name STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_documents BIGINT, n_tokens BIGINT"
_ENCODE_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class TokenStore:
    """A folder of token shards and their manifest."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, tokenizer_file: str, end_id: int
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id``, and write the tokens to a new store in ascending ``doc_id`` order.

        ``tokenizer_file`` is a local file in the ``tokenizers`` library's format. Null text is treated as empty and
        produces only the end id. Every row is written, including duplicates. Null ids sort last, and rows with
        the same id are ordered by text hash.
        """
        spark = docs.sparkSession
        fs = FileSystem(spark, path)
        if fs.exists(f"{path}/manifest/_SUCCESS"):
            raise FileExistsError(f"{path} holds a token store already")
        if not 0 <= end_id < 2**32:
            raise ValueError(f"not a token id: {end_id}")
        fs.make_folder(path)
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        token_bytes = (
            2
            if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
            else 4
        )

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        # Split large groups of duplicate rows by source partition id, which is stable across task retries.
        texts = project(docs, doc_id=DOC_ID, text=TEXT, origin="spark_partition_id()")
        sorted_texts = (
            texts.repartitionByRange(*sort_keys, "origin")
            .drop("origin")
            .sortWithinPartitions(*sort_keys)
        )
        write_shard = partial(
            _write_shard, fs.qualified(path), definition, end_id, token_bytes
        )
        shards = extend(sorted_texts, shard="spark_partition_id()").mapInArrow(
            write_shard, _SHARD_SCHEMA
        )
        # The unpartitioned window is safe because it processes only one row per task.
        manifest = extend(
            shards, start="sum(n_tokens) OVER (ORDER BY shard) - n_tokens"
        )
        manifest.write.mode("append").parquet(f"{path}/manifest")
        return cls(spark, path)

    @property
    def manifest(self) -> DataFrame:
        """One row per shard, with its file name, id range, counts and ``start`` token offset in the corpus."""
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, start BIGINT").parquet(
            f"{self.path}/manifest"
        )

    def read(self, doc_id: int | None = None) -> DataFrame:
        """Read all documents, or only those with the given id.

        Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``. ``ids`` is binary
        and holds little-endian unsigned 32-bit integers, regardless of the token width on disk.
        """
        shards = self.manifest
        if doc_id is not None:
            shards = shards.where(
                F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
            )
        partitioned_shards = shards.repartitionByRange(max(shards.count(), 1), "shard")
        read_shards = partial(
            _read_shards, FileSystem(self.spark, self.path).qualified(self.path), doc_id
        )
        return partitioned_shards.mapInArrow(
            read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )


def _write_shard(
    path: str,
    definition: str,
    end_id: int,
    token_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = first_batch["shard"][0].as_py()
    shard_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    fs, folder = resolve_arrow_path(path)
    with fs.open_output_stream(f"{folder}/{shard_name}.bin") as token_file:
        doc_ids, n_tokens = _write_tokens(
            chain([first_batch], batches), token_file, definition, end_id, token_bytes
        )
    # The worker is reused after this task and would otherwise retain the encoder's memory.
    pa.default_memory_pool().release_unused()
    with fs.open_output_stream(f"{folder}/{shard_name}.idx") as index_file:
        index_file.write(bytes(ShardIndex.of(doc_ids, n_tokens, token_bytes)))

    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [shard_name],
            "first_doc_id": pa.array(doc_ids[:1].tolist() or [None], pa.int64()),
            "last_doc_id": pa.array(doc_ids[-1:].tolist() or [None], pa.int64()),
            "n_documents": [len(n_tokens)],
            "n_tokens": [int(n_tokens.sum())],
        }
    )


def _write_tokens(
    batches: Iterator[pa.RecordBatch],
    file: pa.NativeFile,
    definition: str,
    end_id: int,
    token_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the batches into ``file`` and return the non-null document ids and every document's token count."""
    # Spark already runs a task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = get_encoder(definition)
    doc_ids, n_tokens = [], []
    for rows, texts in iter_row_slices(batches, _ENCODE_BATCH_BYTES):
        token_ids, token_counts = encoder.encode(texts)
        file.write(
            np.insert(
                token_ids.astype(f"<u{token_bytes}"), token_counts.cumsum(), end_id
            ).tobytes()
        )
        doc_ids.append(rows["doc_id"].drop_null().to_numpy().copy())
        n_tokens.append(token_counts + 1)
    return np.concatenate(doc_ids), np.concatenate(n_tokens)


def _read_shards(
    path: str, doc_id: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_path(path)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{shard['name']}.idx") as index_file:
            index = ShardIndex.read(index_file.read())
        with fs.open_input_file(f"{folder}/{shard['name']}.bin") as token_file:
            for doc_ids, offsets, token_ids in index.documents(
                token_file, index.positions(doc_id)
            ):
                buffers = map(
                    pa.py_buffer,
                    [
                        (4 * (offsets - offsets[0])).astype(np.int32),
                        token_ids.astype("<u4"),
                    ],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(doc_ids), [None, *buffers]
                        ),
                    }
                )
