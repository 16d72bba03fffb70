"""Data and index file formats for a shard of token ids.

``<shard>.bin`` contains only the concatenated token ids of its documents, as two- or four-byte little-endian unsigned
integers, so a trainer can memory-map it. ``<shard>.idx`` contains a header and two Elias-Fano sequences: the document
offsets into that array, and the document ids relative to the first id.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from erario.llm.kernels.batches import lengths_to_offsets
from erario.llm.kernels.elias_fano import EliasFano

_MAGIC = b"EFTOK001"
# Header fields: magic bytes, bytes per token id, first document id.
_HEADER_FORMAT = "<8sBq"
_TOKENS_PER_READ = 2**20
_DOCUMENTS_PER_READ = 2**12


@dataclass(frozen=True)
class ShardIndex:
    """Index of a shard's document ids and token offsets. Documents with a null id come last."""

    token_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    doc_ids: EliasFano

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, n_tokens: np.ndarray, token_bytes: int
    ) -> "ShardIndex":
        """Build an index from the sorted non-null document ids and the token counts of all documents."""
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        relative_ids = doc_ids.view(np.uint64) - np.uint64(first_doc_id % 2**64)
        return cls(
            token_bytes,
            first_doc_id,
            EliasFano.of(lengths_to_offsets(n_tokens)),
            EliasFano.of(relative_ids),
        )

    @classmethod
    def read(cls, content: bytes) -> "ShardIndex":
        magic, token_bytes, first_doc_id = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError("not an index of token ids")
        boundaries, remaining = EliasFano.read(
            memoryview(content)[struct.calcsize(_HEADER_FORMAT) :]
        )
        return cls(token_bytes, first_doc_id, boundaries, EliasFano.read(remaining)[0])

    def __bytes__(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.token_bytes, self.first_doc_id
        )
        return header + bytes(self.boundaries) + bytes(self.doc_ids)

    def positions(self, doc_id: int | None = None) -> range:
        """Return the positions of the documents with this id, or of all documents if ``doc_id`` is None."""
        if doc_id is None:
            return range(len(self.boundaries) - 1)
        relative_id = doc_id - self.first_doc_id
        return range(
            bisect_left(self.doc_ids, relative_id),
            bisect_right(self.doc_ids, relative_id),
        )

    def documents(
        self, file: pa.NativeFile, positions: range
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Read documents from the shard's data file, yielding batches of document ids, offsets and token ids."""
        start = positions.start
        while start < positions.stop:
            offsets = self.boundaries.select(
                start, min(start + _DOCUMENTS_PER_READ, positions.stop) + 1
            ).view(np.int64)
            batch_offsets = offsets[
                : max(offsets.searchsorted(offsets[0] + _TOKENS_PER_READ), 2)
            ]
            n_tokens = int(batch_offsets[-1] - batch_offsets[0])
            content = file.read_at(
                n_tokens * self.token_bytes, int(batch_offsets[0]) * self.token_bytes
            )
            stop = start + len(batch_offsets) - 1
            yield self._doc_ids(start, stop), batch_offsets, np.frombuffer(
                content, f"<u{self.token_bytes}", n_tokens
            )
            start = stop

    def _doc_ids(self, start: int, stop: int) -> pa.Array:
        relative_ids = self.doc_ids.select(
            min(start, len(self.doc_ids)), min(stop, len(self.doc_ids))
        )
        non_null_ids = pa.array(
            (relative_ids + np.uint64(self.first_doc_id % 2**64)).view(np.int64)
        )
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )
