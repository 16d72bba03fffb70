"""Executor-side file I/O for document folders.

Spark's writers cannot control output file names, so tasks write documents directly through Arrow file
systems (local, HDFS, S3, GCS, Azure). Each document is streamed to a hidden temporary file and then
renamed. Documents are therefore never fully buffered or visible while partially written, and a
retried task simply overwrites the same file.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

from erario.sources.folders import resolve_arrow_path

SUFFIX = ".json"
ARRAY, OBJECT = "[]", "{}"

_READ_BATCH_BYTES = 16 * 2**20
_ENTRY_SEPARATOR = ",\n"
# A false match inside a value is safe: it is detected when the preceding range fails to parse.
_ENTRY_BOUNDARY_PATTERNS = {
    ARRAY: re.compile(rb"(?<=}),\s*{"),
    OBJECT: re.compile(rb'(?<="),\s*"'),
}
_BOUNDARY_SEARCH_BYTES = 2**16


class _BoundaryNotFoundError(Exception):
    """No entry boundary was found within the search window after an offset."""


def file_name(doc_key: str) -> str:
    """Encode a key as a file name. Keys are untrusted, so escape them to prevent path traversal and hidden files."""
    stem = quote(doc_key, safe="")
    if stem.startswith((".", "_")):
        stem = f"%{ord(stem[0]):02X}{stem[1:]}"
    return stem + SUFFIX


def measure_documents(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``size`` to batches of ``doc_key``: the file size in bytes, or null if the document is missing."""
    filesystem, folder = resolve_arrow_path(path)
    for batch in batches:
        file_infos = filesystem.get_file_info(
            [f"{folder}/{file_name(key)}" for key in batch["doc_key"].to_pylist()]
        )
        yield batch.append_column(
            "size", pa.array([info.size for info in file_infos], pa.int64())
        )


def empty_documents(path: str, _: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a batch with the ``doc_key`` of every zero-byte document."""
    filesystem, folder = resolve_arrow_path(path)
    names = [
        info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(folder))
        if info.size == 0
    ]
    keys = [
        key
        for name in names
        if file_name(key := unquote(name.removesuffix(SUFFIX))) == name
    ]
    yield pa.record_batch({"doc_key": pa.array(keys, pa.string())})


def read_documents(
    path: str, brackets: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``body`` to batches of ``doc_key``, ``start`` and ``end``; null if the document is missing.

    If ``start`` and ``end`` are null, the body is the full document. Otherwise it is a JSON string of the
    entries starting approximately in that byte range, or null if the document cannot be split there.
    """
    filesystem, folder = resolve_arrow_path(path)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for n_read, row in enumerate(batch.to_pylist(), 1):
            try:
                with filesystem.open_input_file(
                    f"{folder}/{file_name(row['doc_key'])}"
                ) as file:
                    is_full_read = row["start"] is None
                    body = (
                        file.read()
                        if is_full_read
                        else _read_range(file, row["start"], row["end"], brackets)
                    )
                bodies.append(body.decode(errors="replace"))
                buffered_bytes += len(body)
            except (FileNotFoundError, _BoundaryNotFoundError):
                bodies.append(None)
            if buffered_bytes >= _READ_BATCH_BYTES or n_read == len(batch):
                yield batch[n_read - len(bodies) : n_read].append_column(
                    "body", pa.array(bodies, pa.string())
                )
                bodies, buffered_bytes = [], 0


def write_documents(
    path: str, brackets: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents from batches of ``doc_key`` and ``entry``, which must be sorted by key."""
    filesystem, folder = resolve_arrow_path(path)
    n_documents = 0
    for key, chunks in groupby(_group_entries_by_key(batches), itemgetter(0)):
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        stream = filesystem.open_output_stream(temp_path)
        try:
            with stream:
                for block in _serialize_document(
                    (entries for _, entries in chunks if len(entries)), brackets
                ):
                    stream.write(block)
        except Exception:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, f"{folder}/{file_name(key)}")
        n_documents += 1
    yield pa.record_batch({"n_documents": [n_documents]})


def join_pieces(
    source: str, path: str, brackets: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write documents from batches of ``doc_key`` and ``piece``, the name of a Parquet entry file in ``source``."""
    return write_documents(path, brackets, _read_chunks(source, batches))


def _read_chunks(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_arrow_path(path)
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        with pq.ParquetFile(
            f"{folder}/{chunk['piece']}", filesystem=filesystem
        ) as parquet_file:
            for entries in parquet_file.iter_batches():
                yield entries.filter(pc.equal(entries["doc_key"], chunk["doc_key"]))


def _read_range(file: pa.NativeFile, start: int, end: int, brackets: str) -> bytes:
    """Read between the entry boundaries after each offset, adding missing brackets; empty if the boundaries match."""
    lower = _find_next_boundary(file, start, brackets) if start else -1
    upper = _find_next_boundary(file, end, brackets)
    if lower == upper:
        return b""
    opening = brackets[0] if start else ""
    closing = brackets[1] if upper < file.size() else ""
    return (
        opening.encode() + file.read_at(upper - lower - 1, lower + 1) + closing.encode()
    )


def _find_next_boundary(file: pa.NativeFile, offset: int, brackets: str) -> int:
    """Return the offset of the next comma between entries, or the file size if the search reaches EOF."""
    remaining_bytes = file.size() - offset
    lookahead = (
        file.read_at(min(remaining_bytes, _BOUNDARY_SEARCH_BYTES), offset)
        if remaining_bytes > 0
        else b""
    )
    if match := _ENTRY_BOUNDARY_PATTERNS[brackets].search(lookahead):
        return offset + match.start()
    if remaining_bytes > _BOUNDARY_SEARCH_BYTES:
        raise _BoundaryNotFoundError
    return file.size()


def _group_entries_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["doc_key"])
        for key, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield key, batch["entry"][start:end].drop_null()


def _serialize_document(
    chunks: Iterable[pa.Array], brackets: str
) -> Iterator[bytes | pa.Buffer]:
    """Serialize entries one per line inside ``brackets``. If ``brackets`` is empty, yield the entry unchanged."""
    if not brackets:
        yield from map(_join_entries, chunks)
        return
    opening, closing = brackets
    yield opening.encode()
    for index, entries in enumerate(chunks):
        yield (_ENTRY_SEPARATOR if index else "\n").encode()
        yield _join_entries(entries)
    yield f"\n{closing}\n".encode()


def _join_entries(entries: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(entries)], entries)
    return pc.binary_join(list_array, pa.scalar(_ENTRY_SEPARATOR, entries.type))[
        0
    ].as_buffer()
