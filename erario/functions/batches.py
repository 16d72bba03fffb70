"""Helpers for grouping and converting Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(key_values, table)`` for each group. The input must be sorted by ``keys``.

    For many small groups this is far cheaper than ``applyInArrow``, which sends each group as a separate stream.
    """
    for key_values, runs in groupby(_iter_key_runs(batches, keys), itemgetter(0)):
        yield key_values, pa.Table.from_batches([batch for _, batch in runs])


def batch_to_tuples(batch: pa.RecordBatch) -> list[tuple]:
    """Convert numeric and string columns to row tuples. Vectorized, so several times faster than ``to_pylist``."""
    return list(zip(*map(_column_to_list, batch.columns)))


def _column_to_list(column: pa.Array) -> list:
    # Convert only non-null values; nulls would make NumPy cast integers to floats and lose precision.
    values = np.full(len(column), None, object)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        columns = [batch[key] for key in keys]
        run_ends = {
            end
            for column in columns
            for end in pc.run_end_encode(column).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield tuple(column[start].as_py() for column in columns), batch.slice(
                start, end - start
            )
