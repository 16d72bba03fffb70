"""Helpers for comparing query results with expected rows."""

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(tuple, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for got, want in zip(extra, missing):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"got {got}, expected {want}"


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [str(value) for value in row if not isinstance(value, float)], floats


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    return got == want
