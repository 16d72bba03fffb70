"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from erario.functions.numbers import total
from erario.operators.frames import extend, project, summarize
from erario.sources.scratch import materialize

MAX_BROADCAST_BYTES = 256 * 2**20
# A broadcast is built in a single JVM, so its size is also capped at this fraction of that JVM's heap.
MAX_BROADCAST_HEAP_SHARE = 1 / 16
HOT_GROUP_ROWS = 200_000
# Beyond this many hot groups, no remaining group accounts for a significant share of the work.
MAX_HOT_GROUPS = 10_000
# Number of salt buckets per hot key in a shuffle join.
SALTS = 1_024

# Expected number of sampled rows for a group exactly at the hot threshold.
_SAMPLED_ROWS = 50
# Per-row and per-column overhead of a broadcast hash table, excluding string data.
_ROW_BYTES, _COLUMN_BYTES = 40, 16


def find_hot_values(
    rows: DataFrame, expression: str, hot_rows: int | None = None
) -> list:
    """Return the values of ``expression`` that occur in approximately ``hot_rows`` rows or more.

    Detection is based on a sample, so it may guide partitioning but must never affect query results.
    """
    hot_rows = hot_rows or HOT_GROUP_ROWS
    fraction = min(1.0, _SAMPLED_ROWS / hot_rows)
    sample = project(rows, value=expression).sample(fraction, seed=0)
    hot_groups = summarize(sample, ["value"], n="count(*)").where(
        f"n >= {fraction * hot_rows:.0f}"
    )
    return [
        row.value
        for row in hot_groups.orderBy(F.desc("n")).limit(MAX_HOT_GROUPS).collect()
    ]


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], hot_rows: int | None = None
) -> str | None:
    """Build a non-nullable SQL predicate matching hot combinations of ``keys``, or None if there are none."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_hashes = find_hot_values(rows, hash_expr, hot_rows)
    return (
        f"({hash_expr} IN ({', '.join(f'{value}L' for value in hot_hashes)}))"
        if hot_hashes
        else None
    )


def fits_broadcast_expr(rows: DataFrame) -> str:
    """Build an aggregate expression that checks whether ``rows`` is small enough to broadcast."""
    heap_bytes = rows.sparkSession.sparkContext._jvm.Runtime.getRuntime().maxMemory()
    max_bytes = min(MAX_BROADCAST_BYTES, int(heap_bytes * MAX_BROADCAST_HEAP_SHARE))
    row_bytes = " + ".join(
        [
            f"{_ROW_BYTES}L",
            *(
                _estimated_bytes_expr(field.name, field.dataType)
                for field in rows.schema
            ),
        ]
    )
    return f"{total(row_bytes)} <= {max_bytes}"


def _estimated_bytes_expr(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            size_expr = f"octet_length({value})"
        case StructType():
            size_expr = " + ".join(
                _estimated_bytes_expr(f"{value}.{field.name}", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size_expr = f"aggregate({value}, 0L, (bytes, item) -> bytes + {_estimated_bytes_expr('item', data_type.elementType)})"
        case _:
            return str(_COLUMN_BYTES)
    return f"{_COLUMN_BYTES} + coalesce({size_expr}, 0)"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few entries per key, for joining to a large, possibly skewed DataFrame.

    Its size is estimated once. A small lookup is broadcast to avoid shuffling the large DataFrame.
    Otherwise a shuffle join is used, with the hot keys salted.
    """

    entries: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, entries: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from entries that are cheap to scan twice."""
        return cls(
            entries, keys, entries.selectExpr(fits_broadcast_expr(entries)).first()[0]
        )

    @classmethod
    def computed(cls, entries: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from expensive entries, materializing them to avoid recomputation."""
        return cls.of(materialize(entries, "lookup"), keys)

    @classmethod
    def shuffled(cls, entries: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup that is never broadcast, for entries that scale with the large DataFrame."""
        return cls(entries.hint("merge"), keys, is_small=False)

    def with_entries(self, entries: DataFrame) -> "Lookup":
        """Return a lookup with the same keys and new numeric values, reusing the size estimate."""
        return Lookup(entries, self.keys, self.is_small)

    def join(
        self, rows: DataFrame, spread_by: str | None, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup using an inner, left, semi or anti join.

        ``spread_by`` lists columns that vary within a join key. The salt is a hash of these columns
        rather than random, so a retried task sends every row to the same partition. If no key
        can be hot, pass None to skip the hot key scan.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.entries), list(self.keys), how)
        is_hot = spread_by and build_hot_key_predicate(rows, self.keys)
        if is_hot is None:
            return rows.join(self.entries, list(self.keys), how)
        salted_rows = extend(
            rows, salt=f"if({is_hot}, pmod(hash({spread_by}), {SALTS}), 0)"
        )
        replicated_entries = extend(
            self.entries, salt=f"explode(sequence(0, if({is_hot}, {SALTS - 1}, 0)))"
        )
        return salted_rows.join(replicated_entries, [*self.keys, "salt"], how).drop(
            "salt"
        )
