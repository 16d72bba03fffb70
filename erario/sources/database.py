"""Read facts from a relational database, and append them with one transaction per page.

Spark's JDBC writer commits per task and duplicates rows when a task is retried, so tasks write
through a DB-API module instead. The SQL is compatible with PostgreSQL and SQLite.

The target table generates its own ids and needs no unique key. Writes are made idempotent by a ledger
table, ``<table>_ledger``, which records each row's digest in the same transaction as the insert.
"""

import hashlib
import importlib
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import cache, cached_property, partial
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter, itemgetter
from types import ModuleType
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.functions.batches import batch_to_tuples
from erario.operators.facts import with_origin
from erario.operators.frames import project
from erario.schemas import FACT_COLUMNS, FACTS, MAX_LENGTHS, REQUEST_KEY, Schema, to_ddl
from erario.session import temporary_settings
from erario.sources.scratch import materialized
from erario.sources.tables import replace_table

RECEIPTS: Schema = {
    **{name: FACTS[name] for name in REQUEST_KEY},
    "page_id": "BIGINT",
    "first_id": "BIGINT",
    "n_rows": "BIGINT",
    "n_inserted": "BIGINT",
    "status": "STRING",
    "error": "STRING",
}
# Target row count per sort partition, independent of the number of connections.
ROWS_PER_SORT = 250_000

_PAGE_KEY = [*REQUEST_KEY, "page_id", "source", "run"]
_PUBLISH_COLUMNS = [*FACT_COLUMNS, "digest", "id", "page_id", "source", "run", "block"]
_PLACEHOLDERS = {"qmark": "?", "format": "%s", "pyformat": "%s"}
_RECEIPTS_PER_BATCH = 10_000
# Number of row positions in a page or file covered by one ledger entry.
_LEDGER_BLOCK_SIZE = 512
# Maximum rows per INSERT. Older SQLite versions allow at most 999 bind parameters.
_ROWS_PER_INSERT = 60
# Without a fetch size, the PostgreSQL JDBC driver loads the entire result set into memory.
_ROWS_PER_FETCH = 10_000
# Together, these settings preserve partition boundaries and row order when written data is read back.
_ONE_FILE_PER_TASK = {"spark.sql.files.maxRecordsPerFile": "0"}
_ONE_SPLIT_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class Database:
    """Connection settings and write operations for a database fact table.

    ``module`` names a DB-API module that executors can import, such as ``psycopg``; ``settings``
    are passed to its ``connect``; ``session_sql`` runs on every new connection.
    """

    module: str
    settings: Mapping[str, Any] = field(repr=False)
    table: str = "budget_facts"
    connections: int = 4
    session_sql: Sequence[str] = ()

    def __post_init__(self) -> None:
        _validate_table_name(self.table)

    @property
    def api(self) -> ModuleType:
        return importlib.import_module(self.module)

    @property
    def ledger(self) -> str:
        return f"{self.table}_ledger"

    def statement(self, sql: str) -> str:
        """Replace question marks in ``sql`` with the DB-API module's parameter placeholder."""
        return sql.replace("?", self._placeholder)

    def insert(self, cursor: Any, columns: Sequence[str], rows: Iterable[tuple]) -> int:
        """Insert rows in order using multi-row statements, and return the number inserted."""
        n_inserted = 0
        for batch in batched(rows, _ROWS_PER_INSERT):
            statement = _build_insert_statement(
                self.table, tuple(columns), len(batch), self._placeholder
            )
            cursor.execute(statement, list(chain.from_iterable(batch)))
            n_inserted += len(batch) if cursor.rowcount < 0 else cursor.rowcount
        return n_inserted

    def connect(self) -> Any:
        connection = self.api.connect(**self.settings)
        for statement in self.session_sql:
            connection.cursor().execute(statement)
        connection.commit()
        return connection

    def create_tables(self) -> None:
        """Create the fact and ledger tables if missing. An existing fact table must auto-generate ``id``."""
        column_types = {
            name: "TEXT" if data_type == "STRING" else data_type
            for name, data_type in FACTS.items()
        }
        column_types |= {
            name: f"VARCHAR({length})" for name, length in MAX_LENGTHS.items()
        }
        column_types["id"] = (
            "INTEGER PRIMARY KEY"
            if self.module == "sqlite3"
            else "BIGINT GENERATED BY DEFAULT AS IDENTITY"
        )
        ledger_ddl = "source TEXT, block BIGINT, entry TEXT, row_digests TEXT, run_id TEXT, n_inserted BIGINT"
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({to_ddl(column_types)})"
            )
            cursor.execute(
                f"CREATE TABLE IF NOT EXISTS {self.ledger} ({ledger_ddl}, PRIMARY KEY (source, block, entry))"
            )
            connection.commit()

    @cached_property
    def _placeholder(self) -> str:
        return _PLACEHOLDERS[self.api.paramstyle]


class _LedgerBlock(NamedTuple):
    """The rows of a page that share a ``(source, block)`` ledger key, stored in ``place``."""

    page: tuple
    place: tuple
    first_id: int | None
    digests: list[str]
    rows: list[tuple]
    ends_page: bool


def read_facts(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 4,
) -> DataFrame:
    """Read a fact table over JDBC, partitioned into one ``id`` range per connection.

    ``properties`` holds the user, password and other JDBC options.
    """
    _validate_table_name(table)
    properties = {"fetchsize": str(_ROWS_PER_FETCH), **(properties or {})}
    bounds_query = f"(SELECT min(id) AS low, max(id) AS high FROM {table}) AS ids"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    facts_df = spark.read.jdbc(
        url,
        table,
        "id",
        min_id or 0,
        (max_id or 0) + 1,
        connections,
        properties=properties,
    )
    return project(
        facts_df,
        **{name: f"CAST({name} AS {data_type})" for name, data_type in FACTS.items()},
    )


def publish_facts(
    facts_df: DataFrame, database: Database, receipts_path: str
) -> DataFrame:
    """Append unpublished facts to the database, then write and return one receipt per page.

    Pages are defined by ``with_origin``. The database assigns new ids, preserving id order within each request.
    A receipt's ``status`` is ``stored``, ``already_stored`` if earlier runs published all its rows, or ``rolled_back``
    with the ``error`` if the database rejected a value. ``n_inserted`` counts the rows actually inserted by this run.
    Other errors fail the task. Task retries and reruns do not create duplicates.
    """
    database.create_tables()
    prepared_df = project(
        with_origin(facts_df),
        "id",
        "run",
        "position",
        *(
            f"string({name}) AS {name}" if name == "avance" else name
            for name in FACT_COLUMNS
        ),
        page_id="page_id" if "page_id" in facts_df.columns else "bigint(NULL)",
        source=f"to_json(struct({', '.join(REQUEST_KEY)}, origin))",
        block=f"position DIV {_LEDGER_BLOCK_SIZE}",
        digest=f"hex(xxhash64(position, to_json(struct({', '.join(FACT_COLUMNS)}))))",
    )
    n_partitions = max(database.connections, -(-facts_df.count() // ROWS_PER_SORT))
    sorted_df = prepared_df.repartition(
        n_partitions, *REQUEST_KEY
    ).sortWithinPartitions(*REQUEST_KEY, "id", "position")
    schema = StructType.fromDDL(to_ddl(RECEIPTS))
    insert_fn = partial(
        _insert_partition, database, uuid.uuid4().hex, to_arrow_schema(schema)
    )
    # Materialize the sorted rows so the few tasks that hold a connection only have to stream them.
    with (
        temporary_settings(facts_df.sparkSession, _ONE_FILE_PER_TASK),
        materialized(sorted_df.select(*_PUBLISH_COLUMNS), "sorted-facts") as staged_df,
        temporary_settings(facts_df.sparkSession, _ONE_SPLIT_PER_FILE),
    ):
        return replace_table(
            staged_df.coalesce(database.connections).mapInArrow(insert_fn, schema),
            receipts_path,
        )


def _validate_table_name(table: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table):
        raise ValueError(f"not a plain table name: {table!r}")


@cache
def _build_insert_statement(
    table: str, columns: tuple[str, ...], n_rows: int, placeholder: str
) -> str:
    row_template = f"({', '.join([placeholder] * len(columns))})"
    return f"INSERT INTO {table} ({', '.join(columns)}) VALUES {', '.join([row_template] * n_rows)}"


def _insert_partition(
    database: Database,
    run_id: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(database.connect()) as connection:
        blocks_by_page = groupby(_iter_blocks(batches), attrgetter("page"))
        receipts = (
            _insert_page(database, connection, run_id, blocks)
            for _, blocks in blocks_by_page
        )
        for receipt_batch in batched(receipts, _RECEIPTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(receipt_batch, schema)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_LedgerBlock]:
    """Yield ledger blocks in order. Each batch's blocks are built eagerly to minimize work between transactions."""
    get_group_key, get_page_key, get_ledger_key, get_id, get_digest, get_values = (
        itemgetter(*map(_PUBLISH_COLUMNS.index, columns))
        for columns in (
            [*_PAGE_KEY, "block"],
            _PAGE_KEY,
            ["source", "block"],
            ["id"],
            ["digest"],
            FACT_COLUMNS,
        )
    )

    def build_block(rows: list[tuple], ends_page: bool) -> _LedgerBlock:
        first = rows[0]
        return _LedgerBlock(
            get_page_key(first),
            get_ledger_key(first),
            get_id(first),
            [*map(get_digest, rows)],
            [*map(get_values, rows)],
            ends_page,
        )

    pending_rows = []
    for batch in filter(len, batches):
        groups = [
            list(rows)
            for _, rows in groupby(pending_rows + batch_to_tuples(batch), get_group_key)
        ]
        yield from [
            build_block(rows, get_page_key(rows[0]) != get_page_key(next_rows[0]))
            for rows, next_rows in pairwise(groups)
        ]
        pending_rows = groups[-1]
    if pending_rows:
        yield build_block(pending_rows, ends_page=True)


def _insert_page(
    database: Database, connection: Any, run_id: str, blocks: Iterable[_LedgerBlock]
) -> dict:
    """Insert a page in a single transaction and return its receipt."""
    first_block = None
    n_rows = 0
    insert_counts = []
    error = None
    for block in blocks:
        first_block = first_block or block
        n_rows += len(block.rows)
        try:
            insert_counts += (
                _insert_block(database, connection.cursor(), run_id, block)
                if error is None
                else []
            )
        except (database.api.DataError, database.api.IntegrityError) as exc:
            connection.rollback()
            insert_counts, error = [], str(exc)
        # Advancing the iterator may fetch a whole batch while the open transaction blocks other writers.
        if block.ends_page:
            break
    connection.commit()
    status = (
        "rolled_back"
        if error is not None
        else "stored" if insert_counts else "already_stored"
    )
    key_fields = zip(_PAGE_KEY, first_block.page)
    return dict(
        key_fields,
        first_id=first_block.first_id,
        n_rows=n_rows,
        n_inserted=sum(insert_counts),
        status=status,
        error=error,
    )


def _insert_block(
    database: Database, cursor: Any, run_id: str, block: _LedgerBlock
) -> list[int]:
    """Insert rows not yet in the ledger. Return this run's insert count per entry, including earlier task attempts."""
    lookup_sql = f"SELECT row_digests, run_id, n_inserted FROM {database.ledger} WHERE source = ? AND block = ?"
    cursor.execute(database.statement(lookup_sql), block.place)
    new_digests = block.digests
    new_rows = block.rows
    insert_counts = []
    if entries := cursor.fetchall():
        published_digests = {
            digest for digests, _, _ in entries for digest in digests.split()
        }
        block_digests = set(block.digests)
        insert_counts = [
            n
            for digests, entry_run_id, n in entries
            if entry_run_id == run_id and block_digests.issuperset(digests.split())
        ]
        new_digests = [
            digest for digest in block.digests if digest not in published_digests
        ]
        new_rows = [
            row
            for digest, row in zip(block.digests, block.rows)
            if digest not in published_digests
        ]

    if new_rows:
        digests = " ".join(new_digests)
        entry = (
            *block.place,
            hashlib.sha256(digests.encode()).hexdigest(),
            digests,
            run_id,
        )
        insert_counts.append(database.insert(cursor, FACT_COLUMNS, new_rows))
        ledger_insert_sql = f"INSERT INTO {database.ledger} VALUES (?, ?, ?, ?, ?, ?) ON CONFLICT DO NOTHING"
        cursor.execute(
            database.statement(ledger_insert_sql), (*entry, insert_counts[-1])
        )
        if cursor.rowcount == 0:
            raise RuntimeError("another attempt has just published the same rows")
    return insert_counts
