"""Tests for output directories and tables: atomic commits, crash recovery and retention of replaced files."""

from contextlib import suppress
from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from erario.schemas import FACTS, REQUEST_KEY
from erario.sources import scratch
from erario.sources.dataset import Dataset
from erario.sources.tables import ParquetTable, replace_table
from erario.sources.warehouse import Warehouse
from tests.builders import fact, make_df
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stopped, stopping_at_move

SCHEMA = {"year": "SMALLINT", "key": "STRING", "value": "BIGINT"}
STORED = [
    (2023, "a", 1),
    (2023, "a", 2),
    (2023, "b", 3),
    (2024, "a", 4),
    (2022, "z", 5),
]
UPDATE_ROWS = [(2023, "a", 10), (2024, "a", 11), (2025, "c", 12)]
EXPECTED_UPSERTED_ROWS = [*UPDATE_ROWS, (2023, "b", 3), (2022, "z", 5)]


def open_table(spark, path):
    return ParquetTable(
        spark, str(path), SCHEMA, partition_by=["year"], cluster_by=["key"]
    )


def test_unwritten_table_is_empty(spark, tmp_path):
    table = open_table(spark, tmp_path / "table")
    assert table.read().dtypes == [
        ("year", "smallint"),
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert table.read().isEmpty()


def test_upsert_rewrites_only_files_with_changed_keys(spark, tmp_path):
    path = tmp_path / "odd name 100%"
    table = open_table(spark, path)
    table.append(make_df(spark, SCHEMA, STORED))
    unaffected_files = list(path.glob("year=2022/*.parquet"))

    table.upsert(make_df(spark, SCHEMA, UPDATE_ROWS), ["year", "key"])
    table.upsert(make_df(spark, SCHEMA, []), ["year", "key"])

    assert_same_rows(
        spark.read.parquet(str(path)).select(*SCHEMA), EXPECTED_UPSERTED_ROWS
    )
    assert list(path.glob("year=2022/*.parquet")) == unaffected_files


def test_upsert_with_keys_exceeding_broadcast_threshold(spark, tmp_path):
    table = open_table(spark, tmp_path / "table")
    table.append(make_df(spark, SCHEMA, STORED))
    with mock.patch("erario.operators.skew.MAX_BROADCAST_BYTES", 1):
        table.upsert(make_df(spark, SCHEMA, UPDATE_ROWS), ["year", "key"])
    assert_same_rows(table.read(), EXPECTED_UPSERTED_ROWS)


@pytest.mark.parametrize(
    ("change", "outcome"),
    [
        pytest.param(
            lambda table, df: table.upsert(df, ["year", "key"]),
            EXPECTED_UPSERTED_ROWS,
            id="upsert",
        ),
        pytest.param(ParquetTable.overwrite, UPDATE_ROWS, id="overwrite"),
    ],
)
def test_write_is_atomic_when_interrupted_at_any_step(spark, tmp_path, change, outcome):
    for step in count():
        path = tmp_path / f"table-{step}"
        open_table(spark, path).append(make_df(spark, SCHEMA, STORED))
        try:
            with stopping_at_move(step):
                change(open_table(spark, path), make_df(spark, SCHEMA, UPDATE_ROWS))
        except Stopped:
            assert_same_rows(
                open_table(spark, path).read(), STORED if step == 0 else outcome
            )
        else:
            break
    assert step > 3


@pytest.mark.parametrize(
    "replace", [lambda table, df: table.upsert(df, REQUEST_KEY), ParquetTable.overwrite]
)
def test_reader_returns_consistent_snapshot_or_raises(spark, tmp_path, replace):
    old_df, new_df = (
        make_df(spark, FACTS, [fact(n, anio=2023 + n, pim=pim) for n in range(2)])
        for pim in (1, 2)
    )
    read_results = []
    while not read_results or read_results[-1] != [(2,), (2,)]:
        warehouse = Warehouse(spark, str(tmp_path / str(len(read_results))))
        warehouse.facts.import_rows(old_df)
        with suppress(Stopped), stopping_at_move(len(read_results)):
            replace(warehouse.facts, new_df)
        try:
            read_results.append(
                collect_rows(Dataset(spark, warehouse.folder).facts.select("pim"))
            )
        except OSError as error:
            read_results.append("half changed" in str(error))
    assert read_results[:-1] == [[(1,), (1,)], *[True] * (len(read_results) - 2)]


def test_next_serial_stays_above_high_water_mark(spark, tmp_path):
    table = open_table(spark, tmp_path / "table")
    serials = [table.next_serial("value")]
    for write, rows in [
        (table.append, STORED),
        (table.append, UPDATE_ROWS),
        (table.overwrite, STORED),
    ]:
        write(make_df(spark, SCHEMA, rows))
        serials.append(table.next_serial("value"))
    assert serials == [1, 6, 13, 13]


def test_append_absent_treats_nulls_as_equal(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA)
    table.append_absent(
        make_df(spark, SCHEMA, [(2023, None, 1), (2023, None, 1)]), ["year", "key"]
    )
    table.append_absent(
        make_df(spark, SCHEMA, [(2023, None, 2), (2023, "", 3)]), ["year", "key"]
    )
    assert_same_rows(table.read(), [(2023, None, 1), (2023, "", 3)])


def test_replace_table_moves_existing_files_to_history(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("mine")

    assert_same_rows(
        replace_table(
            make_df(spark, SCHEMA, UPDATE_ROWS), str(tmp_path / "out"), ["year"]
        ),
        UPDATE_ROWS,
    )
    assert not (tmp_path / "out" / "notes.txt").exists()
    assert [
        path.read_text() for path in tmp_path.glob("out.history/*/old/notes.txt")
    ] == ["mine"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.materialized(spark.range(1), "test") as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert collect_rows(df) == [(0,)]
    assert not data_file.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(mock_spark, "test")
