"""Tests for reading and writing JSON document files. The malformed documents are synthetic test data."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from erario import schemas
from erario.operators import documents, grid
from erario.plans import publishing
from erario.session import temporary_settings
from erario.sources import document_files, document_folder
from tests.builders import fact, make_df, page, report_row, make_report_url
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stopped, fail_first_attempt


def record(code, pim, **overrides):
    return {
        "a": "2025",
        "g": "M",
        "op": "f",
        "c": code,
        "p": pim,
        "d": 0,
        "i": 0,
        "t": "1",
        **overrides,
    }


@pytest.fixture
def path(tmp_path):
    (tmp_path / "my documents").mkdir()
    return tmp_path / "my documents"


@pytest.fixture
def run(spark, path, warehouse):
    provinces = grid.RequestGrid(
        grid.get_provinces(make_df(spark, schemas.PLACES, [("0101",), ("0102",)])),
        [2025],
    )
    rows = [
        report_row(item, pim, devengado="")
        for item, pim in [("02: B", 2), ("01: A", 1), ("02: B", 2)]
    ]
    raw_pages = [
        page(1, make_report_url("0101", year=2025), *rows),
        page(
            2,
            make_report_url("0101", year=2025, spend="c"),
            report_row("0001: BAD", pim="n/a"),
        ),
    ]
    folder = document_folder.DocumentFolder(spark, str(path))
    return lambda job: job(
        provinces,
        make_df(spark, schemas.PAGES, raw_pages),
        folder,
        warehouse.quarantine,
    )


def contents(path):
    return {
        file.name: json.loads(file.read_text(encoding="utf-8"))
        for file in path.iterdir()
    }


def test_export_overwrites_documents_in_page_order(run, path, warehouse):
    (path / "0101.json").write_text(json.dumps([record("09", 9)]))
    run(publishing.export_documents)
    assert contents(path) == {
        "0101.json": [record("02", 2), record("01", 1), record("02", 2)],
        "0102.json": [],
    }
    assert_same_rows(
        warehouse.quarantine.read().select("page_id", "reason"),
        [(2, "processing_error")],
    )


def test_amounts_use_plain_notation_and_round_trip_exactly(spark, path):
    amounts = [
        0.0,
        -5.0,
        113_490_899.0,
        2.0**62,
        2.0**63,
        1e30,
        0.1,
        12_345_678.5,
        None,
    ]
    rows = [
        ("0101", n, *record("01", amount, d=0.0, i=0.0).values())
        for n, amount in enumerate(amounts)
    ]
    folder = document_folder.DocumentFolder(spark, str(path))
    folder.write_records(
        spark.createDataFrame(
            rows, f"doc_key STRING, n INT, {schemas.to_ddl(schemas.RECORD)}"
        ),
        ["n"],
    )

    assert '"p":113490899,' in (path / "0101.json").read_text()
    assert [
        entry["p"] and float(entry["p"]) for entry in contents(path)["0101.json"]
    ] == amounts
    assert [
        row.p for row in documents.explode_records(folder.read()).collect()
    ] == amounts


def test_rebuild_removes_stale_files(run, path):
    (path / "9999.json").write_text("[]")
    run(publishing.rebuild_documents)
    assert contents(path) == {
        "0101.json": [record("01", 1), record("02", 2)],
        "0102.json": [],
    }


def test_merge_is_idempotent(run, path):
    stored = [record("02", 7), record("01", 1.0), record("01", 1), record(None, None)]
    (path / "0101.json").write_text(json.dumps(stored))
    (path / "0102.json").write_text('[{"a": "2024"}, {"a"')
    (path / "9999.json").write_text('{ "not": "ours" }')

    for _ in range(2):
        run(publishing.merge_documents)
        assert contents(path) == {
            "0101.json": [
                record(None, None),
                record("01", 1),
                record("01", 1),
                record("02", 7),
                record("02", 2),
            ],
            "0102.json": [],
            "9999.json": {"not": "ours"},
        }
    assert (path / "9999.json").read_text() == '{ "not": "ours" }'


@pytest.mark.parametrize("large_bytes", [10, 10**6])
def test_merge_adds_each_record_once_with_task_retries(
    run, path, monkeypatch, large_bytes
):
    monkeypatch.setattr(document_folder, "LARGE_DOCUMENT_BYTES", large_bytes)
    monkeypatch.setattr(
        document_files,
        "write_documents",
        fail_first_attempt(document_files.write_documents),
    )
    (path / "0101.json").write_text(
        json.dumps([record("02", 7), record("02", 7)], indent=1)
    )
    run(publishing.merge_documents)
    expected = [record("01", 1), record("02", 7), record("02", 7), record("02", 2)]
    assert contents(path) == {"0101.json": expected, "0102.json": []}


def test_merge_preserves_unknown_and_mistyped_fields_in_existing_records(run, path):
    nonconforming_record = record(
        "00", "12", a=2024, note={"keep": [1, 2.5, None, "ñ"]}, big=2**70
    )
    (path / "0102.json").write_text(
        json.dumps([{"c": "00"}, nonconforming_record], indent=2)
    )
    run(publishing.merge_documents)
    assert contents(path)["0102.json"] == [{"c": "00"}, nonconforming_record]


def test_merge_does_not_access_unrelated_files(run, path):
    # Any attempt to list or stat this self-referencing symlink would fail.
    (path / "9999.json").symlink_to(path / "9999.json")
    run(publishing.merge_documents)
    assert json.loads((path / "0101.json").read_text()) == [
        record("01", 1),
        record("02", 2),
    ]


@pytest.mark.parametrize("large_bytes", [10, 10**6])
def test_compaction_keeps_latest_record_per_key_unchanged(
    spark, path, warehouse, monkeypatch, large_bytes
):
    monkeypatch.setattr(document_folder, "LARGE_DOCUMENT_BYTES", large_bytes)
    stored = [
        record("02", 1),
        record("01", 2),
        record("01", 3, a="2024"),
        record("01", None, note="x"),
        {},
        {"p": 4},
    ]
    (path / "0101.json").write_text(json.dumps(stored))
    (path / "0102.json").write_text('{"not": "an array"}')
    for _ in range(2):
        publishing.compact_documents(
            document_folder.DocumentFolder(spark, str(path)), warehouse.quarantine
        )
        assert contents(path) == {
            "0101.json": [stored[n] for n in (5, 2, 3, 0)],
            "0102.json": {"not": "an array"},
        }
    assert_same_rows(warehouse.quarantine.read().select("source"), [("0102",)])


def test_read_quarantines_corrupt_and_empty_files(spark, path, warehouse):
    folder = document_folder.DocumentFolder(spark, str(path))
    bodies = [
        ("601", json.dumps([record("01", 1)])),
        ("../outside", "{}"),
        ("_none", None),
        ("0102", "[]"),
    ]
    folder.write_bodies(make_df(spark, schemas.DOCUMENTS, bodies))

    records = publishing.read_documents(
        folder, make_df(spark, schemas.ENTITIES, [("601", "01")]), warehouse.quarantine
    )
    assert_same_rows(records.select("doc_key", "ubigeo", "c"), [("601", "01", "01")])
    assert_same_rows(
        warehouse.quarantine.read().select("source"), [("../outside",), ("_none",)]
    )
    assert len(list(path.glob("*.json"))) == len(bodies)


def test_finds_empty_files_for_known_keys_without_directory_listing(
    spark, path, warehouse, monkeypatch
):
    folder = document_folder.DocumentFolder(spark, str(path))
    bodies = [
        ("601", json.dumps([record("01", 1)])),
        ("../outside", ""),
        ("_none", None),
        ("0102", "{}"),
    ]
    folder.write_bodies(make_df(spark, schemas.DOCUMENTS, bodies))
    keys = make_df(spark, schemas.DOCUMENTS, [*bodies, *bodies, ("absent", None)])
    monkeypatch.delattr(document_files, "empty_documents")

    records = publishing.read_documents(
        folder, make_df(spark, schemas.ENTITIES, []), warehouse.quarantine, keys
    )
    assert_same_rows(records.select("doc_key", "c"), [("601", "01")])
    assert_same_rows(
        warehouse.quarantine.read().select("source"),
        [("../outside",), ("_none",), ("0102",)],
    )
    assert_same_rows(folder.empty_files(keys), [("../outside", ""), ("_none", "")])
    assert (
        folder.empty_files(keys).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.usefixtures("everything_is_large")
def test_large_document_is_written_in_chunks_and_read_in_ranges(spark, path):
    rows = [
        fact(n, ubigeo="a b+c" if n % 3 else "02", codigo=f'{n:04d}"}},\n{{', pim=n)
        for n in range(900)
    ]
    folder = document_folder.DocumentFolder(spark, str(path))
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "9"}):
        publishing.publish_history(make_df(spark, schemas.FACTS, rows[::-1]), folder)

    amounts = {
        "M-02": list(range(0, 900, 3)),
        "M-a b+c": [n for n in range(900) if n % 3],
    }
    written = {
        name: [entry["p"] for entry in entries]
        for name, entries in contents(path).items()
    }
    assert written == {
        document_files.file_name(key): pims for key, pims in amounts.items()
    }

    bodies = folder.read()
    assert bodies.where("length(body) > 200").isEmpty()
    expected = [
        (key, pos, pim)
        for key, pims in amounts.items()
        for pos, pim in enumerate(pims, 1)
    ]
    assert_same_rows(
        documents.explode_records(bodies).select("doc_key", "pos", "p"), expected
    )


@pytest.mark.usefixtures("everything_is_large")
def test_range_reads_preserve_document_contents(spark, path):
    entry = json.dumps(record("01", 1))
    lines = [
        "[",
        "]",
        entry,
        f"{entry},",
        f"{entry},{entry}",
        f"[{entry},",
        f"{entry}]",
        ",",
        "",
    ]
    rng = random.Random(4)
    layouts = [["[", *rng.choices(lines, k=rng.randint(0, 2)), "]"] for _ in range(60)]
    layouts += [rng.choices(lines, k=rng.randint(1, 3)) for _ in range(60)]
    layouts += [
        ["[", f"{entry},", entry, "]"],
        [f"[{entry}]"],
        ["[]"],
        ["[", f"{entry},", entry],
    ]
    texts = [
        " " * rng.randrange(100, 200) + rng.choice(["\n", "\r\n"]).join(layout)
        for layout in layouts
    ]
    nested = [{"extra": {"in": [{}, {}]}, **record("Ñ", n)} for n in range(20)]
    texts += [
        json.dumps(nested, indent=indent, ensure_ascii=False) for indent in (0, 4)
    ]
    texts += [
        json.dumps([record("01", n) for n in range(1_000)], indent=indent)
        for indent in (None, 4)
    ]
    texts += [
        json.dumps([record("},{" * n, n) for n in range(40)]),
        json.dumps([record("x" * 100_000, 1)] * 2),
    ]
    bodies = make_df(
        spark, schemas.DOCUMENTS, [(str(n), text) for n, text in enumerate(texts)]
    )
    folder = document_folder.DocumentFolder(spark, str(path))
    folder.write_bodies(bodies)

    stored = folder.read()
    assert_same_rows(
        documents.explode_records(stored),
        collect_rows(documents.explode_records(bodies)),
    )
    assert_same_rows(documents.corrupt(stored), collect_rows(documents.corrupt(bodies)))
    assert stored.where("length(body) > 50000").count() == 1


@pytest.mark.usefixtures("everything_is_large")
def test_large_mapping_round_trips_and_corrupt_mapping_raises(spark, path):
    pairs = [(f"{{{n}", f'"{n}}}') for n in range(200)]
    folder = document_folder.DocumentFolder(spark, str(path))
    folder.write_mapping("codes", make_df(spark, schemas.DISTRICT_CODES, pairs))
    assert list(contents(path)["codes.json"].items()) == sorted(pairs)
    assert_same_rows(folder.read_mapping("codes", "ubigeo", "code"), pairs)

    (path / "codes.json").write_text('{\n"010101":"500",\n"0101')
    with pytest.raises(SparkRuntimeException, match="no JSON object"):
        folder.read_mapping("codes", "ubigeo", "code").collect()


def test_task_failure_during_write_preserves_existing_document(path):
    def yield_batch_then_fail():
        yield pa.record_batch({"doc_key": ["0101"] * 10_000, "entry": ["{}"] * 10_000})
        raise Stopped

    (path / "0101.json").write_text("[]")
    with pytest.raises(Stopped):
        list(
            document_files.write_documents(
                f"file:{path}", "[]", yield_batch_then_fail()
            )
        )
    assert contents(path) == {"0101.json": []}
