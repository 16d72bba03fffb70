"""Brute-force reference implementations of the JSON document queries. Records are (a, g, op, c, p, d, i, t) tuples."""

import json
from collections import Counter, defaultdict

from tests.brute_force.tables import plain_decimal


def reject_constant(name):
    raise ValueError(name)


def parse_document(body):
    try:
        objects = json.loads(
            body or "", parse_int=float, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(objects, list) or not all(
        isinstance(entry, dict) for entry in objects
    ):
        return None
    field_types = {
        "a": str,
        "g": str,
        "op": str,
        "c": str,
        "p": float,
        "d": float,
        "i": float,
        "t": str,
    }
    return [
        tuple(
            entry[name] if isinstance(entry.get(name), dtype) else None
            for name, dtype in field_types.items()
        )
        for entry in objects
    ]


def stored(tables):
    return {
        row.doc_key: parse_document(row.body) for row in tables.rows("place_documents")
    }


def make_sort_key(*positions):
    return lambda record: [
        (record[index] is not None, record[index]) for index in positions
    ]


MODE_AND_CODE_SORT_KEY = make_sort_key(7, 3)


def fetched(tables, *kinds, every_page=False):
    documents = defaultdict(list)
    mapped_governments = [
        government for government in tables.governments(*kinds) if government.address
    ]
    for government, (level, _, spend, mode, year), pages in tables.requests(
        mapped_governments, [2025]
    ):
        records = documents[government.doc_key]
        for page in pages:
            page_amounts = [
                [plain_decimal(row[index]) for index in (3, 7, 8)] for row in page.rows
            ]
            if page_amounts and not any(None in amounts for amounts in page_amounts):
                for row, amounts in zip(page.rows, page_amounts):
                    records.append(
                        (
                            str(year),
                            level,
                            spend,
                            page.split(row[1])[0],
                            *map(float, amounts),
                            mode,
                        )
                    )
                if not every_page:
                    break
    return documents


def merge_documents(old_documents, new_documents):
    documents = {}
    for key, new_records in new_documents.items():
        old_records = old_documents.get(key) or []
        existing = set(old_records)
        added = [
            record for record in dict.fromkeys(new_records) if record not in existing
        ]
        documents[key] = sorted(old_records + added, key=MODE_AND_CODE_SORT_KEY)
    return documents


def flatten_documents(documents):
    return [
        (key, pos, *record)
        for key, records in documents.items()
        for pos, record in enumerate(records, 1)
    ]


def compact_place_documents(tables):
    for key, records in stored(tables).items():
        line_keys = [(*record[:4], record[7]) for record in records or []]
        n_stored, last_indexes = Counter(line_keys), {
            line_key: index for index, line_key in enumerate(line_keys)
        }
        deduplicated = [
            (*records[index], n_stored[line_keys[index]])
            for index in sorted(last_indexes.values())
        ]
        yield from flatten_documents(
            {key: sorted(deduplicated, key=MODE_AND_CODE_SORT_KEY)}
        )


def export_regional_documents(tables):
    return flatten_documents(fetched(tables, "regional"))


def rebuild_regional_documents(tables):
    return flatten_documents(merge_documents({}, fetched(tables, "regional")))


def merge_province_documents(tables):
    return flatten_documents(
        merge_documents(stored(tables), fetched(tables, "province"))
    )


def merge_district_documents(tables):
    return flatten_documents(
        merge_documents(stored(tables), fetched(tables, "district"))
    )


def fact_to_record(fact):
    amounts = (
        None if value is None else float(value)
        for value in (fact.pim, fact.devengado, fact.girado)
    )
    return (
        str(fact.anio),
        fact.nivel_gobierno,
        fact.tipo_gasto,
        fact.codigo,
        *amounts,
        fact.acti_proy,
    )


def publish_fact_documents(tables):
    documents = defaultdict(list)
    for fact in tables.current:
        documents[fact.nivel_gobierno, fact.ubigeo].append(fact_to_record(fact))
    sorted_documents = {
        key: sorted(records, key=make_sort_key(7, 3, 0, 2))
        for key, records in documents.items()
    }
    return [
        (ubigeo, *rest) for (_, ubigeo), *rest in flatten_documents(sorted_documents)
    ]


def read_place_documents(tables):
    valid_documents = {
        key: records for key, records in stored(tables).items() if records
    }
    return [
        (key, pos, tables.entities.get(key, key), *record)
        for key, pos, *record in flatten_documents(valid_documents)
    ]


def audit_place_documents(tables):
    documents = stored(tables)
    expected_keys = {*tables.entities, *tables.places}
    for key in expected_keys | set(documents):
        records = documents.get(key)
        if records is None:
            yield key, key in expected_keys, (
                "corrupt" if key in documents else "missing"
            ), None, None, None, None
            continue
        version_counts = Counter((*record[:4], record[7]) for record in set(records))
        counts = (
            len(records),
            len(records) - len(set(records)),
            sum(n > 1 for n in version_counts.values()),
        )
        yield key, key in expected_keys, "ok", *counts, records == sorted(
            records, key=MODE_AND_CODE_SORT_KEY
        )


def reconcile_documents_with_facts(tables):
    pliego_by_ubigeo = {ubigeo: pliego for pliego, ubigeo in tables.entities.items()}
    facts, published = {}, defaultdict(set)
    for fact in tables.current:
        key = {"M": fact.ubigeo, "R": pliego_by_ubigeo.get(fact.ubigeo)}.get(
            fact.nivel_gobierno
        )
        if key is not None and fact.anio == 2024:
            facts[key, fact.tipo_gasto, fact.codigo, fact.acti_proy] = fact_to_record(
                fact
            )[4:7]
    for key, records in stored(tables).items():
        for record in records or []:
            if record[0] == "2024":
                published[key, record[2], record[3], record[7]].add(record[4:7])
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for line_key in {*facts, *published}:
        status_index = (
            3
            if line_key not in facts
            else (
                2
                if line_key not in published
                else int(facts[line_key] not in published[line_key])
            )
        )
        counts[line_key[0]][status_index] += 1
    return [(key, *status_counts) for key, status_counts in counts.items()]
