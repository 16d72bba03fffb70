"""Brute-force reference implementations that compute the expected final output of the streaming jobs."""

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta

from tests.brute_force import documents, loads


def stream_pages_to_facts(tables):
    return loads.load(tables, tables.governments())


def stream_document_merge(tables):
    stored = documents.stored(tables)
    merged = documents.merge_documents(
        stored, documents.fetched(tables, "province", "district", every_page=True)
    )
    for key, records in merged.items():
        existing = set(stored.get(key) or [])
        yield from (
            (key, *record, n, record not in existing)
            for record, n in Counter(records).items()
        )


def deduplicate_deliveries(tables):
    """Map each distinct delivery (URL, fetch time, content hash, size) to the ids of all pages that match it."""
    page_ids_by_delivery = defaultdict(set)
    for page in tables.pages:
        body = page.html and page.html.encode()
        fingerprint = (
            (None, None)
            if body is None
            else (hashlib.sha256(body or b"").hexdigest(), len(body))
        )
        page_ids_by_delivery[page.url, page.fetched_at, *fingerprint].add(page.page_id)
    return page_ids_by_delivery


def stream_fetch_health(tables):
    pages_by_hour = defaultdict(list)
    for page in tables.pages:
        pages_by_hour[
            page.fetched_at.replace(minute=0, second=0, microsecond=0)
        ].append(page)
    for hour, pages in pages_by_hour.items():
        n_missing = sum(page.cells is None for page in pages)
        n_empty = sum(not page.rows for page in pages) - n_missing
        is_outage = len(pages) >= 5 and n_missing > len(pages) / 2
        yield hour, len(pages), n_missing, n_empty, sum(
            len(page.rows) for page in pages
        ), is_outage


def stream_crawl_sessions(tables):
    sessions_by_department = defaultdict(list)
    for page in tables.pages:
        if department := page.asked.values.get("5"):
            sessions = sessions_by_department[department]
            if not sessions or page.fetched_at - sessions[-1][
                -1
            ].fetched_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(page)
    for department, sessions in sessions_by_department.items():
        for session in sessions:
            yield department, session[0].fetched_at, session[-1].fetched_at, len(
                session
            ), sum(not page.html for page in session)
