"""Tests for page fetching. Responses and failures are simulated, so no network access is needed."""

import io
import urllib.error
from datetime import UTC, datetime
from email.message import Message
from unittest import mock

import pytest

from erario.sources.site import FetchPolicy, Response, fetch_body, fetch_pages, http_get
from erario.sources.tables import ParquetTable
from tests.builders import texts
from tests.compare import assert_same_rows
from tests.faults import Stopped, stopping_at_move

NO_DELAY_POLICY = FetchPolicy(
    connections=2, pause_seconds=0, backoff_seconds=0, urls_per_commit=10
)


@pytest.mark.parametrize(
    ("answers", "body", "waits"),
    [
        ([Response(200, "page")], "page", [0.5]),
        ([Response(404, "gone")], "gone", [0.5]),
        (
            [TimeoutError(), Response(503, "busy"), Response(200, "page")],
            "page",
            [0.5, 2, 4],
        ),
        (
            [Response(429, "", 30), Response(429, "", 9_999), Response(200, "page")],
            "page",
            [0.5, 30, 300],
        ),
        ([Response(408, "timed out"), Response(200, "page")], "page", [0.5, 2]),
        ([Response(408, "timed out")] * 4, None, [0.5, 2, 4, 8]),
        ([ConnectionResetError()] * 4, None, [0.5, 2, 4, 8]),
    ],
)
def test_fetch_body_throttles_and_retries_with_backoff(answers, body, waits):
    with mock.patch("erario.sources.site.time") as mock_time:
        assert fetch_body("any", FetchPolicy(), mock.Mock(side_effect=answers)) == body
    assert [call.args[0] for call in mock_time.sleep.call_args_list] == waits


def test_http_error_returns_response_using_charset_and_retry_after():
    headers = Message()
    headers["Content-Type"], headers["Retry-After"] = "text/html; charset=latin-1", "7"
    body = io.BytesIO("año".encode("latin-1"))
    http_error = urllib.error.HTTPError(
        "https://budget.example", 503, "busy", headers, body
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error):
        assert http_get("https://budget.example") == Response(503, "año", 7)


def test_each_batch_reads_only_its_urls_and_timeouts_stay_pending(spark, tmp_path):
    requests_df = texts(spark, "url", [f"page {n}" for n in range(25)])
    landing_path = str(tmp_path / "landing")
    input_row_counts = []
    original_append = ParquetTable.append

    def counting_append(table, pages_df):
        input_row_counts.append(spark.read.parquet(*pages_df.inputFiles()).count())
        original_append(table, pages_df)

    with mock.patch.object(ParquetTable, "append", counting_append):
        fetch_pages(
            requests_df,
            landing_path,
            NO_DELAY_POLICY,
            lambda url: Response(408 if url == "page 7" else 200, url),
        )
        fetched_df = fetch_pages(
            requests_df, landing_path, NO_DELAY_POLICY, lambda url: Response(200, url)
        )
    assert input_row_counts == [10, 10, 5, 1]
    assert_same_rows(fetched_df.select("page_id"), [(n,) for n in range(1, 27)])
    assert_same_rows(
        fetched_df.where("url = 'page 7'").select("html"), [(None,), ("page 7",)]
    )


def test_interrupted_crawl_resumes(spark, tmp_path):
    files = [tmp_path / f"{n}.html" for n in range(30)]
    for file in files[1:]:
        file.write_text(f"año {file.stem}", encoding="utf-8")
    requests_df = texts(spark, "url", [None, *(file.as_uri() for file in files * 2)])
    landing_path = str(tmp_path / "landing")
    expected = [(file.as_uri(), f"año {file.stem}") for file in files[1:]]

    with pytest.raises(Stopped), stopping_at_move(1):
        fetch_pages(requests_df, landing_path, NO_DELAY_POLICY)
    assert 0 < spark.read.parquet(landing_path).count() < 30

    fetched_df = fetch_pages(requests_df, landing_path, NO_DELAY_POLICY)
    assert_same_rows(
        fetched_df.where("html IS NOT NULL").select("url", "html"), expected
    )
    assert_same_rows(
        fetched_df.where("html IS NULL").select("url").distinct(),
        [(files[0].as_uri(),)],
    )

    refreshed_df = fetch_pages(
        requests_df, landing_path, NO_DELAY_POLICY, since=datetime.now(UTC)
    )
    assert_same_rows(
        refreshed_df.where("html IS NOT NULL").select("url", "html"), expected * 2
    )
    assert refreshed_df.select("page_id").distinct().count() == refreshed_df.count()
