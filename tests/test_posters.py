"""Tests for poster lookups and the enrichment job. The API key, URLs and responses are fake."""

import io
import multiprocessing
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from reelwright.operators.popularity import movies_view, rating_totals
from reelwright.sources.poster_service import (
    PosterService,
    PosterResponse,
    http_service,
    recorded_service,
)
from reelwright.sources.stores import FolderStore
from tests.examples import MOVIES, RATINGS
from tests.support import with_injected_failure

POSTER_RESPONSE_BODY = '{"poster_path": "/p.jpg"}'


def make_recording_service(
    log_path: Path, max_calls: int = 1000, **options
) -> PosterService:
    """Build a stub that logs and serves the first ``max_calls`` poster lookups, then returns 401."""
    log_path.touch()

    def handle_request(request, _):
        if len(log_path.read_text().split()) >= max_calls:
            return PosterResponse(401)
        with log_path.open("a") as log_file:
            log_file.write(request["tmdb_id"] + "\n")
        return PosterResponse(200, body=POSTER_RESPONSE_BODY)

    return PosterService(handle_request, **options)


@pytest.fixture
def store(spark, table, tmp_path):
    view_store = FolderStore(spark, str(tmp_path / "views"))
    totals_df = rating_totals(table(RATINGS, "ratings"))
    view_store.replace("movies", movies_view(table(MOVIES, "movies"), totals_df))
    return view_store


def read_poster_urls(store):
    return dict(
        store.read("movies")
        .filter("poster_url <> ''")
        .select("movie_id", "poster_url")
        .collect()
    )


def inject_movies_write_failure(monkeypatch):
    original_replace = FolderStore.replace

    def replace_with_failure(self, name, df):
        original_replace(
            self, name, with_injected_failure(df) if name == "movies" else df
        )

    monkeypatch.setattr(FolderStore, "replace", replace_with_failure)


def test_http_service_returns_response_on_timeout_error_and_success():
    def fake_open_url(url, timeout):
        assert url.endswith("?key=made%20up") and timeout == 12
        if "/slow?" in url:
            raise TimeoutError
        if "/busy?" in url:
            headers = Message()
            headers["Retry-After"] = "3"
            raise HTTPError(url, 429, "Too Many Requests", headers, None)
        return addinfourl(io.BytesIO(url.encode()), Message(), url, 200)

    service = http_service(
        "https://posters.example/{id}?key={key}", "made up", open_url=fake_open_url
    )
    responses = [
        service.call({"tmdb_id": tmdb_id}, 0) for tmdb_id in ("slow", "busy", "a/b")
    ]
    expected_url = "https://posters.example/a%2Fb?key=made%20up"
    assert responses == [
        PosterResponse(),
        PosterResponse(429, 3),
        PosterResponse(200, body=expected_url),
    ]
    with pytest.raises(ValueError, match="API key"):
        http_service("https://posters.example/{id}", "")


def test_recorded_and_http_services_use_same_save_interval(table):
    live_service = http_service("https://posters.example/{id}", "made up")
    assert (
        recorded_service(table([], "poster_replies")).save_every
        == live_service.save_every
    )
