"""The HTTP transport with a replaced opener: no request leaves the process."""

import io
import urllib.request
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from touchline.sources.http_transport import fetch


def answer(monkeypatch, status, body):
    asked = []

    class Handler(urllib.request.HTTPHandler):
        def http_open(self, request):
            asked.append((request.full_url, request.timeout))
            response = addinfourl(io.BytesIO(body), Message(), request.full_url, status)
            response.msg = "made up for the test"
            return response

    opener = urllib.request.build_opener(urllib.request.ProxyHandler({}), Handler)
    monkeypatch.setattr(urllib.request, "_opener", opener)
    return asked


def test_request_names_league_endpoint_and_parameters(monkeypatch):
    asked = answer(monkeypatch, 200, '[{"name": "Zoë"}]'.encode())
    assert fetch("http://stats.invalid/v1/", "players/xgoals", "north", {"season_name": 2025}) == '[{"name": "Zoë"}]'
    assert asked == [("http://stats.invalid/v1/north/players/xgoals?season_name=2025", 30)]


def test_bad_status_raises(monkeypatch):
    answer(monkeypatch, 503, b"[]")
    with pytest.raises(HTTPError):
        fetch("http://stats.invalid/v1", "teams/xgoals", "north", {"season_name": 2025})
