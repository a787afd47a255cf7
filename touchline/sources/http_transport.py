"""HTTP transport of the live stats service; pass ``touchline.sources.http_transport:fetch`` to its reader."""

from __future__ import annotations

import io
from typing import TextIO
from urllib.parse import urlencode
from urllib.request import urlopen

TIMEOUT_SECONDS = 30


def stream(base: str, endpoint: str, league: str | None, params: dict) -> TextIO:
    """Body of ``<base>/<league>/<endpoint>`` for the given request parameters, to be read in steps; without a league, of all leagues.

    A bad status or a timeout raises, so Spark retries the task and then fails
    the read; a season is never silently missing.
    """
    path = "/".join(part for part in (base.rstrip("/"), league, endpoint) if part)
    response = urlopen(f"{path}?{urlencode(params)}" if params else path, timeout=TIMEOUT_SECONDS)
    return io.TextIOWrapper(response, "utf-8", newline="")


def fetch(base: str, endpoint: str, league: str | None, params: dict) -> str:
    """The whole body that ``stream`` reads."""
    with stream(base, endpoint, league, params) as body:
        return body.read()
