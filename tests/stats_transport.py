"""A stand-in for the stats service in tests: answers requests from files.

``base`` is a folder holding ``<endpoint>/<league>/<season>.json`` arrays
(made-up rows written by the test).  Like the service, it applies the
minimum-minutes request itself.  Every request is recorded as a small JSON
file below ``<base>/requests`` so tests can see what reached the service.
"""

from __future__ import annotations

import json
import os
import uuid


def read_folder(base: str, endpoint: str, league: str, params: dict) -> str:
    season = params["season_name"]
    os.makedirs(os.path.join(base, "requests"), exist_ok=True)
    with open(os.path.join(base, "requests", f"{uuid.uuid4().hex}.json"), "w", encoding="utf-8") as fh:
        json.dump({"endpoint": endpoint, "league": league, **params}, fh)
    path = os.path.join(base, endpoint.replace("/", "_"), league, f"{season}.json")
    if not os.path.exists(path):
        return "[]"
    with open(path, encoding="utf-8") as fh:
        rows = json.load(fh)
    floor = int(params.get("minimum_minutes", 0))
    if floor:
        rows = [r for r in rows if r.get("minutes") is not None and r["minutes"] >= floor]
    return json.dumps(rows)
