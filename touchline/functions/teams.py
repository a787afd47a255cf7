"""Team references and club names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions._util import as_col


def first_team_id(team_ref: Column | str) -> Column:
    """The credited team of a reference that is an id or a JSON list of ids.

    Text starting with ``[`` is read as a JSON list of strings and yields its
    first element (null for an empty list); other text is returned unchanged.
    """
    c = as_col(team_ref)
    return F.when(c.startswith("["), F.get(F.from_json(c, "array<string>"), 0)).otherwise(c)


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines).

    Spark's ``trim`` removes only spaces, so a regular expression is used.
    """
    return F.regexp_replace(as_col(text), r"^\s+|\s+$", "")
