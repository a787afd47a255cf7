"""Player labels for charts and headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions._util import as_col


def last_word(name: Column | str) -> Column:
    """The last run of non-white-space characters of a name."""
    return F.regexp_extract(as_col(name), r"(\S+)\s*$", 1)


def player_label(name: Column | str, team: Column | str) -> Column:
    """``Name (TEAM)``."""
    return F.concat(as_col(name), F.lit(" ("), as_col(team), F.lit(")"))


def label_name(label: Column | str) -> Column:
    """The name part of a ``Name (TEAM)`` label: text before the first `` (``."""
    return F.substring_index(as_col(label), " (", 1)
