"""Shot outcome labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions._util import as_col

# Display label of each shot outcome code of the event feed.
OUTCOME_LABELS = {
    "Goal": "Goal",
    "Saved": "Saved",
    "Off T": "Off target",
    "Blocked": "Blocked",
    "Wayward": "Wayward",
    "Post": "Hit the post",
    "Saved to Post": "Saved (post)",
    "Saved Off Target": "Saved",
}


def outcome_label(outcome: Column | str) -> Column:
    """Label of an outcome code; unknown codes pass through, null stays null."""
    c = as_col(outcome)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(OUTCOME_LABELS.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)
