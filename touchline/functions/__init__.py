"""Column expressions.  All are native Spark expressions; none is a Python UDF."""

from touchline.functions.actions import action_values, distinct_action_total, entry_sum, last_action_value
from touchline.functions.labels import label_name, last_word, player_label
from touchline.functions.outcomes import OUTCOME_LABELS, outcome_label
from touchline.functions.rates import per96, round_half_even
from touchline.functions.teams import first_team_id, strip_text

__all__ = [
    "OUTCOME_LABELS", "action_values", "distinct_action_total", "entry_sum", "first_team_id",
    "label_name", "last_action_value", "last_word", "outcome_label", "per96", "player_label",
    "round_half_even", "strip_text",
]
