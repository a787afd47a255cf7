"""Row schemas of landed files (file streams need them up front)."""

MATCH_EVENT_ROW = (
    "match_id BIGINT, index BIGINT, period INT, minute INT, second INT, type STRUCT<id: INT, name: STRING>, "
    "team STRUCT<id: BIGINT, name: STRING>, player STRUCT<id: BIGINT, name: STRING>, location ARRAY<DOUBLE>, "
    "shot STRUCT<xg: DOUBLE, outcome: STRUCT<name: STRING>, body_part: STRUCT<name: STRING>, "
    "technique: STRUCT<name: STRING>>, loaded_at TIMESTAMP_NTZ")
PLAYER_ROW = "player_id STRING, player_name STRING, updated_at TIMESTAMP_NTZ"
PLAYER_XG_ROW = ("player_id STRING, team_id STRING, league STRING, season INT, minutes BIGINT, xgoals DOUBLE, "
                 "xassists DOUBLE, goals BIGINT, shots BIGINT, fetched_at TIMESTAMP_NTZ")
