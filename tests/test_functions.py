"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import math

from touchline.functions import (
    distinct_action_total, entry_sum, first_team_id, label_name, last_action_value, last_word, outcome_label,
    per96, player_label, round_half_even, strip_text,
)

ACTIONS = "data ARRAY<STRUCT<action_type: STRING, goals_added_above_avg: DOUBLE>>"


def test_first_team_id_reads_lists_and_plain_ids(spark):
    rows = [('["a1","b2"]',), ('["only"]',), ("[]",), ("PlainId",), (" Padded ",), (None,)]
    df = spark.createDataFrame(rows, "team_id STRING")
    got = {r[0]: r[1] for r in df.select("team_id", first_team_id("team_id")).collect()}
    assert got == {'["a1","b2"]': "a1", '["only"]': "only", "[]": None, "PlainId": "PlainId",
                   " Padded ": " Padded ", None: None}


def test_per96_order_zero_and_missing_minutes(spark):
    rows = [(3.0, 270), (1.0, 0), (2.0, None), (None, 500), (7.0, 1)]
    df = spark.createDataFrame(rows, "v DOUBLE, m BIGINT")
    got = [r[0] for r in df.select(per96("v", "m")).collect()]
    assert got[0] == 3.0 / 270 * 96
    assert got[1] == 0.0 and got[2] == 0.0
    assert got[3] is None
    assert got[4] == 7.0 / 1 * 96


def test_round_half_even_on_the_scaled_double(spark):
    rows = [(0.28125,), (0.28135,), (2.5,), (-0.00001,), (-3.0749999999999957,), (None,)]
    df = spark.createDataFrame(rows, "v DOUBLE")
    r4 = [r[0] for r in df.select(round_half_even("v", 4)).collect()]
    r0 = [r[0] for r in df.select(round_half_even("v", 0)).collect()]
    r2 = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert r4[0] == 0.2812
    assert r0[2] == 2.0
    assert r4[3] == 0.0 and math.copysign(1.0, r4[3]) == 1.0
    assert r2[4] == -3.07
    assert r4[5] is None


def test_last_action_value_keeps_the_last_entry(spark):
    rows = [
        ([("Passing", 0.1), ("Dribbling", 0.2), ("Passing", 0.5)],),
        ([("Passing", None)],),
        ([],),
        (None,),
        ([("passing", 9.0)],),
    ]
    df = spark.createDataFrame(rows, ACTIONS)
    got = [r[0] for r in df.select(last_action_value("data", "Passing")).collect()]
    assert got == [0.5, 0.0, 0.0, 0.0, 0.0]


def test_distinct_action_total_counts_each_type_once(spark):
    rows = [
        ([("Passing", 0.1), ("Dribbling", 0.2), ("Passing", 0.5)],),
        ([("Shooting", None), ("Receiving", -0.25)],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, ACTIONS)
    total, n = distinct_action_total("data")
    got = [(r[0], r[1]) for r in df.select(total, n).collect()]
    assert got[0] == (0.2 + 0.5, 2)
    assert got[1] == (-0.25, 2)
    assert got[2] == (0.0, 0)
    assert got[3] == (0.0, 0)


def test_entry_sum_counts_repeats_and_ignores_nulls(spark):
    schema = "data ARRAY<STRUCT<action_type: STRING, goals_added_for: DOUBLE>>"
    rows = [([("Passing", 0.1), ("Passing", 0.2), ("Shooting", None)],), (None,), ([],)]
    df = spark.createDataFrame(rows, schema)
    got = [float(r[0]) for r in df.select(entry_sum("data", "goals_added_for")).collect()]
    assert got == [0.3, 0.0, 0.0]


def test_outcome_labels_merge_and_pass_through(spark):
    codes = ["Goal", "Saved", "Off T", "Blocked", "Wayward", "Post", "Saved to Post", "Saved Off Target",
             "Unknown Code", None]
    df = spark.createDataFrame([(c,) for c in codes], "o STRING")
    got = [r[0] for r in df.select(outcome_label("o")).collect()]
    assert got == ["Goal", "Saved", "Off target", "Blocked", "Wayward", "Hit the post", "Saved (post)", "Saved",
                   "Unknown Code", None]


def test_strip_text_removes_tabs_and_newlines(spark):
    df = spark.createDataFrame([("\t Alpha FC \n",), ("  ",), (None,)], "s STRING")
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == ["Alpha FC", "", None]


def test_labels_round_trip_the_name(spark):
    rows = [("Ana María Pérez", "BOS"), ("Solo", "T1"), ("Name (with) paren", "X"), ("  Padded\t", "Y")]
    df = spark.createDataFrame(rows, "name STRING, team STRING")
    got = df.select(last_word("name"), player_label("name", "team").alias("label")).withColumn(
        "back", label_name("label")).collect()
    assert [r[0] for r in got] == ["Pérez", "Solo", "paren", "Padded"]
    assert got[0]["label"] == "Ana María Pérez (BOS)" and got[0]["back"] == "Ana María Pérez"
    assert got[2]["back"] == "Name"
    assert got[3]["back"] == "  Padded\t"


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1.0, 90, '["a"]')], "v DOUBLE, m BIGINT, t STRING")
    plan = df.select(per96("v", "m"), round_half_even("v", 3), first_team_id("t"), outcome_label("t"),
                     strip_text("t"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_rates_reproduce_worked_examples(spark):
    # Made-up totals; a rate is total * 96 / minutes, e.g. 7.5 * 96 / 960 = 0.75.
    rows = [(960, 7.5, 2.0, 0.75, 0.2), (480, 1.25, 0.5, 0.25, 0.1), (1440, 10.0, 0.1, 0.6667, 0.0067)]
    df = spark.createDataFrame(rows, "m BIGINT, xg DOUBLE, xa DOUBLE, xg96 DOUBLE, xa96 DOUBLE")
    got = df.select(round_half_even(per96("xg", "m"), 4).alias("a"), round_half_even(per96("xa", "m"), 4).alias("b"),
                    "xg96", "xa96").collect()
    assert all(r["a"] == r["xg96"] and r["b"] == r["xa96"] for r in got)
