"""Whole jobs over the smallest tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from touchline.plans import jobs
from touchline.tables import Tables


def test_weekly_publish_skips_an_unchanged_week(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    root = str(tmp_path / "weekly")
    first = jobs.weekly_publish_job(t, root, dt.date(2026, 5, 1)).first()
    assert first["published"] and first["added"] > 0 and first["removed"] == 0
    second = jobs.weekly_publish_job(t, root, dt.date(2026, 5, 8)).first()
    assert not second["published"] and second["added"] == 0 and second["removed"] == 0
    assert glob.glob(f"{root}/published/number=*") == [f"{root}/published/number=1"]

    class Corrected(Tables):
        """One minute more for every player, delivered on the same day."""

        def __getattr__(self, name):
            table = super().__getattr__(name)
            return table.withColumn("minutes", F.col("minutes") + 1) if name == "player_xgoals" else table

    third = jobs.weekly_publish_job(Corrected(spark, small_dir), root, dt.date(2026, 5, 8)).first()
    assert third["published"] and os.path.isdir(f"{root}/published/number=2")


def test_season_dashboard_writes_views_findings_and_ledes(spark, small_dir, tmp_path):
    out = jobs.season_dashboard_job(Tables(spark, small_dir), str(tmp_path / "dashboard"))
    views = sorted(os.path.basename(p) for p in glob.glob(f"{out}/views/*"))
    assert len(views) == 10 and "team_rosters" in views
    findings = jobs.read_json(spark, f"{out}/findings", jobs.FINDINGS_SCHEMA)
    ledes = spark.read.json(f"{out}/ledes")
    assert findings.count() > 0
    assert ledes.select("league", "season").distinct().count() == findings.select("league", "season").distinct().count()
