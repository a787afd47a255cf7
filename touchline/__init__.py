"""touchline: football statistics analytics as Spark DataFrame jobs.

The package turns stats-service deliveries (team, player and goalkeeper season
totals), event-feed matches and historical box scores into result views for
every league and season at once: expected-goals comparisons, per-96-minute
rates, goals-added leaderboards, rosters, shot maps and scoring trends, each
with one flagged story row and a headline.

Layout:
    functions/   Column expressions (rates, rounding, team ids, actions, labels).
    operators/   DataFrame to DataFrame steps (current rows, filters, joins,
                 aggregates, ranking and picks, set operations).
    sources/     Readers for saved service responses, event files, CSV and
                 workbook inputs.
    sinks/       CSV and JSON exports and the dated snapshot history.
    plans/       End-to-end views and jobs, each a function of
                 (spark, folder) that reads the tables of one folder.
    streaming/   Incremental loads driven by newly landed files.
"""

__all__ = ["tables", "storage"]
