"""Result statements: what a query returns, stated in SQL over the input tables (DuckDB
dialect). Each ``<query>.sql`` file is named for the query it states; statements leave out the
computation time of stamped results."""

from __future__ import annotations

from importlib import resources

# Queries whose results carry a computation time the statement cannot reproduce.
STAMPED = ("gold_avg_stats", "stream_athlete_stats", "stream_athlete_stats_json_decode", "athlete_stats_stream_job", "stream_dimension_refresh")


def statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
