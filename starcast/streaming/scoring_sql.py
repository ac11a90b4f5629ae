"""DuckDB reference query for the streaming neighbour predictions after all pairs are scored."""

from starcast.plans.neighbors_sql import CF_CENTERED_JOB

STREAM_PAIR_SCORING = f"SELECT * EXCLUDE (alpha) FROM ({CF_CENTERED_JOB})"
