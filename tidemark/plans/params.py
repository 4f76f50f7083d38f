"""Default parameters of the named queries (all UTC)."""

from datetime import UTC, date, datetime

# Run time of a single job run, later than every time in the lake tables.
RUN_TIME = datetime(2025, 7, 15, tzinfo=UTC)
# Second run time, for queries that run a job twice.
RERUN_TIME = datetime(2025, 7, 16, tzinfo=UTC)
# Cut times of the three successive incremental runs.
CUT_TIMES = (datetime(2025, 6, 11, tzinfo=UTC), datetime(2025, 6, 21, tzinfo=UTC), datetime(2025, 7, 2, tzinfo=UTC))
# Days that a backfill rebuilds, and its run time.
REBUILT_DAYS = (date(2025, 6, 12), date(2025, 6, 14))
REBUILD_TIME = datetime(2025, 7, 3, tzinfo=UTC)
# Instant of the point-in-time dimension view.
AS_OF = datetime(2025, 5, 15, tzinfo=UTC)


def sql_ts(ts: datetime) -> str:
    """A UTC instant as a SQL TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{ts.strftime('%Y-%m-%d %H:%M:%S')}+00'"
