"""SQL fragments shared by the expected-result queries of the jobs.

The expected-result queries restate what a job returns in plain SQL over the same
tables, registered as views under their table names; the tests run them in
DuckDB and compare.
"""

VALID_EVENT_TIME = (
    "CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END"
)


def valid_time(col: str) -> str:
    """SQL for the timestamp of valid event-time text in ``col``, NULL otherwise."""
    return VALID_EVENT_TIME.format(col=col)


def nan_null(col: str) -> str:
    """SQL reading NaN in ``col`` as NULL."""
    return f"CASE WHEN NOT isnan({col}) THEN {col} END"
