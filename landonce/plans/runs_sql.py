"""DuckDB reference queries that the tests compare with the `runs` jobs."""

from landonce.plans.logs_sql import LOG_CTES

_RUNS_CTE = """
WITH runs AS (
    SELECT DISTINCT *,
        CASE WHEN error_text IS NOT NULL THEN 'failed' WHEN ended_at IS NOT NULL THEN 'completed'
            ELSE 'unfinished' END AS status
    FROM stream_runs)"""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"

RUN_STATUSES = rf"""{_RUNS_CTE},
split AS (
    SELECT *, regexp_split_to_array(error_text, '\r\n|\r|\n') AS lines,
        [regexp_replace(line, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') FOR line IN lines] AS stripped
    FROM runs)
SELECT run_id, query_id, status, coalesce(
    [line FOR line IN stripped IF regexp_matches(line, '^[\pL\pN_][\pL\pN_.]*Error:')][-1],
    lines[1]) AS reason
FROM split"""

OUTAGES = f"""{_RUNS_CTE},
ended AS (
    SELECT *, first_value(if(status = 'completed', run_id, NULL) IGNORE NULLS) OVER (
        PARTITION BY query_id ORDER BY started_at, run_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery_run_id
    FROM runs)
SELECT first(e.run_id ORDER BY e.started_at, e.run_id) AS first_run_id, e.query_id,
    count(*) AS failed_runs, min(e.started_at) AS began_at, recovery_run_id,
    recovery.ended_at AS recovered_at
FROM ended e LEFT JOIN runs recovery ON recovery.run_id = e.recovery_run_id
WHERE e.status = 'failed' GROUP BY e.query_id, recovery_run_id, recovery.ended_at"""

CHECKPOINT_RESETS = f"""{_RUNS_CTE}
SELECT table_name, query_id, min(started_at) AS first_started_at, count(*) AS run_count,
    lag(query_id) OVER succession AS previous_query_id,
    lag(max(started_at)) OVER succession >= min(started_at) AS overlapping
FROM runs GROUP BY table_name, query_id
WINDOW succession AS (PARTITION BY table_name ORDER BY min(started_at), query_id)
QUALIFY previous_query_id IS NOT NULL"""

RESTART_VERDICTS = f"""WITH {LOG_CTES},
batches AS (
    SELECT query_id, table_name,
        coalesce(max(TRY_CAST(file_name[9:] AS BIGINT))
            FILTER (regexp_full_match(file_name, 'offsets/[0-9]{{1,18}}')), -1) AS planned_batch,
        coalesce(max(TRY_CAST(file_name[9:] AS BIGINT))
            FILTER (regexp_full_match(file_name, 'commits/[0-9]{{1,18}}')), -1) AS finished_batch,
        (SELECT coalesce(max(txn_version), -1) FROM identities i
         WHERE i.table_name = c.table_name AND i.txn_app_id = c.query_id) AS recorded_batch
    FROM checkpoint_files c GROUP BY query_id, table_name)
SELECT *,
    CASE WHEN recorded_batch > planned_batch AND recorded_batch > finished_batch THEN 'drops_data'
        WHEN planned_batch <= finished_batch THEN 'continues'
        WHEN recorded_batch = planned_batch THEN 'replay_skipped'
        ELSE 'replay_runs' END AS verdict
FROM batches"""
