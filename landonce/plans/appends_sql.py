"""DuckDB reference queries for the jobs in `appends`. Tests compare each job against its query."""

from landonce.plans.logs_sql import LOG_CTES


def build_resolved_requests_cte(predicate: str = "true") -> str:
    """Build a WITH clause ending in `resolved`, the outcomes of the requests matching `predicate`."""
    return f"""
WITH identified AS (
    SELECT *,
        CASE WHEN txn_version IS NOT NULL THEN app_id || coalesce('/' || task, '') END
            AS txn_app_id,
        (SELECT count(*) FROM write_rows w WHERE w.request_id = r.request_id) AS row_count
    FROM write_requests r WHERE {predicate}),
marked AS (
    SELECT *,
        CASE WHEN txn_app_id IS NOT NULL THEN max(txn_version) OVER (
            PARTITION BY table_name, txn_app_id ORDER BY request_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS high_mark
    FROM identified),
resolved AS (SELECT *, coalesce(high_mark < txn_version, true) AS lands FROM marked)"""


_RESOLVED_CTE = build_resolved_requests_cte()

APPENDED_ROWS = f"""{_RESOLVED_CTE}
SELECT table_name, request_id, order_id, customer, amount
FROM resolved JOIN write_rows USING (request_id) WHERE lands"""

PROGRESS_PER_REQUEST = f"""{_RESOLVED_CTE}
SELECT request_id, table_name, txn_version, if(lands, 'appended', 'skipped') AS outcome,
    (sum(lands::INT) OVER so_far - 1)::BIGINT AS table_version,
    (sum(if(lands, row_count, 0)) OVER so_far)::BIGINT AS table_rows
FROM resolved WINDOW so_far AS (PARTITION BY table_name ORDER BY request_id)"""

_DECLARED_SCHEMA_IS_COMPATIBLE = """(declared_columns IS NULL OR (
    len(declared_columns) > 0
    AND len(declared_columns) = len(list_distinct([
        lower(c.column_name) FOR c IN declared_columns
        IF regexp_full_match(c.column_name || c.data_type, '[A-Za-z_]+')
            AND lower(c.column_name || ' ' || c.data_type)
                IN ('order_id string', 'customer string', 'amount double')]))))"""

SCHEMA_CHECKED_OUTCOMES = f"""{build_resolved_requests_cte(_DECLARED_SCHEMA_IS_COMPATIBLE)}
SELECT request_id, write_requests.table_name,
    CASE WHEN lands THEN 'appended' WHEN NOT lands THEN 'skipped' ELSE 'rejected' END AS outcome,
    if(lands, row_count, 0) AS rows_appended
FROM write_requests LEFT JOIN resolved USING (request_id)"""

OUTCOMES_AFTER_TAKEOVER = f"""{_RESOLVED_CTE}, {LOG_CTES},
judged AS (
    SELECT *,
        CASE WHEN EXISTS (
                SELECT 1 FROM identities i
                WHERE i.table_name = r.table_name AND i.txn_app_id = r.txn_app_id
                    AND i.txn_version >= r.txn_version) THEN 'in_log'
            WHEN lands THEN 'appended' ELSE 'skipped' END AS outcome,
        (SELECT coalesce(max(table_version), -1) FROM commits c WHERE c.table_name = r.table_name)
            AS logged_version
    FROM resolved r)
SELECT request_id, table_name, outcome,
    CASE WHEN outcome = 'appended' THEN logged_version
        + row_number() OVER (PARTITION BY table_name, outcome ORDER BY request_id) END
        AS table_version,
    if(outcome = 'appended', row_count, 0) AS rows_appended
FROM judged"""

COMPACTED_TABLES = f"""{_RESOLVED_CTE}
SELECT table_name, count(*) FILTER (lands) AS writes_merged,
    count(DISTINCT txn_app_id) AS identities_kept,
    sum(if(lands, row_count, 0))::BIGINT AS table_rows,
    count(txn_app_id) AS replays_skipped, 0::BIGINT AS replays_appended
FROM resolved GROUP BY table_name"""

STATES_AFTER_CRASHES = """
SELECT 1 AS attempt_no, 'uncommitted' AS outcome, -1::BIGINT AS table_version,
    0::BIGINT AS visible_rows, 0::BIGINT AS visible_sources
UNION ALL SELECT 2, 'appended', 0, count(*), count(DISTINCT source) FROM stored_orders
UNION ALL SELECT 3, 'skipped', 0, count(*), count(DISTINCT source) FROM stored_orders"""

IDENTITY_PER_SOURCE = """
SELECT 0::BIGINT AS commit_no,
    if(source IS NULL, 'reload/manual', 'reload/file/' || source) AS txn_app_id,
    0::BIGINT AS txn_version, count(*) AS row_count
FROM stored_orders GROUP BY source"""

OUTCOMES_WITHOUT_NATIVE_FORMAT = f"""{_RESOLVED_CTE}
SELECT request_id, table_name, txn_app_id, txn_version,
    if(lands, 'appended', 'skipped') AS outcome, if(lands, row_count, 0) AS rows_written,
    'parquet' AS table_format
FROM resolved"""

FORECAST_OUTCOMES = f"""{_RESOLVED_CTE}
SELECT request_id, table_name, txn_app_id, high_mark,
    CASE WHEN txn_app_id IS NULL THEN 'unguarded' WHEN lands THEN 'append'
        WHEN high_mark = txn_version THEN 'replay' ELSE 'stale' END AS outcome
FROM resolved"""

LOST_ROWS = f"""{_RESOLVED_CTE},
offered AS (SELECT * FROM resolved JOIN write_rows USING (request_id))
SELECT request_id, table_name, order_id, customer, amount,
    if(high_mark = txn_version, 'same_version', 'lower_version') AS cause
FROM offered o
WHERE NOT lands AND NOT EXISTS (
    SELECT 1 FROM offered kept
    WHERE kept.lands AND kept.table_name = o.table_name
        AND kept.order_id IS NOT DISTINCT FROM o.order_id
        AND kept.customer IS NOT DISTINCT FROM o.customer
        AND kept.amount IS NOT DISTINCT FROM o.amount)"""

DUPLICATE_APPENDS = f"""{_RESOLVED_CTE},
contents AS (
    SELECT request_id, list((order_id, customer, amount) ORDER BY order_id, customer, amount)
        AS content
    FROM write_rows GROUP BY request_id),
compared AS (
    SELECT *, first_value(request_id) OVER alike AS first_request_id,
        first_value(txn_app_id) OVER alike AS first_app_id
    FROM resolved JOIN contents USING (request_id) WHERE lands
    WINDOW alike AS (PARTITION BY table_name, content ORDER BY request_id))
SELECT request_id, table_name, first_request_id, row_count,
    CASE WHEN txn_app_id IS NULL OR first_app_id IS NULL THEN 'no_identity'
        WHEN txn_app_id = first_app_id THEN 'new_version' ELSE 'new_identity' END AS cause
FROM compared WHERE request_id != first_request_id"""

COLLIDING_IDENTITIES = f"""{_RESOLVED_CTE},
own AS (
    SELECT *, coalesce(txn_version > max(txn_version) OVER (
        PARTITION BY table_name, app_id, task ORDER BY request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS lands_alone
    FROM resolved WHERE txn_app_id IS NOT NULL)
SELECT table_name, app_id, task, txn_app_id, count(*) AS request_count,
    count(*) FILTER (lands_alone AND NOT lands) AS suppressed_count
FROM own GROUP BY table_name, app_id, task, txn_app_id
QUALIFY count(*) OVER (PARTITION BY table_name, txn_app_id) > 1"""

VERSION_RESETS = f"""{_RESOLVED_CTE},
numbered AS (
    SELECT *,
        sum(lands::INT) OVER (PARTITION BY table_name, txn_app_id ORDER BY request_id) AS landed,
        sum(lands::INT) OVER (PARTITION BY table_name, txn_app_id) AS all_landed
    FROM resolved WHERE txn_app_id IS NOT NULL)
SELECT min(request_id) AS first_request_id, max(request_id) AS last_request_id, table_name,
    txn_app_id, max(high_mark) AS high_mark, count(*) AS request_count,
    sum(row_count)::BIGINT AS rows_dropped, landed < all_landed AS recovered
FROM numbered WHERE NOT lands GROUP BY table_name, txn_app_id, landed, all_landed
HAVING bool_or(txn_version < numbered.high_mark)"""
