"""DuckDB reference queries that the tests compare with the `logs` jobs."""


def _json_string_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def _json_integer_sql(path: str, json_expr: str = "doc") -> str:
    return f"""CASE WHEN json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({json_expr} ->> '$.{path}' AS BIGINT) END"""


def _json_object_sql(json_expr: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({json_expr} AS JSON)) = 'OBJECT' THEN {json_expr} END"


LOG_CTES = rf"""
log AS (
    SELECT *, CASE WHEN regexp_full_match(file_name, '[0-9]{{20}}\.json')
        THEN TRY_CAST(file_name[:20] AS BIGINT) END AS table_version
    FROM log_files),
commits AS (SELECT * FROM log WHERE table_version IS NOT NULL),
lines AS (
    SELECT *, {_json_object_sql("line")} AS doc FROM (
        SELECT table_name, file_name, table_version, unnest(parts) AS line,
            generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM log))),
file_actions AS (
    SELECT table_name, file_name, table_version, line_no,
        json_type(doc, '$.txn') IS NOT DISTINCT FROM 'OBJECT' AS is_txn,
        json_type(doc, '$.add') IS NOT DISTINCT FROM 'OBJECT' AS is_add,
        json_type(doc, '$.remove') IS NOT DISTINCT FROM 'OBJECT' AS is_remove,
        {_json_string_sql("txn.appId")} AS txn_app_id,
        {_json_integer_sql("txn.version")} AS txn_version,
        {_json_integer_sql("txn.lastUpdated")} AS last_updated_ms,
        {_json_string_sql("add.path")} AS added,
        {_json_string_sql("remove.path")} AS removed,
        (doc -> '$.add.dataChange')::VARCHAR IS NOT DISTINCT FROM 'true' AS appends,
        {_json_object_sql(_json_string_sql("add.stats"))} AS stats
    FROM lines),
actions AS (SELECT * FROM file_actions WHERE table_version IS NOT NULL),
identities AS (SELECT * FROM actions WHERE txn_app_id IS NOT NULL AND txn_version IS NOT NULL),
named_files AS (
    SELECT * FROM (
        SELECT table_name, table_version, added AS file_name, true AS live FROM actions
        UNION ALL SELECT table_name, table_version, removed, false FROM actions)
    WHERE file_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, file_name ORDER BY table_version DESC, live DESC)),
file_rows AS (
    SELECT table_name, file_name, r.order_id, r.customer, r.amount
    FROM (SELECT table_name, file_name, unnest(records) AS r FROM data_files)),
current_rows AS (
    SELECT table_name, order_id, customer, amount
    FROM file_rows JOIN named_files USING (table_name, file_name) WHERE live),
commit_rows AS (
    SELECT table_name, table_version, order_id, customer, amount
    FROM file_rows JOIN (
        SELECT DISTINCT table_name, table_version, added AS file_name FROM actions WHERE appends)
    USING (table_name, file_name))"""

IDENTITY_HISTORY = f"""WITH {LOG_CTES}
SELECT table_name, file_name, line_no,
    row_number() OVER (PARTITION BY table_name ORDER BY file_name, line_no) AS action_no,
    txn_app_id, txn_version, last_updated_ms
FROM file_actions WHERE is_txn AND ends_with(file_name, '.json')"""

LATEST_VERSIONS = f"""WITH {LOG_CTES}
SELECT table_name, coalesce(max(table_version), -1) AS latest_version,
    count(table_version) AS commit_count
FROM lake_tables FULL JOIN log USING (table_name) GROUP BY table_name"""

LATEST_IDENTITY_VERSIONS = f"""WITH {LOG_CTES}
SELECT table_name, txn_app_id, txn_version, table_version,
    count(*) OVER (PARTITION BY table_name, txn_app_id) AS action_count
FROM identities
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_name, txn_app_id ORDER BY txn_version DESC, table_version)"""

TIMELINE = f"""WITH {LOG_CTES},
per_commit AS (
    SELECT table_name, table_version, count(*) FILTER (is_txn) AS txn_count,
        count(*) FILTER (is_add) AS files_added, count(*) FILTER (is_remove) AS files_removed,
        coalesce(sum(record_count) FILTER (appends), 0)::BIGINT AS rows_appended,
        count(*) FILTER (appends AND record_count IS NULL) AS uncounted_files
    FROM (SELECT *, {_json_integer_sql("numRecords", "stats")} AS record_count FROM actions)
    GROUP BY table_name, table_version)
SELECT *, (sum(rows_appended) OVER (PARTITION BY table_name ORDER BY table_version))::BIGINT
    AS total_appended
FROM per_commit"""

LOG_INTEGRITY = rf"""WITH {LOG_CTES},
gaps AS (
    SELECT table_name, table_version - expected AS width, expected
    FROM (SELECT *, lag(table_version, 1, -1) OVER (
        PARTITION BY table_name ORDER BY table_version) + 1 AS expected FROM commits)
    WHERE table_version > expected),
per_table AS (
    SELECT table_name, count(table_version) AS commit_count,
        count(*) FILTER (table_version IS NULL) AS side_files,
        (SELECT coalesce(sum(width), 0) FROM gaps g WHERE g.table_name = log.table_name)::BIGINT
            AS missing_versions,
        (SELECT min(expected) FROM gaps g WHERE g.table_name = log.table_name) AS first_missing,
        (SELECT count(*) FROM lines l
         WHERE l.table_name = log.table_name AND l.table_version IS NOT NULL AND doc IS NULL
            AND NOT regexp_full_match(line, '[ \t]*')) AS broken_lines
    FROM log GROUP BY table_name)
SELECT *, missing_versions = 0 AND broken_lines = 0 AS intact FROM per_table"""

VERSION_VIOLATIONS = f"""WITH {LOG_CTES},
marked AS (
    SELECT table_name, table_version, line_no, txn_app_id, txn_version, max(txn_version) OVER (
        PARTITION BY table_name, txn_app_id ORDER BY table_version, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM identities)
SELECT *, if(txn_version = high_mark, 'repeated', 'lowered') AS kind
FROM marked WHERE txn_version <= high_mark"""

UNPROTECTED_COMMITS = f"""WITH {LOG_CTES},
appending AS (
    SELECT DISTINCT table_name, table_version, NOT EXISTS (
        SELECT 1 FROM identities i
        WHERE i.table_name = a.table_name AND i.table_version = a.table_version) AS unprotected
    FROM actions a WHERE appends)
SELECT table_name, count(*) AS appending_commits,
    count(*) FILTER (unprotected) AS unprotected_commits,
    count(*) FILTER (unprotected) / count(*) AS unprotected_share,
    max(table_version) FILTER (unprotected) AS last_unprotected_version,
    arg_max(unprotected, table_version) AS still_unprotected
FROM appending GROUP BY table_name"""

CURRENT_ROWS = f"WITH {LOG_CTES} SELECT * FROM current_rows"

DATA_FILE_AUDIT = f"""WITH {LOG_CTES}
SELECT table_name, file_name, if(live IS NULL, 'orphan', 'superseded') AS finding, length,
    len(records) AS record_count
FROM data_files LEFT JOIN named_files USING (table_name, file_name) WHERE live IS NOT TRUE
UNION ALL
SELECT table_name, file_name, 'missing', NULL, NULL
FROM named_files ANTI JOIN data_files USING (table_name, file_name) WHERE live"""

COMMITS_WITH_DUPLICATES = f"""WITH {LOG_CTES},
traced AS (
    SELECT *, min(table_version) OVER (PARTITION BY table_name, order_id, customer, amount)
        AS first_version
    FROM commit_rows)
SELECT table_name, table_version, count(*) AS row_count,
    count(*) FILTER (first_version < table_version) AS repeated_rows,
    min(first_version) AS earliest_version,
    EXISTS (SELECT 1 FROM actions a WHERE is_txn AND a.table_name = t.table_name
        AND a.table_version = t.table_version) AS has_txn
FROM traced t GROUP BY table_name, table_version HAVING repeated_rows > 0"""

COPY_DIFFERENCES = f"""WITH {LOG_CTES},
source_rows AS (
    SELECT t.table_name, order_id, customer, amount
    FROM lake_tables t JOIN current_rows r ON r.table_name = t.copy_of),
missing AS (FROM source_rows EXCEPT ALL FROM current_rows),
extra AS (FROM current_rows EXCEPT ALL FROM source_rows)
SELECT table_name, copy_of,
    (SELECT count(*) FROM source_rows r WHERE r.table_name = t.table_name) AS source_rows,
    (SELECT count(*) FROM current_rows r WHERE r.table_name = t.table_name) AS copy_rows,
    (SELECT count(*) FROM missing r WHERE r.table_name = t.table_name) AS missing_rows,
    (SELECT count(*) FROM extra r WHERE r.table_name = t.table_name) AS extra_rows
FROM lake_tables t WHERE copy_of IS NOT NULL"""

LINEAGE = """
WITH RECURSIVE reaches(table_name, ancestor) AS (
    SELECT table_name, table_name FROM lake_tables
    UNION
    SELECT r.table_name, t.copy_of
    FROM reaches r JOIN lake_tables t ON t.table_name = r.ancestor WHERE t.copy_of IS NOT NULL),
chains AS (
    SELECT r.table_name, max(ancestor) FILTER (t.copy_of IS NULL) AS origin, count(*) - 1 AS steps
    FROM reaches r LEFT JOIN lake_tables t ON t.table_name = r.ancestor GROUP BY r.table_name)
SELECT table_name, origin, CASE WHEN origin IS NOT NULL THEN steps END AS depth,
    (SELECT count(*) - 1 FROM reaches r WHERE r.ancestor = c.table_name) AS downstream_count
FROM chains c"""

RESYNC_CHANGES = f"""WITH RECURSIVE {LOG_CTES},
descends(table_name, origin) AS (
    SELECT table_name, table_name FROM lake_tables WHERE copy_of IS NULL
    UNION
    SELECT t.table_name, d.origin FROM descends d JOIN lake_tables t ON t.copy_of = d.table_name),
damaged AS (
    SELECT table_name AS origin
    FROM named_files ANTI JOIN data_files USING (table_name, file_name) WHERE live),
repairable AS (FROM descends ANTI JOIN damaged USING (origin) WHERE table_name != origin),
sides AS (
    SELECT c.*, order_id, customer, amount + 0.0 AS amount, r.table_name = c.origin AS is_after
    FROM repairable c JOIN current_rows r ON r.table_name IN (c.table_name, c.origin))
SELECT table_name, origin, order_id, customer, amount,
    count(*) FILTER (NOT is_after) AS copies_before, count(*) FILTER (is_after) AS copies_after
FROM sides GROUP BY ALL HAVING copies_before != copies_after"""
