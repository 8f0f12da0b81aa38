"""DuckDB reference queries that the tests compare with the `streams` jobs."""

from landonce.plans.appends_sql import build_resolved_requests_cte
from landonce.plans.logs_sql import LOG_CTES

COPIED_ORDERS = "SELECT order_id, customer, amount, source FROM stored_orders"

DISTINCT_ORDERS = """
SELECT DISTINCT order_id, customer, amount + 0.0 AS amount, source FROM stored_orders"""

ROWS_PER_COMMIT = f"WITH {LOG_CTES} SELECT * FROM commit_rows"

ROUTED_EVENTS = """
SELECT if(event_type IS NULL, 'untyped', 'type_' || event_type) AS target_table,
    event_id, ts, user_id, event_type, value, props
FROM events"""

ORDERS_OF_BOTH_APPLICATIONS = """
SELECT 'history' AS app_id, order_id, customer, amount FROM stored_orders
UNION ALL SELECT 'direct', order_id, customer, amount FROM write_rows"""

CUSTOMER_TOTALS = """
SELECT customer, count(*) AS order_rows,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM stored_orders GROUP BY customer"""

_HAS_FULL_IDENTITY = (
    "app_id IS NOT NULL AND task IS NOT NULL AND txn_version IS NOT NULL"
)

IDENTITY_STATES = f"""{build_resolved_requests_cte(_HAS_FULL_IDENTITY)}
SELECT table_name, txn_app_id, max(txn_version) AS txn_version,
    count(*) FILTER (lands) AS appended_writes, count(*) FILTER (NOT lands) AS skipped_writes,
    sum(if(lands, row_count, 0))::BIGINT AS row_count
FROM resolved GROUP BY table_name, txn_app_id"""
