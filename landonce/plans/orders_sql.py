"""DuckDB reference queries that the tests compare with the `orders` jobs."""

RANKED_LISTING = """
SELECT rank() OVER (ORDER BY source NULLS FIRST, order_id NULLS FIRST) AS sort_rank, *
FROM stored_orders ORDER BY sort_rank"""

DUPLICATE_ROWS = """
SELECT order_id, customer, amount + 0.0 AS amount, source, count(*) AS copies
FROM stored_orders GROUP BY ALL HAVING copies > 1"""

DUPLICATE_KEYS = """
SELECT order_id, count(*) AS copies, count(DISTINCT [source]) AS source_count,
    count(DISTINCT (customer, amount)) AS variant_count,
    CASE WHEN variant_count > 1 THEN 'conflict' WHEN source_count > 1 THEN 'resent'
        ELSE 'repeated' END AS kind
FROM stored_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING copies > 1"""

CUSTOMER_OVERCOUNT = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer, amount, source) > 1 AS surplus
    FROM stored_orders)
SELECT customer, count(*) AS stored_rows, count(*) FILTER (surplus) AS surplus_rows,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS stored_amount,
    coalesce(sum(amount) FILTER (isfinite(amount) AND surplus), 0) AS surplus_amount
FROM marked GROUP BY customer HAVING surplus_rows > 0"""

_REPLAY_FACTORS_CTE = """
WITH counted AS (SELECT *, count(*) AS copies FROM stored_orders GROUP BY ALL),
sources AS (
    SELECT source, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
        list_reduce(list(copies), lambda a, b: gcd(a, b)) AS replay_factor
    FROM counted WHERE source IS NOT NULL GROUP BY source)"""

REPLAYED_SOURCES = f"""{_REPLAY_FACTORS_CTE}
SELECT *, stored_rows - stored_rows // replay_factor AS replay_rows,
    stored_rows - replay_rows - distinct_rows AS own_repeats
FROM sources WHERE stored_rows > distinct_rows"""

REPAIRED_ORDERS = f"""{_REPLAY_FACTORS_CTE}
SELECT order_id, customer, amount, source FROM (
    SELECT *, unnest(range(copies // coalesce(replay_factor, 1)))
    FROM counted LEFT JOIN sources USING (source))"""

OVERLAPPING_SOURCES = """
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, source FROM stored_orders WHERE order_id != '' AND source NOT NULL),
links AS (
    SELECT DISTINCT a.source, b.source AS other
    FROM held a JOIN held b USING (order_id) WHERE a.source != b.source),
reaches(source, other) AS (
    SELECT source, source FROM links GROUP BY source HAVING source < min(other)
    UNION
    SELECT r.source, l.other FROM reaches r JOIN links l ON l.source = r.other)
SELECT *, count(*) OVER (PARTITION BY group_source) AS group_size
FROM (SELECT other AS source, min(reaches.source) AS group_source FROM reaches GROUP BY other)"""
