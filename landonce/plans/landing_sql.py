"""DuckDB reference queries that the tests compare with the `landing` jobs.

SQL cannot read archives, so jobs that unpack them are tested against a sequential model instead.
"""

_CURRENT_ARCHIVES_CTE = """
WITH archives AS (
    SELECT *, string_split(path, '/')[-1] AS zip_name,
        count(*) OVER (PARTITION BY path) AS delivery_count,
        min(delivery_id) OVER (PARTITION BY path) AS first_delivery_id
    FROM landing_files WHERE ends_with(path, '.zip')
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY path))"""

CURRENT_ARCHIVES = f"""{_CURRENT_ARCHIVES_CTE}
SELECT path, zip_name, delivery_count, delivery_id, modification_time, length FROM archives"""

NAME_COLLISIONS = f"""{_CURRENT_ARCHIVES_CTE}
SELECT path, zip_name, count(*) OVER alike AS path_count,
    count(DISTINCT content) OVER alike AS content_count,
    arg_min(path, first_delivery_id) OVER alike AS first_path
FROM archives WINDOW alike AS (PARTITION BY zip_name) QUALIFY path_count > 1"""
