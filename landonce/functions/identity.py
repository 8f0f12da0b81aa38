"""Write identities: the keys a table uses to track each writer's tasks for idempotent writes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_identity(app_id: Column, *task_parts: Column | str) -> Column:
    """Concatenate the application ID and non-null task parts, separated by slashes."""
    return F.concat_ws("/", app_id, *task_parts)
