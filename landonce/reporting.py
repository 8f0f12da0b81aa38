"""Logging helpers for audit findings that are stored in full in a table."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("landonce")

_MAX_EXAMPLES = 10


def log_findings(findings: DataFrame, message: str, findings_path: str) -> list[str]:
    """Log a warning with the first few findings, if any, and the path to the full list.

    Return the logged examples.
    """
    rows = findings.take(_MAX_EXAMPLES + 1)
    examples = [
        ", ".join(
            f"{name}={value!r}"
            for name, value in row.asDict().items()
            if value is not None
        )
        for row in rows[:_MAX_EXAMPLES]
    ]
    if examples:
        lines = [*examples, "and more"] if len(rows) > _MAX_EXAMPLES else examples
        log.warning(
            "%s (all are listed in %s):\n  %s",
            message,
            findings_path,
            "\n  ".join(lines),
        )
    return examples
