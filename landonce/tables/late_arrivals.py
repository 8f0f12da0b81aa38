"""Report late rows: those that arrived after a higher id was committed for their key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.operators.joins import join_lookup
from landonce.reporting import log_findings
from landonce.tables.table import PendingWrite

LATE = "late"


def report_late_arrivals(
    write: PendingWrite,
    incoming: DataFrame,
    processed: DataFrame,
    keys: Sequence[str],
    id_column: str,
) -> None:
    """Stage and log a report of `incoming` rows whose key has a higher id in `processed`."""
    min_incoming_id = incoming.agg(F.min(id_column)).first()[0]
    if min_incoming_id is None:
        return
    processed_above_min = processed.filter(F.col(id_column) > min_incoming_id)
    max_processed_ids = processed_above_min.groupBy(*keys).agg(
        F.max(id_column).alias("handled_id")
    )
    late_rows = join_lookup(
        incoming.select(id_column, *keys), max_processed_ids, keys, "inner"
    )
    late_rows = late_rows.filter(F.col(id_column) < F.col("handled_id"))
    if not late_rows.isEmpty():
        write.stage({LATE: late_rows})
        log_findings(
            write.staged(LATE), "ids arrived after higher ones", write.folder(LATE)
        )
