"""Repair stream copies that lag behind their origin table or contain duplicates of its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.operators.joins import join_lookup, join_materialized_lookup
from landonce.operators.lineage import resolve_copy_lineage
from landonce.operators.multisets import count_occurrences_per_side
from landonce.operators.snapshots import FILE_KEYS, get_file_states
from landonce.reporting import log_findings
from landonce.tables.table import Table

# Report listing each copy that cannot be repaired, with the reason.
SKIPPED_COPIES = "left_alone"


def resync_copies(
    tables: DataFrame, log_files: DataFrame, data_files: DataFrame, target: Table
) -> DataFrame:
    """Rebuild each copy in the new table `target` from the root table of its lineage.

    Return the rows whose count changed, with `table_name`, `origin`, `copies_before` and
    `copies_after`. A copy is skipped and reported if its lineage contains a cycle or an unlisted
    table, or if a live file of its origin is missing. The input tables are not modified.

    Copies are first matched to their origin's file names. Records are joined last, by file, so an
    origin that is large or has many copies is spread over as many tasks as it has files.
    """
    write = target.begin()
    if target.commits():
        raise FileExistsError(f"{target.path} holds a table already")
    live = materialize(get_file_states(log_files).filter("live").select(*FILE_KEYS))
    copies = materialize(
        _with_skip_reason(tables, live.join(data_files, FILE_KEYS, "left_anti"))
    )
    write.stage({SKIPPED_COPIES: copies.filter("reason IS NOT NULL")})
    log_findings(
        write.staged(SKIPPED_COPIES),
        "copies were left alone",
        write.folder(SKIPPED_COPIES),
    )

    repairable = copies.filter("reason IS NULL").select("table_name", "origin")

    def get_table_rows(column: str) -> DataFrame:
        """Join each repairable copy to the rows of the table named in `column`."""
        keys = [column, "file_name"]
        matched = materialize(
            join_materialized_lookup(live.toDF(*keys), repairable, [column], "inner")
        )
        stored_files = data_files.withColumnRenamed("table_name", column)
        with_records = join_materialized_lookup(stored_files, matched, keys, "inner")
        return with_records.select("table_name", "origin", F.inline("records"))

    write.stage_rows(get_table_rows("origin"))
    write.commit()
    old_rows = get_table_rows("table_name")
    counts = count_occurrences_per_side(
        old_rows, target.read(), "copies_before", "copies_after"
    )
    return counts.filter("copies_before != copies_after")


def _with_skip_reason(tables: DataFrame, missing_files: DataFrame) -> DataFrame:
    """Return each copy with its `origin` and the `reason` it cannot be repaired, if any."""
    origins = (
        tables.selectExpr("table_name AS origin", "false AS damaged")
        .union(missing_files.selectExpr("table_name", "true"))
        .groupBy("origin")
        .agg(F.max("damaged").alias("damaged"))
    )
    copies = resolve_copy_lineage(tables).filter("NOT depth <=> 0")
    return join_lookup(copies, origins, ["origin"]).selectExpr(
        "table_name",
        "origin",
        """CASE WHEN origin IS NULL THEN 'cycle'
                WHEN damaged IS NULL THEN 'unlisted_origin'
                WHEN damaged THEN 'missing_origin_file' END AS reason""",
    )
