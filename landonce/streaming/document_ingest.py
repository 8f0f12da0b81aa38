"""Streams JSON files into a table with an explicit record schema, deduplicating by file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landonce.cluster.scratch import materialize
from landonce.operators.joins import semi_join_unselective
from landonce.reporting import log_findings
from landonce.sources.documents import parse_documents
from landonce.sources.json_values import build_converter
from landonce.streaming.id_order import run_in_id_order
from landonce.streaming.runner import RunResult
from landonce.tables.late_arrivals import report_late_arrivals
from landonce.tables.table import Table
from landonce.tables.writer import OUTCOMES, IdempotentWriter

# Report of the documents that fail schema validation, each with its validation result.
INCOMPATIBLE = "unfit"


def document_table(spark: SparkSession, path: str, record_schema: StructType) -> Table:
    """Returns the target table of `ingest_documents`: document id, position and record fields."""
    build_converter(record_schema)
    position_fields = StructType.fromDDL("document_id BIGINT, record_no BIGINT")
    return Table(spark, path, StructType([*position_fields, *record_schema]))


def ingest_documents(
    documents: DataFrame,
    table: Table,
    checkpoint: str,
    record_schema: StructType,
    app_id: str = "json-ingest",
    max_documents_per_commit: int | None = None,
) -> RunResult:
    """Ingests new documents from a stream of (document_id, file_name, payload), then stops.

    For each file name, the first document that matches the schema is ingested, even if it has no
    records, and later ones are skipped. Incompatible documents are reported and do not fail the run.
    """
    writer = IdempotentWriter(app_id, once=True)

    def process_batch(batch: DataFrame, query_id: str, batch_id: int) -> None:
        write = table.begin()
        if table.has_reached(query_id, batch_id):
            return
        parsed = materialize(parse_documents(batch, record_schema))
        candidates = parsed.filter("verdict = 'ok'").selectExpr(
            "document_id", "file_name", "record_count AS row_count"
        )

        def get_rows(accepted: DataFrame) -> DataFrame:
            return (
                semi_join_unselective(
                    parsed.filter("record_count > 0"), accepted, ["document_id"]
                )
                .selectExpr("document_id", "posexplode(records) AS (place, record)")
                .selectExpr("document_id", "place + 1L AS record_no", "record.*")
            )

        if table.holds(OUTCOMES):
            report_late_arrivals(
                write,
                candidates,
                table.read_dataset(OUTCOMES),
                ["file_name"],
                "document_id",
            )
        writer.stage_tasks(
            candidates, get_rows, write, batch_id, ["file_name"], attempt="document_id"
        )
        write.stage(
            {
                INCOMPATIBLE: parsed.filter("verdict != 'ok'").select(
                    "document_id", "file_name", "verdict"
                )
            }
        )
        log_findings(
            write.staged(INCOMPATIBLE),
            "documents do not fit the schema",
            write.folder(INCOMPATIBLE),
        )
        write.commit(query_id, batch_id)

    documents = documents.select("document_id", "file_name", "payload")
    return run_in_id_order(
        documents, "document_id", process_batch, checkpoint, max_documents_per_commit
    )
