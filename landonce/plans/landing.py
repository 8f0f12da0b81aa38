"""Jobs that inspect delivered archives and documents without loading an order table."""

from pyspark.sql import DataFrame, SparkSession

from landonce.cluster.scratch import (
    materialize,
    new_scratch_path,
    materialize_to_folder,
)
from landonce.functions.paths import is_archive, source_name
from landonce.operators import deliveries, landing_audit
from landonce.reporting import log_findings
from landonce.schemas import ORDER_COLUMNS
from landonce.sources.archives import IS_SUMMARY, unpack_archives
from landonce.sources.documents import extract_document_fields, parse_documents
from landonce.sources.inputs import read_input


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zip files currently in the landing folder with their delivery counts."""
    return landing_audit.get_latest_archives(
        read_input(spark, data_dir, "landing_files")
    )


def archive_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives in different folders that share a base name."""
    return landing_audit.find_name_collisions(
        read_input(spark, data_dir, "landing_files")
    )


def zip_member_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every delivered archive into a members table and return the member metadata."""
    entries = unpack_archives(
        _read_archives(spark, data_dir), record_schema=None, with_payload=True
    )
    members = entries.filter("member_no > 0 OR problem IS NOT NULL").selectExpr(
        "* EXCEPT (record_count, is_leading, summary)", "sha2(payload, 256) AS sha256"
    )
    scratch_dir = new_scratch_path(spark, "members")
    materialized = materialize_to_folder(
        members.withColumn("source", source_name()), scratch_dir
    )
    unreadable_archives = materialized.filter(IS_SUMMARY).select(
        "delivery_id", "path", "detail"
    )
    log_findings(unreadable_archives, "archives are unreadable", scratch_dir)
    return materialized.filter("member_no > 0").select(
        "delivery_id", "member_name", "member_no", "source", "byte_count", "sha256"
    )


def archive_preflight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered archive would be ingested successfully."""
    return landing_audit.run_preflight_checks(
        unpack_archives(_read_archives(spark, data_dir), with_records=False)
    )


def zip_ingest_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest status of each delivered file and the failing member, if any."""
    entries = unpack_archives(_read_archives(spark, data_dir), with_records=False)
    summaries = materialize(entries.filter(IS_SUMMARY))
    return deliveries.get_delivery_status(
        read_input(spark, data_dir, "landing_files"), summaries
    )


def stuck_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed archives that senders never fixed and the files blocked in them."""
    entries = unpack_archives(_read_archives(spark, data_dir), with_records=False)
    return deliveries.find_stuck_archives(entries)


def resent_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order files that were re-sent under a different archive or member name."""
    entries = unpack_archives(
        _read_archives(spark, data_dir), with_records=False, with_payload=True
    )
    return landing_audit.find_resent_members(entries)


def member_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of uncompressed member size for tuning ingest memory and batch sizes."""
    entries = unpack_archives(_read_archives(spark, data_dir), record_schema=None)
    return landing_audit.member_size_percentiles(entries)


def lost_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose corrected contents are skipped by first-write-wins ingestion."""
    redelivered = deliveries.find_redelivered_archives(
        read_input(spark, data_dir, "landing_files")
    )
    return landing_audit.find_lost_corrections(
        materialize(unpack_archives(redelivered))
    )


def landing_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each current landing file with the stored orders to find missing or extra rows."""
    archives = _read_archives(spark, data_dir)
    latest_archives = deliveries.select_deliveries(
        archives, deliveries.last_delivery_ids(archives)
    )
    stored_orders = read_input(spark, data_dir, "stored_orders")
    return landing_audit.reconcile(
        materialize(unpack_archives(latest_archives)), stored_orders
    )


def json_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate each order document and count the records in the valid ones."""
    documents = read_input(spark, data_dir, "order_documents").select(
        "document_id", "payload"
    )
    return parse_documents(documents, with_records=False)


def json_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order documents into typed records, logging and skipping invalid documents."""
    parsed = parse_documents(read_input(spark, data_dir, "order_documents"))
    scratch_dir = new_scratch_path(spark, "documents")
    materialized = materialize_to_folder(parsed, scratch_dir)
    invalid_documents = materialized.filter("verdict != 'ok'").select(
        "document_id", "file_name", "verdict"
    )
    log_findings(invalid_documents, "documents are invalid", scratch_dir)
    return materialized.selectExpr(
        "*", "posexplode(records) AS (position, record)"
    ).selectExpr("document_id", "position + 1L AS record_no", "file_name", "record.*")


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types senders use, including those outside the order schema."""
    documents = read_input(spark, data_dir, "order_documents").select(
        "document_id", "payload"
    )
    return landing_audit.field_drift(extract_document_fields(documents), ORDER_COLUMNS)


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_files").filter(is_archive())
