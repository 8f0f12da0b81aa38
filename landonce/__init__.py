"""Exactly-once table writes from at-least-once deliveries, on Spark."""

from landonce.operators.duplicates import duplicate_rows
from landonce.sources.landing_folder import LandingFolder
from landonce.streaming.archive_ingest import IngestPolicy, OnBadMember, ingest_archives
from landonce.streaming.copies import copy_stream, copy_table, follow_table
from landonce.streaming.document_ingest import document_table, ingest_documents
from landonce.streaming.fan_out import FanOut
from landonce.streaming.folder_ingest import BadArchiveError, ingest_folder
from landonce.streaming.runner import RunResult, run_available
from landonce.tables.compaction import compact
from landonce.tables.markers import DamagedTableError
from landonce.tables.native import NativeTable
from landonce.tables.open_table import OpenTable
from landonce.tables.schema_check import SchemaMismatchError
from landonce.tables.table import ConcurrentWriteError, Table, WriteResult
from landonce.tables.table_group import TableGroup
from landonce.tables.writer import IdempotentWriter

__all__ = [
    "BadArchiveError",
    "ConcurrentWriteError",
    "DamagedTableError",
    "FanOut",
    "IdempotentWriter",
    "IngestPolicy",
    "LandingFolder",
    "NativeTable",
    "OnBadMember",
    "OpenTable",
    "RunResult",
    "SchemaMismatchError",
    "Table",
    "TableGroup",
    "WriteResult",
    "compact",
    "copy_stream",
    "copy_table",
    "document_table",
    "duplicate_rows",
    "follow_table",
    "ingest_archives",
    "ingest_documents",
    "ingest_folder",
    "run_available",
]
