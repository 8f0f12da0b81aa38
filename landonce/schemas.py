"""Explicit schema definitions. This library never uses schema inference."""

from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer", StringType()),
        StructField("amount", DoubleType()),
    ]
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)

# The order schema extended with optional fields that some senders populate.
DETAILED_ORDER_SCHEMA = (
    StructType(list(ORDER_SCHEMA))
    .add("gift", "boolean")
    .add("discount", "float")
    .add("tags", ArrayType(StringType()))
    .add("shipping", StructType().add("amount", "double").add("zone", "integer"))
)

# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)

INPUT_TABLES = {
    "landing_files": """
        delivery_id BIGINT, path STRING, modification_time TIMESTAMP, length BIGINT,
        content BINARY""",
    "order_documents": "document_id BIGINT, file_name STRING, payload BINARY",
    "stored_orders": "order_id STRING, customer STRING, amount DOUBLE, source STRING",
    "write_requests": """
        request_id BIGINT, table_name STRING, app_id STRING, task STRING, txn_version BIGINT,
        requested_at TIMESTAMP,
        declared_columns ARRAY<STRUCT<column_name: STRING, data_type: STRING>>""",
    "write_rows": "request_id BIGINT, order_id STRING, customer STRING, amount DOUBLE",
    "lake_tables": "table_name STRING, copy_of STRING",
    "log_files": "table_name STRING, file_name STRING, modification_time TIMESTAMP, content STRING",
    "data_files": """
        table_name STRING, file_name STRING, modification_time TIMESTAMP, length BIGINT,
        records ARRAY<STRUCT<order_id: STRING, customer: STRING, amount: DOUBLE>>""",
    "stream_runs": """
        run_id STRING, query_id STRING, table_name STRING, started_at TIMESTAMP,
        ended_at TIMESTAMP, error_text STRING""",
    "checkpoint_files": """
        query_id STRING, table_name STRING, file_name STRING, modification_time TIMESTAMP""",
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING""",
}


def with_source(record_schema: StructType) -> StructType:
    """Return an ingested table's schema: the record fields plus a source file column."""
    return StructType([*record_schema.fields, StructField("source", StringType())])
