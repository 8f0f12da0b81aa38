"""Reads the JSON commit logs that transactional table formats store alongside their data files.

The input has one row per file in a log folder: table_name, file_name and content. A commit file is
named with its 20-digit version followed by `.json`. Each line is one JSON object, and an action is
a top-level key whose value is an object. Missing fields and type mismatches are read as null. A
line that is neither blank nor exactly one object is malformed and yields no actions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.tasks import spread
from landonce.functions.json_text import is_json_object, json_string, parse_json_object

# The log folder name and action fields, as defined by the open Delta Lake protocol.
LOG_FOLDER = "_delta_log"
_ACTION_FIELDS = {
    "txn": "appId: VARIANT, version: BIGINT, lastUpdated: BIGINT",
    "add": "path: VARIANT, dataChange: BOOLEAN, stats: VARIANT",
    "remove": "path: VARIANT",
}


def read_log_folders(
    spark: SparkSession, lake_path: str, table_glob: str = "*"
) -> DataFrame:
    """Read the JSON log files of the tables directly under `lake_path`, one row per file.

    `table_glob` matches the table folder names. Spark lists and reads the files in parallel. Its
    reader skips zero-byte files, so they are added from its listing with a null modification time.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
    raw_files = reader.load(f"{files.escape_glob(lake_path)}/{table_glob}/{LOG_FOLDER}")
    name_exprs = (
        "split_part(path, '/', -3) AS table_name",
        "split_part(path, '/', -1) AS file_name",
    )
    non_empty_files = raw_files.selectExpr(
        *name_exprs,
        "modificationTime AS modification_time",
        "CAST(content AS STRING) AS content",
    )
    all_files = files.get_input_paths(raw_files).selectExpr(
        *name_exprs, "'' AS content"
    )
    empty_files = all_files.join(
        non_empty_files, ["table_name", "file_name"], "left_anti"
    )
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True)


def read_checkpoint_identities(
    spark: SparkSession, lake_path: str, table_glob: str
) -> DataFrame | None:
    """Read transaction identifiers from Parquet checkpoints, which survive commit log cleanup."""
    pattern = f"{table_glob}/{LOG_FOLDER}/*.checkpoint*.parquet"
    if not files.count_glob_matches(spark, lake_path, pattern):
        return None
    reader = spark.read.schema("txn STRUCT<appId: STRING, version: BIGINT>")
    return reader.parquet(f"{files.escape_glob(lake_path)}/{pattern}").select(
        files.decode_uri(F.expr("split_part(_metadata.file_path, '/', -3)")).alias(
            "table_name"
        ),
        F.expr("txn.appId AS txn_app_id"),
        F.expr("txn.version AS txn_version"),
    )


def commit_version() -> Column:
    """Extract the commit version from `file_name`; null for checksums, temporary files, etc."""
    return F.regexp_extract("file_name", r"\A([0-9]{20})\.json\z", 1).try_cast("long")


def get_commit_files(log_files: DataFrame) -> DataFrame:
    """Filter the log files to commits, returning table_name, table_version and content."""
    commits = log_files.select(
        "table_name", commit_version().alias("table_version"), "content"
    )
    return commits.filter("table_version IS NOT NULL")


def malformed_line_count() -> Column:
    """Count the malformed lines in `content`."""
    lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_size(
        F.filter(lines, lambda line: line.rlike(r"[^ \t]") & ~is_json_object(line))
    )


def parse_log_actions(log_files: DataFrame, *actions: str) -> DataFrame:
    """Explode `content` to one row per line, with `line_no` and a struct per requested action.

        txn     app_id, version, last_updated_ms
        add     path, data_change, record_count
        remove  path

    A struct is null if the line does not contain that action. Every file yields at least one row.
    """
    passthrough_cols = [name for name in log_files.columns if name != "content"]
    schema = ", ".join(
        f"`{action}` STRUCT<{_ACTION_FIELDS[action]}>" for action in actions
    )
    line = F.col("line")
    # Only parse lines that contain an action key, or a Unicode escape that could encode one.
    may_contain_action = line.contains("\\u")
    for action in actions:
        may_contain_action |= line.contains(f'"{action}"')
    parsed = F.when(may_contain_action, parse_json_object(line, schema))
    return (
        spread(log_files)
        # A trailing carriage return is harmless because JSON treats it as whitespace.
        .select(
            *passthrough_cols,
            F.posexplode(F.split("content", "\n")).alias("position", "line"),
        )
        # Parse inside a generator so each line is parsed once, however many filters use the result.
        .select(*passthrough_cols, "position", F.inline_outer(F.array(parsed))).select(
            *passthrough_cols,
            F.expr("position + 1L AS line_no"),
            *(
                F.when(F.isnotnull(action), _build_action_struct(action)).alias(action)
                for action in actions
            ),
        )
    )


def _build_action_struct(action: str) -> Column:
    if action == "txn":
        return F.struct(
            json_string(F.col("txn.appId")).alias("app_id"),
            F.expr("txn.version AS version"),
            F.expr("txn.lastUpdated AS last_updated_ms"),
        )
    path = json_string(F.col(f"{action}.path")).alias("path")
    if action == "remove":
        return F.struct(path)
    stats = parse_json_object(json_string(F.col("add.stats")), "numRecords BIGINT")
    return F.struct(
        path,
        F.col("add.dataChange").alias("data_change"),
        stats["numRecords"].alias("record_count"),
    )
