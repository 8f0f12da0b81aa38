"""Computes the ingestion outcome of every archive delivery in one batch.

A path can be delivered many times. Its deliveries are attempted in `delivery_id` order until one
completes, and later ones are ignored. An attempt processes members in name order and fails at the
first invalid one. Although the rule is sequential, it reduces to one minimum per path, so it needs
only a partial aggregate and a join, regardless of how many deliveries a path has.

`entries` is always the output of `unpack_archives`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.functions.paths import is_archive
from landonce.operators.joins import (
    join_lookup,
    join_salted,
    semi_join_selective,
    semi_join_unselective,
)
from landonce.operators.running import with_row_number
from landonce.sources.archives import (
    DELIVERY_KEYS,
    IS_VALID_ARCHIVE,
    summarize_archives,
)


def first_delivery_ids(landing_files: DataFrame) -> DataFrame:
    """Return the first delivery ID for each archive path."""
    archives = landing_files.filter(is_archive())
    return (
        archives.groupBy("path")
        .agg(F.min("delivery_id").alias("delivery_id"))
        .drop("path")
    )


def last_delivery_ids(landing_files: DataFrame) -> DataFrame:
    """Return the latest delivery ID for each archive path (the landing folder's current state)."""
    archives = landing_files.filter(is_archive())
    return (
        archives.groupBy("path")
        .agg(F.max("delivery_id").alias("delivery_id"))
        .drop("path")
    )


def select_deliveries(deliveries: DataFrame, delivery_ids: DataFrame) -> DataFrame:
    """Filter a batch or stream to the IDs from `first_delivery_ids` or `last_delivery_ids`."""
    return semi_join_unselective(deliveries, delivery_ids, ["delivery_id"])


def find_redelivered_archives(landing_files: DataFrame) -> DataFrame:
    """Return all deliveries of archive paths that were delivered more than once.

    Detection uses only paths and IDs, so the content of other archives is not shuffled.
    """
    archive_keys = landing_files.filter(is_archive()).select(*DELIVERY_KEYS)
    redelivered = materialize(archive_keys.groupBy("path").count().filter("count > 1"))
    ids = join_salted(archive_keys, redelivered, ["path"], "count", "left_semi").select(
        "delivery_id"
    )
    return semi_join_selective(landing_files, materialize(ids))


def get_path_completions(
    entries: DataFrame, completed_paths: DataFrame | None = None
) -> DataFrame:
    """Return the `completed_by` delivery ID and `completed_earlier` flag for each completed path.

    `completed_paths` lists the paths that completed before any of these deliveries.
    """
    completions = entries.filter(IS_VALID_ARCHIVE).selectExpr(
        *DELIVERY_KEYS, "false AS earlier"
    )
    if completed_paths is not None:
        prior_completions = completed_paths.selectExpr("path", "true AS earlier")
        completions = completions.unionByName(
            prior_completions, allowMissingColumns=True
        )
    return completions.groupBy("path").agg(
        F.expr("min(delivery_id) AS completed_by"),
        F.expr("max(earlier) AS completed_earlier"),
    )


def mark_ignored(df: DataFrame, completions: DataFrame | None) -> DataFrame:
    """Add an `ignored` flag for rows delivered after their path had completed.

    If `completions` is None, no delivery is ignored.
    """
    if completions is None:
        return df.selectExpr("*", "false AS ignored")
    return join_lookup(df, completions, ["path"]).selectExpr(
        "* EXCEPT (completed_by, completed_earlier)",
        "coalesce(completed_earlier OR delivery_id > completed_by, false) AS ignored",
    )


def drop_ignored(df: DataFrame, completions: DataFrame | None) -> DataFrame:
    """Drop rows that belong to ignored deliveries."""
    return mark_ignored(df, completions).filter("NOT ignored").drop("ignored")


def get_delivery_outcomes(
    entries: DataFrame, completions: DataFrame | None
) -> DataFrame:
    """Return each archive's summary with its `status`: 'ignored', 'completed' or 'failed'."""
    return mark_ignored(summarize_archives(entries), completions).selectExpr(
        "* EXCEPT (ignored)",
        "CASE WHEN ignored THEN 'ignored' WHEN passes THEN 'completed' ELSE 'failed' END AS status",
    )


def get_delivery_status(landing_files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the status, attempt number and failing member of every delivered file.

    Non-archive files are marked 'filtered'. Only the summary rows in `entries` are read.
    """
    outcomes = get_delivery_outcomes(entries, get_path_completions(entries)).select(
        *DELIVERY_KEYS, "status", "first_bad_member", "leading_members"
    )
    # Ignored deliveries sort after all attempts for their path, so attempt numbers are unaffected.
    numbered = with_row_number(
        outcomes, ["path"], ["delivery_id"], "delivery_no", costly=True
    )
    archives = numbered.selectExpr(
        *DELIVERY_KEYS,
        "status",
        "if(status = 'ignored', NULL, delivery_no) AS try_no",
        "if(status = 'ignored', NULL, first_bad_member) AS failed_member",
        "if(status = 'ignored', 0, leading_members) AS members_passed",
    )
    non_archives = landing_files.filter(~is_archive()).selectExpr(
        *DELIVERY_KEYS, "'filtered' AS status", "0L AS members_passed"
    )
    return archives.unionByName(non_archives, allowMissingColumns=True)


def find_stuck_archives(entries: DataFrame) -> DataFrame:
    """Return the paths whose deliveries all fail, with details of the latest failure.

    `members_waiting` counts the valid members after the first invalid one. That count and
    `bad_members` are null if the latest delivery is unreadable.
    """
    last_failure_expr = """max_by(struct(
        first_bad_member AS failed_member,
        split_part(reason, ':', 1) AS problem,
        bad_members,
        good_members - leading_members AS members_waiting), delivery_id) AS last_failure"""
    return (
        summarize_archives(entries)
        .groupBy("path")
        .agg(
            F.expr("max(passes) AS completes"),
            F.expr("count(*) AS failed_tries"),
            F.expr("max(delivery_id) AS last_delivery_id"),
            F.expr(last_failure_expr),
        )
        .filter("NOT completes")
        .select("path", "failed_tries", "last_delivery_id", "last_failure.*")
    )
