"""Resolves a history of append requests in one batch and diagnoses idempotency failures.

A request specifies a table and, optionally, an identity and a version. It is skipped if an earlier
request with that table and identity had an equal or higher version. A skipped version never raises
the high-water mark, so a running maximum over all requests replaces sequential evaluation.

`requests` has request_id (the arrival order), table_name, app_id, task and txn_version. `rows` has
request_id and the data columns. `resolved` is the output of `resolve_requests`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.cluster.tasks import spread
from landonce.functions.hashing import multiset_digest, row_digest
from landonce.functions.identity import build_identity
from landonce.operators.joins import join_lookup, join_salted
from landonce.operators.running import with_preceding_aggregates

IDENTITY_KEYS = ["table_name", "txn_app_id"]
IS_ACCEPTED = "outcome IN ('unguarded', 'append')"


def with_identity(requests: DataFrame) -> DataFrame:
    """Add `txn_app_id`, which is null unless the request has both an app_id and a version."""
    has_identity = F.expr("app_id IS NOT NULL AND txn_version IS NOT NULL")
    return requests.withColumn(
        "txn_app_id", F.when(has_identity, build_identity(F.col("app_id"), "task"))
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add `txn_app_id`, `high_mark` (the identity's highest earlier version) and `outcome`.

    The outcome is 'unguarded' (no identity, so it is always written), 'append', 'replay' (the same
    version again, usually harmless) or 'stale' (a lower version, whose rows are dropped).
    """
    # Put each request without an identity in its own group.
    keyed = with_identity(requests).selectExpr(
        "*", "if(txn_app_id IS NULL, request_id, NULL) AS _alone"
    )
    with_marks = with_preceding_aggregates(
        keyed,
        [*IDENTITY_KEYS, "_alone"],
        ["request_id"],
        high_mark=("max", F.col("txn_version")),
    )
    return with_marks.drop("_alone").selectExpr(
        "*",
        """CASE WHEN txn_app_id IS NULL THEN 'unguarded'
                WHEN high_mark = txn_version THEN 'replay'
                WHEN high_mark > txn_version THEN 'stale'
                ELSE 'append' END AS outcome""",
    )


def with_row_count(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `row_count`, the number of rows submitted with each request."""
    counts = rows.groupBy("request_id").agg(F.count("*").alias("row_count"))
    return requests.join(counts, "request_id", "left").fillna({"row_count": 0})


def find_lost_rows(resolved: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows of skipped requests that no accepted request wrote to the same table."""
    columns = [name for name in rows.columns if name != "request_id"]
    row_keys = ["table_name", *columns]
    requests = with_row_count(
        resolved.select("request_id", "table_name", "outcome"), rows
    )
    submitted = join_salted(rows, materialize(requests), ["request_id"], "row_count")
    lost = (
        submitted.groupBy(*row_keys)
        .agg(F.expr(f"max({IS_ACCEPTED}) AS kept"))
        .filter("NOT kept")
    )
    return join_lookup(
        submitted.filter(f"NOT {IS_ACCEPTED}"), lost, row_keys, "left_semi"
    ).select(
        "request_id",
        *row_keys,
        F.expr("if(outcome = 'replay', 'same_version', 'lower_version') AS cause"),
    )


def find_unstable_identities(resolved: DataFrame, rows: DataFrame) -> DataFrame:
    """Find accepted requests that wrote the same rows to a table as an earlier request.

    These are retries whose identity was missing or changed between attempts. Rows are compared
    using a SHA-256 digest of their multiset, so a request's rows are never collected.
    """
    columns = [name for name in rows.columns if name != "request_id"]
    digests = (
        spread(rows)
        .select("request_id", row_digest(rows, columns).alias("digest"))
        .groupBy("request_id")
        .agg(F.count("*").alias("row_count"), multiset_digest("digest").alias("digest"))
    )
    accepted = materialize(
        resolved.filter(IS_ACCEPTED)
        .select("request_id", *IDENTITY_KEYS)
        .join(digests, "request_id")
    )
    content_keys = ["table_name", "row_count", "digest"]
    originals = (
        accepted.groupBy(*content_keys)
        .agg(
            F.expr("min(request_id) AS first_request_id"),
            F.expr("min_by(txn_app_id, request_id) AS first_app_id"),
            F.expr("count(*) AS landings"),
        )
        .filter("landings > 1")
    )
    return (
        join_lookup(accepted, originals, content_keys, "inner")
        .filter("request_id > first_request_id")
        .selectExpr(
            "request_id",
            "table_name",
            "first_request_id",
            "row_count",
            """CASE WHEN txn_app_id = first_app_id THEN 'new_version'
                    WHEN txn_app_id != first_app_id THEN 'new_identity'
                    ELSE 'no_identity' END AS cause""",
        )
    )


def find_identity_collisions(requests: DataFrame) -> DataFrame:
    """Find (app_id, task) pairs that map to the same identity, e.g. ('a/b', 'c') and ('a', 'b/c').

    `suppressed_count` is the number of a pair's requests that were skipped only because of another
    pair's versions.
    """
    writer_keys = [*IDENTITY_KEYS, "app_id", "task"]
    guarded = with_identity(requests).filter("txn_app_id IS NOT NULL")
    collisions = (
        guarded.select(*writer_keys)
        .distinct()
        .groupBy(*IDENTITY_KEYS)
        .count()
        .filter("count > 1")
    )
    affected = materialize(
        join_lookup(
            guarded.select(*writer_keys, "request_id", "txn_version"),
            collisions,
            IDENTITY_KEYS,
            "left_semi",
        )
    )
    max_version = ("max", F.col("txn_version"))
    with_marks = with_preceding_aggregates(
        affected, IDENTITY_KEYS, ["request_id"], shared_mark=max_version
    )
    with_marks = with_preceding_aggregates(
        with_marks, writer_keys, ["request_id"], own_mark=max_version
    )
    return with_marks.groupBy("table_name", "app_id", "task", "txn_app_id").agg(
        F.expr("count(*) AS request_count"),
        F.expr(
            """count_if(shared_mark >= txn_version AND (own_mark IS NULL OR own_mark < txn_version))
               AS suppressed_count"""
        ),
    )


def find_version_resets(resolved: DataFrame, rows: DataFrame) -> DataFrame:
    """Find runs of skipped requests in which a writer's version fell below its high-water mark.

    The high-water mark changes with every append, so the requests that share one are exactly a run
    of consecutive skipped requests and the append, if any, that ends it.
    """
    skipped_filter = f"FILTER (WHERE NOT {IS_ACCEPTED})"
    return (
        with_row_count(resolved.filter("high_mark IS NOT NULL"), rows)
        .groupBy(*IDENTITY_KEYS, "high_mark")
        .agg(
            F.expr(f"min(request_id) {skipped_filter} AS first_request_id"),
            F.expr(f"max(request_id) {skipped_filter} AS last_request_id"),
            F.expr(f"count(*) {skipped_filter} AS request_count"),
            F.expr(f"sum(row_count) {skipped_filter} AS rows_dropped"),
            F.expr(f"max({IS_ACCEPTED}) AS recovered"),
            F.expr("max(outcome = 'stale') AS fell_back"),
        )
        .filter("fell_back")
        .select(
            "first_request_id",
            "last_request_id",
            *IDENTITY_KEYS,
            "high_mark",
            "request_count",
            "rows_dropped",
            "recovered",
        )
    )
