"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so documents are first split into segments at unique
lines, and identical segments are deduplicated into one sequence. The suffix array is built over
those sequences only. Suffixes that start with the same run of lines are adjacent, in an interval of
high longest common prefix (LCP) values, and all but the earliest in each interval are duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
)
from landonce.llm.suffix_array import build_suffix_array
from landonce.operators.joins import join_salted, join_materialized_lookup
from landonce.operators.running import with_preceding_aggregates


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove every run of at least `min_lines` lines that has an earlier occurrence.

    An occurrence is earlier if it is in an earlier document or starts earlier in the same one.
    Lines are split on line feeds, trimmed of ASCII whitespace and compared by 128-bit digest. Blank
    lines neither count toward a run nor interrupt it, and are never removed.

    Returns `key`, `doc_id`, the remaining `text`, `n_lines` (before removal), `removed_lines`
    (zero-based) and `repeated_runs`: the `first_line` and `last_line` of every maximal run that
    also occurs elsewhere, including first occurrences. Null text becomes an empty string, which is
    one blank line. Rows with the same id and text count as one document, and each gets its result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    texts = select_keyed_texts(docs)
    segments = materialize(
        _find_repeated_segments(repartition_small_corpus(texts), min_lines)
    )
    sequences = materialize(
        segments.groupBy("content", "symbols")
        .agg(
            F.expr("min(struct(key, numbers[0] AS line)) AS origin"),
            F.expr("count(*) AS copies"),
        )
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    repeated_runs = materialize(_find_repeated_runs(sequences, min_lines))

    full_run_expr = "array(named_struct('offset', 0, 'length', size(numbers)))"
    segment_edits = join_salted(
        segments, repeated_runs, ["content"], "copies"
    ).selectExpr(
        "key",
        """if(origin = struct(key, numbers[0] AS line), transform(copied, n -> numbers[n]), numbers)
           AS removed""",
        f"""transform(if(copies > 1, {full_run_expr}, runs), run -> named_struct(
              'first_line', numbers[run.offset], 'last_line', numbers[run.offset + run.length - 1]))
            AS runs""",
    )
    doc_edits = segment_edits.groupBy("key").agg(
        F.expr("sort_array(flatten(collect_list(removed))) AS removed"),
        F.expr("sort_array(flatten(collect_list(runs))) AS runs"),
    )
    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return (
        join_materialized_lookup(texts, materialize(doc_edits), ["key"])
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "key",
            doc_id_from_key("key").alias("doc_id"),
            F.expr(
                rf"if(size(removed) > 0, array_join({retained_lines_expr}, '\n'), text) AS text"
            ),
            F.expr("bigint(size(lines)) AS n_lines"),
            F.expr("coalesce(removed, array()) AS removed_lines"),
            F.expr("coalesce(runs, array()) AS repeated_runs"),
        )
    )


def _find_repeated_segments(texts: DataFrame, min_lines: int) -> DataFrame:
    """Find each document's segments of repeated lines, as line `numbers` and ids (`symbols`)."""
    trimmed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, n: F.struct(
            n.alias("number"), F.btrim(line, F.lit(" \t\r\v\f")).alias("text")
        ),
    )
    non_blank_lines = F.posexplode(
        F.filter(trimmed_lines, lambda line: line["text"] != "")
    ).alias("place", "line")
    lines = materialize(
        texts.select("key", non_blank_lines).selectExpr(
            "key", "place", "line.number", "unhex(md5(line.text)) AS digest"
        )
    )
    duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        duplicate_digests.withColumn("symbol", F.monotonically_increasing_id())
    )
    return (
        join_salted(lines, line_ids, ["digest"], "count")
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(place, number, symbol))) AS lines"))
        .selectExpr("key", "posexplode(lines) AS (n, line)")
        .groupBy("key", F.expr("line.place - n"))
        .agg(F.expr("sort_array(collect_list(line)) AS lines"))
        .filter(F.size("lines") >= min_lines)
        .selectExpr("key", "lines.number AS numbers", "lines.symbol AS symbols")
        .withColumn("content", F.expr("unhex(md5(to_json(symbols)))"))
    )


def _find_repeated_runs(sequences: DataFrame, min_lines: int) -> DataFrame:
    """Find each sequence's maximal `runs` and the `copied` offsets to drop from its first copy."""
    suffixes = (
        build_suffix_array(sequences.select("sequence", "symbols"))
        .withColumn("length", F.greatest("lcp", "next_lcp"))
        .filter(F.col("length") >= min_lines)
    )
    interval_start = F.when(F.col("lcp") < min_lines, F.col("rank"))
    intervals = with_preceding_aggregates(
        suffixes, ["symbol"], ["rank"], even=True, opened=("max", interval_start)
    )
    occurrences = materialize(
        join_materialized_lookup(
            intervals, sequences.select("sequence", "origin"), ["sequence"]
        ).select(
            "sequence",
            "offset",
            "length",
            F.struct(
                "symbol", F.coalesce(interval_start, "opened").alias("rank")
            ).alias("interval"),
            F.struct("origin", "offset").alias("place"),
        )
    )
    first_occurrences = occurrences.groupBy("interval").agg(
        F.expr("min(place) AS earliest"), F.expr("count(*) AS n")
    )

    # A run is not maximal if it is a suffix of the run that starts one line earlier.
    run_end = F.col("offset") + F.col("length")
    is_maximal = ~run_end.eqNullSafe(
        F.lag(run_end).over(Window.partitionBy("sequence").orderBy("offset"))
    )
    duplicate_offsets_expr = (
        f"if(place > earliest, sequence(offset, offset + {min_lines - 1}), NULL)"
    )
    sequence_runs = (
        join_salted(occurrences, materialize(first_occurrences), ["interval"], "n")
        .withColumn("maximal", is_maximal)
        .groupBy("sequence")
        .agg(
            F.expr(
                f"array_distinct(flatten(collect_list({duplicate_offsets_expr}))) AS copied"
            ),
            F.expr("collect_list(if(maximal, struct(offset, length), NULL)) AS runs"),
        )
    )
    return (
        sequences.join(sequence_runs, "sequence", "left")
        .filter("copies > 1 OR runs IS NOT NULL")
        .select("content", "origin", "copies", "copied", "runs")
    )
