"""Resolves lineage chains in which each table references the single table it was copied from.

Uses pointer doubling: after iteration k, `ahead` points to the ancestor 2^k hops upstream, so a
chain of length n takes log n iterations. Counts propagate along the same pointers, and (table,
ancestor) pairs are never enumerated. A table leaves the working set once its chain is resolved and
no other table points to it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.operators.joins import join_lookup, join_salted

_UNRESOLVED_FILTER = "ahead IS NOT NULL OR pointed_at"


def resolve_copy_lineage(tables: DataFrame) -> DataFrame:
    """Compute `origin`, `depth` and `downstream_count` for each (table_name, copy_of) row.

    A chain ends at a table with no `copy_of` or at a name missing from `tables`. A chain that leads
    into a cycle has null origin and depth. `downstream_count` is the number of other tables whose
    chain passes through the table.
    """
    # `reach` counts the tables fewer than `hops` steps downstream; `least` is the minimum name among
    # those fewer than `hops` steps upstream. Both include the table itself.
    state = tables.selectExpr(
        "table_name",
        "copy_of AS ahead",
        "if(copy_of IS NULL, table_name, NULL) AS origin",
        "if(copy_of IS NULL, 0L, NULL) AS depth",
        "1L AS reach",
        "table_name AS least",
    )
    resolved_dfs, hops, prev_num_targets = [], 1, None
    while True:
        state = materialize(_pointer_jump_step(state, hops))
        active = state.filter("ahead IS NOT NULL")
        num_targets, relabelled = active.selectExpr(
            "count(DISTINCT ahead)", "max(relabelled)"
        ).first()
        # Once the target set stops shrinking, it contains exactly the tables on cycles.
        if num_targets == 0 or (num_targets == prev_num_targets and not relabelled):
            break
        resolved_dfs.append(state.filter(f"NOT ({_UNRESOLVED_FILTER})"))
        state = state.filter(_UNRESOLVED_FILTER)
        hops = 2 * hops
        prev_num_targets = num_targets

    acyclic = reduce(
        DataFrame.union, resolved_dfs, state.filter("ahead IS NULL")
    ).selectExpr("table_name", "origin", "depth", "reach - 1 AS downstream_count")
    # A table whose chain leads into a cycle is downstream of every table on that cycle.
    component_sizes = active.groupBy("cycle").agg(F.count("*").alias("basin"))
    cyclic = join_lookup(active, component_sizes, ["cycle"]).selectExpr(
        "table_name",
        "origin",
        "depth",
        "if(pointed_at, basin, reach) - 1 AS downstream_count",
    )
    return acyclic.union(cyclic)


def _pointer_jump_step(state: DataFrame, hops: int) -> DataFrame:
    """Run one pointer-doubling iteration, extending each table's state from `hops` to `2 * hops`."""
    active = state.filter("ahead IS NOT NULL")
    ancestors = state.selectExpr(
        "table_name AS ahead", "struct(ahead, origin, depth, least) AS next"
    )
    # All copies converge on their origin, making it a hot key, so count them to salt the join.
    targets = active.groupBy("ahead").agg(
        F.expr("sum(reach) AS arriving"), F.expr("count(*) AS n")
    )
    targets = materialize(targets.join(ancestors, "ahead", "left"))
    joined = join_salted(active, targets.drop("arriving"), ["ahead"], "n")
    return (
        joined.unionByName(state.filter("ahead IS NULL"), allowMissingColumns=True)
        .join(
            targets.selectExpr("ahead AS table_name", "arriving"), "table_name", "left"
        )
        .selectExpr(
            "table_name",
            "next.ahead AS ahead",
            "if(next IS NULL, coalesce(ahead, origin), next.origin) AS origin",
            f"coalesce(depth, {hops} + if(next IS NULL, 0, next.depth)) AS depth",
            "reach + zeroifnull(arriving) AS reach",
            "least(least, next.least) AS least",
            "next.least < least AS relabelled",
            "next.least AS cycle",
            "arriving IS NOT NULL AS pointed_at",
        )
    )
