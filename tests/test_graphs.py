"""Test connected components and copy lineage on long chains, cycles and random graphs."""

import random
from itertools import pairwise

import pytest

from landonce.operators.components import connected_components
from landonce.operators.lineage import resolve_copy_lineage
from landonce.settings import BLOCK_ROWS_KEY
from tests.support import assert_rows


def compute_expected_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def compute_expected_lineage(source_by_table):
    chains = {}
    for table in source_by_table:
        chain = chains[table] = [table]
        while (
            source := source_by_table.get(chain[-1])
        ) is not None and source not in chain:
            chain.append(source)
    for table, chain in chains.items():
        has_root = source_by_table.get(chain[-1]) is None
        downstream_count = sum(
            table in other_chain[1:] for other_chain in chains.values()
        )
        yield table, chain[-1] if has_root else None, (
            len(chain) - 1 if has_root else None
        ), downstream_count


@pytest.mark.parametrize("edges_per_task", [150, 50_000])
def test_connected_components_match_reference(spark, settings, edges_per_task):
    settings(BLOCK_ROWS_KEY, str(edges_per_task))
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(400), 400)),
        *pairwise(range(1000, 1300)),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (9999, 9999),
    ]
    edges = [(str(src), str(dst)) for src, dst in edges]
    components_df = connected_components(spark.createDataFrame(edges * 2))
    assert_rows(components_df, compute_expected_components(edges))


@pytest.mark.parametrize("seed", range(3))
def test_copy_lineage_matches_reference(spark, seed):
    rng = random.Random(seed)
    names = [f"t{n}" for n in rng.sample(range(1000), 200)]
    chain = names[:35]
    cycle = names[35 : 35 + 1 + 8 * seed]
    other_names = names[60:]
    source_by_table = {
        **dict(pairwise([*chain, None])),
        **dict(pairwise([*cycle, cycle[0]])),
    }
    source_by_table.update({name: rng.choice([None, *names]) for name in other_names})
    tables_df = spark.createDataFrame(
        list(source_by_table.items()), "table_name STRING, copy_of STRING"
    )
    assert_rows(
        resolve_copy_lineage(tables_df), compute_expected_lineage(source_by_table)
    )
