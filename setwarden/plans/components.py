"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.plans.checkpoints import (
    checkpoint,
    drop_scratch_table,
    write_scratch_table,
)
from setwarden.plans.joins import join_skewed

# Reusing a hash seed for a few iterations collapses stars and other compact subgraphs; reseeding
# then breaks up the long monotonic runs of hash values that it leaves in chains.
STEPS_PER_HASH = 3


def connected_components(edges: DataFrame, *scope_columns: str) -> DataFrame:
    """Label the nodes of an undirected graph so that connected nodes share a `component`.

    `edges` has the columns `a` and `b`, plus any `scope_columns` within which node ids are unique.
    The result has the scope columns, `node` and `component` (a representative node) for each node
    with a neighbour.

    Each iteration merges every node into its neighbour with the lowest hash. This shrinks the graph
    by a constant factor regardless of topology, so even a long chain converges quickly. A node's
    neighbours are only aggregated, never collected into a list.
    """
    edges = write_scratch_table(edges.select(*scope_columns, "a", "b").filter("a != b"))
    mappings = []
    while not edges.isEmpty():
        seed = len(mappings) // STEPS_PER_HASH
        mappings.append(
            checkpoint(_find_min_hash_neighbours(edges, scope_columns, seed))
        )
        contracted = write_scratch_table(
            _contract_edges(edges, mappings[-1], scope_columns)
        )
        drop_scratch_table(edges)
        edges = contracted
    if not mappings:
        return edges.toDF(*scope_columns, "node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        roots = labels.selectExpr(
            *scope_columns, "node AS component", "component AS root"
        )
        labels = join_skewed(mapping, roots, [*scope_columns, "component"]).selectExpr(
            *scope_columns, "node", "coalesce(root, component) AS component"
        )
    return labels


def _find_min_hash_neighbours(
    edges: DataFrame, scope_columns: Sequence[str], seed: int
) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower_end"
    )
    return (
        edges.selectExpr(
            *scope_columns, min_hash_endpoint, "explode(array(a, b)) AS node"
        )
        .groupBy(*scope_columns, "node")
        .agg(F.expr(f"min_by(lower_end, xxhash64({seed}, lower_end)) AS component"))
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    for endpoint in "ab":
        renamed = mapping.selectExpr(
            *scope_columns, f"node AS {endpoint}", f"component AS merged_{endpoint}"
        )
        edges = join_skewed(edges, renamed, [*scope_columns, endpoint], "inner")
    return (
        edges.filter("merged_a != merged_b")
        .selectExpr(
            *scope_columns,
            "least(merged_a, merged_b) AS a",
            "greatest(merged_a, merged_b) AS b",
        )
        .distinct()
    )
