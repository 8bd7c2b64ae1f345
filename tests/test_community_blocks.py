"""Tests for community detection on a block-partitioned graph."""

import itertools
import random

from starsift.graph.communities import modularity_communities
from starsift.sources.tables import from_rows
from starsift.storage.scratch import Scratch
from tests.compare import rows
from tests.shuffles import count_shuffled_rows

EDGE_SCHEMA = "source int, target int, weight int"


def test_each_iteration_shuffles_nodes_not_edges(spark, monkeypatch):
    cliques = [range(400), range(400, 800)]
    edges = [
        (*pair, 1) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    original_store, shuffle_counts = Scratch.store, []

    def store_spy(scratch, df):
        if "best" in df.columns:
            shuffle_counts.append(count_shuffled_rows(df))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_spy)
    community_by_node = dict(
        rows(modularity_communities(from_rows(spark, edges, EDGE_SCHEMA)))
    )
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1, 1]
    assert community_by_node[0] != community_by_node[400]
    assert 0 < max(shuffle_counts) < len(edges)


def test_splitting_hubs_across_blocks_preserves_communities(spark):
    rng = random.Random(7)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20), 2) for node in [*range(80)] * 3
    ]
    edges += [(node, 1000, 1) for node in range(70)] + [(1000, 1000, 5), (None, 3, 1)]
    edges_df = from_rows(spark, edges, EDGE_SCHEMA)
    split_result = rows(modularity_communities(edges_df, edges_per_block=60))
    assert len(split_result) == 82
    assert split_result == rows(modularity_communities(edges_df))
