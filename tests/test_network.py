"""Tests for the entity network and graph algorithms against brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsvane.operators import graph, network
from newsvane.operators.communities import detect_entity_communities
from newsvane.plans import network as plans
from newsvane.plans.network_sql import ENTITY_COOCCURRENCE
from tests.builders import collect_rows
from tests.comparison import assert_same_rows, fetch_sql_rows

POSTINGS_SCHEMA = "url string, entity string"
EDGES_SCHEMA = "node int, neighbour int, weight bigint"


@pytest.mark.parametrize("block_size", [1, 6, 1000])
def test_entity_links_are_exact_for_any_article_size(frame, block_size):
    rng = Random(5)
    sizes = [1, 2, 3, 5] * 15 + [20, 20, 35, 60]
    articles = [
        sorted(f"E{n:02d}" for n in rng.sample(range(70), size)) for size in sizes
    ]
    articles += [articles[1], articles[3], articles[3], articles[-3]]
    postings = [
        (f"u{n}", entity) for n, entities in enumerate(articles) for entity in entities
    ]
    pair_counts = Counter(
        pair for entities in articles for pair in combinations(entities, 2)
    )
    assert_same_rows(
        collect_rows(
            network.build_entity_links(frame(POSTINGS_SCHEMA, postings), block_size)
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


def test_entity_links_avoid_pair_explosion_for_oversized_article(spark, frame):
    """Generating every entity pair for this article would produce five billion rows."""
    oversized_df = spark.range(100_000).select(
        F.lit("giant"), F.col("id").cast("string")
    )
    postings_df = frame(
        POSTINGS_SCHEMA, [("a", "1"), ("a", "2"), ("b", "3"), ("b", "x")]
    ).union(oversized_df)
    assert collect_rows(network.build_entity_links(postings_df)) == [("1", "2", 2)]


def test_entity_links_generate_pairs_once_for_duplicate_articles(spark):
    """Generating entity pairs for every duplicate would produce 800 million rows."""
    entities = F.explode(F.sequence(F.lit(1), F.lit(900)).cast("array<string>"))
    postings_df = spark.range(2000).select(
        F.hex("id").alias("url"), entities.alias("entity")
    )
    assert collect_rows(
        network.build_entity_links(postings_df).groupBy("shared").count()
    ) == [(2000, 900 * 899 // 2)]


def test_page_rank_with_sharded_hub_matches_power_iteration(frame, as_if_large):
    edges = [(0, n, n % 3 + 1) for n in range(1, 30)] + [(1, 2, 5), (30, 31, 2)]
    weights = np.zeros((32, 32))
    for node, neighbour, weight in edges:
        weights[node, neighbour] = weights[neighbour, node] = weight
    ranks = np.full(32, 1 / 32)
    for _ in range(4):
        ranks = 0.15 / 32 + 0.85 * weights @ (ranks / weights.sum(axis=0))
    result_df = graph.page_rank(
        graph.symmetrize_edges(frame(EDGES_SCHEMA, edges)), steps=4, edges_per_shard=4
    )
    expected = zip(range(32), (weights > 0).sum(axis=0).tolist(), ranks.tolist())
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_converge_on_long_chains(frame):
    shuffled = Random(2).sample(range(1000, 1200), 200)
    chains = [range(300), shuffled, [2001, 2000]]
    edges = [(*pair, 1) for chain in chains for pair in pairwise(chain)]
    result_df = graph.connected_components(
        graph.symmetrize_edges(frame(EDGES_SCHEMA, edges)).drop("weight")
    )
    expected = [(node, min(chain), len(chain)) for chain in chains for node in chain]
    assert_same_rows(collect_rows(result_df), expected)


def test_detects_planted_communities_despite_shared_hub(frame):
    rng = Random(4)
    postings = [("alone", "Hermit"), ("a0", "a guest")]
    for cluster in "abc":
        for article in range(25):
            members = [
                f"{cluster} lead",
                *(f"{cluster} {n}" for n in rng.sample(range(6), 3)),
            ]
            postings += [
                (f"{cluster}{article}", entity) for entity in [*members, "Everywhere"]
            ]
    result_df = detect_entity_communities(frame(POSTINGS_SCHEMA, postings))
    membership = dict(collect_rows(result_df, "entity", "community"))
    assert membership.pop("Hermit") == "Hermit"
    del membership["Everywhere"]
    assert (
        len(set(membership.values()))
        == len({(entity[0], label) for entity, label in membership.items()})
        == 3
    )
    assert sorted(collect_rows(result_df.where("NOT is_linked"), "entity")) == [
        ("Hermit",),
        ("a guest",),
    ]


def test_communities_cover_every_entity_with_high_modularity(spark, sample_dir):
    rows = collect_rows(
        plans.entity_communities(spark, sample_dir),
        "entity",
        "community",
        "community_size",
    )
    membership = {entity: label for entity, label, _ in rows}
    assert sorted((entity,) for entity, *_ in rows) == sorted(
        fetch_sql_rows("SELECT DISTINCT entity FROM mentions", sample_dir)
    )
    assert {label: size for _, label, size in rows} == Counter(membership.values())

    internal_weight, volumes = 0, defaultdict(int)
    for src, dst, weight, *_ in fetch_sql_rows(ENTITY_COOCCURRENCE, sample_dir):
        internal_weight += 2 * weight * (membership[src] == membership[dst])
        volumes[membership[src]] += weight
        volumes[membership[dst]] += weight
    total_volume = sum(volumes.values())
    modularity = internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.6


def test_louvain_reaches_high_modularity_on_ring_graph(frame):
    ring_edges = [(node, (node + 1) % 1000, 1) for node in range(1000)]
    membership = dict(
        collect_rows(
            graph.louvain(graph.symmetrize_edges(frame(EDGES_SCHEMA, ring_edges)))
        )
    )
    internal_fraction = (
        sum(membership[src] == membership[dst] for src, dst, _ in ring_edges) / 1000
    )
    assert (
        internal_fraction
        - sum((size / 1000) ** 2 for size in Counter(membership.values()).values())
        >= 0.92
    )
