import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tallyworks.llm import linking
from tallyworks.llm.linking import connected_components, cluster_bucket_members
from tallyworks.llm.sieve import SIEVE_WORDS
from tests.llm.graphs import reference_connected_components
from tests.support import capture_physical_plans, values


def get_non_root_assignments(components: dict) -> list[tuple]:
    return sorted(
        (node, component) for node, component in components.items() if node != component
    )


def link_close_numbers(members, max_distance: int):
    def add_features(nodes):
        return nodes.withColumns({"sketch": col("node"), "content": col("node")})

    return cluster_bucket_members(
        members,
        add_features,
        lambda a, b: F.abs(a - b) <= 2 * max_distance,
        lambda a, b: F.abs(a - b) <= max_distance,
    )


def test_connected_components_on_long_chain_and_random_edges(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300))) + [(300, 300)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(180)]
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert values(components) == get_non_root_assignments(
        reference_connected_components(range(700), edges)
    )


def test_finds_edges_between_members_when_hub_has_no_matches(spark):
    rng = random.Random(1)
    buckets = [[-100, *rng.sample(range(4000), size)] for size in (2, 3, 40, 300)] + [
        [-100, 5000, 5001]
    ]
    rows = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    members = spark.createDataFrame(rows, ["bucket", "node"])
    edges = [
        pair
        for nodes in buckets
        for pair in combinations(nodes, 2)
        if abs(pair[0] - pair[1]) <= 3
    ]
    assert values(link_close_numbers(members, 3)) == get_non_root_assignments(
        reference_connected_components(range(-100, 5002), edges)
    )


def test_drops_singleton_buckets_despite_prefilter_false_positives(spark):
    members = spark.createDataFrame(
        [(1, 10), (1, 11), (1 + SIEVE_WORDS, 12), (2, 13)], ["bucket", "node"]
    )
    assert values(linking._drop_singleton_buckets(members)) == [(1, 10), (1, 11)]
    assert values(link_close_numbers(members.filter("node > 10"), 3)) == []


def test_large_bucket_of_near_duplicates_needs_one_edge_per_member(spark, monkeypatch):
    edge_counts, star_edges = [], linking._star_edges

    def counting_star_edges(members, may_link):
        edge_counts.append(star_edges(members, may_link).count())
        return star_edges(members, may_link)

    monkeypatch.setattr(linking, "_star_edges", counting_star_edges)
    members = spark.range(30_000).select(
        explode(lit([1, 2])).alias("bucket"), col("id").alias("node")
    )
    assert values(
        link_close_numbers(members, 10**6).groupBy("component").count()
    ) == [(0, 29_999)]
    assert edge_counts == [29_999]


def test_copies_sketches_and_contents_in_batches_without_losing_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "MIN_WAVE_ROWS", 1, raising=False)
    rng, actual = random.Random(2), []
    nodes = rng.sample(range(120), 40)
    buckets = [rng.sample(nodes, 30) for _ in range(6)]
    rows = [
        (bucket, node)
        for bucket, bucket_nodes in enumerate(buckets)
        for node in bucket_nodes
    ]
    members = spark.createDataFrame(rows, ["bucket", "node"])
    plans = capture_physical_plans(
        spark, lambda: actual.extend(values(link_close_numbers(members, 3)))
    )
    edges = [
        pair
        for bucket_nodes in buckets
        for pair in combinations(bucket_nodes, 2)
        if abs(pair[0] - pair[1]) <= 3
    ]
    assert actual == get_non_root_assignments(
        reference_connected_components(nodes, edges)
    )
    # Buckets of this size are resolved in two steps, so more than two plans implies batching.
    assert sum("hub_content" in plan for plan in plans) > 2
    assert sum(".sketch" in plan for plan in plans) > 2
