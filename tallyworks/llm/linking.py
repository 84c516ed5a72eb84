"""Cluster the members of LSH buckets into connected components without generating all pairs in a bucket.

Each bucket first compares one centre with its other members, forming a star with a linear number of edges. That
resolves clusters of near duplicates of any size. A bucket stays unresolved only while its remaining members belong to
different components; it then picks more centres and compares them only with members of other components. In the end
any two members of a bucket have been compared or are already connected, so the result equals an all-pairs comparison.
The worst case is a bucket of similar but unlinked members: all their sketches are compared in the last iteration.

Buckets are only ever aggregated or joined, so Spark can pre-aggregate or split skewed ones. No Python UDFs are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.sieve import bloom_prefilter
from tallyworks.llm.staging import Scratch, StageFn, stage
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.tables import empty_dataframe

CENTRE_GROWTH_FACTOR = 64
ROWS_PER_FILE = 1_000_000
# A batch holds this many sketches, or one content value, per node. Inputs below the minimum are not worth splitting.
SKETCH_COPIES, MIN_WAVE_ROWS = 4, 200_000

PairPredicate = Callable[[Column, Column], Column]


def _stage_by_row_count(
    rows: DataFrame, row_count: int, stage_fn: StageFn = stage
) -> DataFrame:
    """Stage about ``row_count`` narrow rows, coalesced so the file count follows their number, not the corpus size."""
    return stage_fn(
        rows.coalesce(
            max(
                rows.sparkSession.sparkContext.defaultParallelism,
                row_count // ROWS_PER_FILE,
            )
        )
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction step, taking each node's smallest neighbour as its parent.

    A node's edge to its parent is redirected to its grandparent. Other edges connect the parents of their endpoints.
    """
    parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
    with_parents = lookup_join(
        lookup_join(edges, parents, ["node"]),
        parents.toDF("component", "other_parent"),
        ["component"],
    )
    src = when(col("component") == col("parent"), col("node")).otherwise(col("parent"))
    return _links_to_edges(with_parents, src, coalesce("other_parent", "component"))


def _links_to_edges(
    links: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    return edges.filter(col("node") != col("component")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Given node pairs, return every ``node`` connected to a smaller one, with the smallest as its ``component``.

    Each iteration hooks nodes to smaller neighbours and halves the paths to them (after Liu and Tarjan, 2019), so long
    chains converge quickly. Each iteration is staged in the shared directory.
    """
    n_links = links.count()
    edges = _stage_by_row_count(_links_to_edges(links, *links.columns), n_links)
    while not _is_star_forest(edges):
        edges = _stage_by_row_count(_contract_edges(edges), n_links)
    return edges


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, which is the node itself unless it is connected to a smaller one."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _drop_singleton_buckets(members: DataFrame, stage_fn: StageFn = stage) -> DataFrame:
    """Drop buckets with a single member. Nearly all are singletons, so buckets are counted without their nodes."""
    shared_buckets = stage_fn(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    return stage_fn(
        bloom_prefilter(
            members.select("bucket", "node"), shared_buckets, "bucket"
        ).join(shared_buckets, "bucket", "left_semi")
    )


def _find_unresolved_buckets(
    members: DataFrame, n_centres: int, stage_fn: StageFn
) -> DataFrame | None:
    """Return the members of buckets that span several components, or None if there are none.

    About ``n_centres`` members of each bucket are flagged as ``centre``.
    """
    bucket_stats = (
        count("*").alias("size"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    is_sampled = pmod(xxhash64("node", lit(n_centres)), col("size")) < n_centres
    is_centre = col("node") == col("lowest") if n_centres == 1 else is_sampled
    with Scratch(members.sparkSession) as scratch:
        buckets = scratch.stage(
            members.groupBy("bucket")
            .agg(*bucket_stats)
            .filter(col("lowest") < col("highest"))
        )
        if not (n_members := buckets.agg(F.sum("size")).first()[0]):
            return None
        unresolved = bloom_prefilter(members, buckets, "bucket").join(buckets, "bucket")
        return _stage_by_row_count(
            unresolved.select(*members.columns, is_centre.alias("centre")),
            n_members,
            stage_fn,
        )


def _star_edges(members: DataFrame, may_link: PairPredicate) -> DataFrame:
    centres = members.filter("centre").select(
        "bucket", struct("node", "component", "sketch").alias("hub")
    )
    is_canonical_pair = ~col("centre") | (col("hub.node") < col("node"))
    components_differ = col("hub.component") != col("component")
    edges = members.join(centres, "bucket").filter(
        is_canonical_pair
        & components_differ
        & may_link(col("hub.sketch"), col("sketch"))
    )
    return edges.select(col("hub.node").alias("hub"), "node").distinct()


def _split_into_batches(rows: DataFrame, key: str, size: int) -> list[DataFrame]:
    """Split staged rows into batches of about ``size``, keeping rows with the same ``key`` together."""
    n_batches = -(-rows.count() // max(size, MIN_WAVE_ROWS))
    return (
        [
            rows.filter(pmod(xxhash64(key), lit(n_batches)) == n)
            for n in range(n_batches)
        ]
        if n_batches > 1
        else [rows]
    )


def _find_star_links(
    members: DataFrame,
    nodes: DataFrame,
    may_link: PairPredicate,
    is_link: PairPredicate,
    stage_fn: StageFn,
) -> DataFrame:
    """Return the verified links from the centres to the other members of their buckets.

    A node's sketch is replicated for each of its buckets, and its content for each pair. Both joins run in batches, so
    disk usage at any time is proportional to the number of ``nodes``, however many buckets and pairs they have.
    """
    n_nodes = nodes.count()
    sketches = nodes.select("node", "sketch")
    contents = nodes.select("node", "content")

    def verify_edges(edges: DataFrame) -> DataFrame:
        pairs = edges.join(contents.toDF("hub", "hub_content"), "hub").join(
            contents, "node"
        )
        return stage_fn(
            pairs.filter(is_link(col("hub_content"), col("content"))).select(
                "node", "hub"
            )
        )

    batches = _split_into_batches(members, "bucket", SKETCH_COPIES * n_nodes)
    batch_edges = [
        stage_fn(_star_edges(batch.join(sketches, "node"), may_link))
        for batch in batches
    ]
    edges = (
        stage_fn(reduce(DataFrame.union, batch_edges).distinct())
        if len(batch_edges) > 1
        else batch_edges[0]
    )
    return reduce(
        DataFrame.union, map(verify_edges, _split_into_batches(edges, "hub", n_nodes))
    )


def cluster_bucket_members(
    members: DataFrame,
    enrich_nodes: Callable[[DataFrame], DataFrame],
    may_link: PairPredicate,
    is_link: PairPredicate,
    release: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Return the ``connected_components`` of the verified links between ``members`` (``bucket``, ``node``) of a bucket.

    ``enrich_nodes`` receives the nodes that share a bucket with another, and adds a small ``sketch`` and the full
    ``content`` to each. ``may_link`` prefilters pairs by sketch; only those that pass are joined to their contents and
    verified by ``is_link``. ``release`` is called before any pair is generated, once the tables behind ``members`` and
    ``enrich_nodes`` are no longer needed.
    """
    spark = members.sparkSession
    n_centres = 1
    components = empty_dataframe(spark, "node bigint, component bigint")
    with Scratch(spark) as job_scratch, Scratch(spark) as step_scratch:
        members = _drop_singleton_buckets(members, step_scratch.stage).withColumn(
            "component", col("node")
        )
        if (
            members := _find_unresolved_buckets(members, n_centres, job_scratch.stage)
        ) is None:
            release()
            return components
        step_scratch.clear()
        nodes = job_scratch.stage(enrich_nodes(members.select("node").distinct()))
        release()
        while members is not None:
            links = _find_star_links(
                members, nodes, may_link, is_link, step_scratch.stage
            )
            if not links.isEmpty():
                components = connected_components(components.union(links))
            step_scratch.clear()
            n_centres *= CENTRE_GROWTH_FACTOR
            remaining = with_components(
                members.filter(~col("centre")).select("bucket", "node"), components
            )
            members = _find_unresolved_buckets(remaining, n_centres, job_scratch.stage)
    return components
