"""Find connected groups of plan lines, which must be reviewed and rebilled together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return skew_join(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for an undirected two-column edge list, where ``root`` is the component's minimum node.

    Roots have no row of their own. This is the alternating star contraction of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, a chain of length n
    takes about log n iterations, and a high-degree node's edges are only ever aggregated or joined.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct(), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def linked_groups(source: DataFrame) -> DataFrame:
    """Assign each plan line to a group of lines connected by package membership or a shared ad-server id.

    Lines that share an id are linked to the one with the minimum key instead of pairwise, so the edge
    count stays linear however often an id is reused.
    """
    lines = source.select(
        "placement_key", "package_id", "adserver_placement_id"
    ).distinct()
    lines = materialize(lines, "plan-lines")
    keys = lines.select("placement_key").distinct()
    min_keys = lines.groupBy("adserver_placement_id").agg(
        F.min("placement_key").alias("first_user")
    )
    package_edges = skew_join(lines, keys.toDF("package_id"), ["package_id"]).select(
        "placement_key", "package_id"
    )
    adserver_edges = skew_join(lines, min_keys, ["adserver_placement_id"]).select(
        "placement_key", "first_user"
    )
    roots = connected_components(package_edges.union(adserver_edges)).toDF(
        "placement_key", "root"
    )

    members = skew_join(lines, roots, ["placement_key"], "left")
    members = members.withColumn("group_key", F.coalesce("root", "placement_key"))
    group_stats = members.groupBy("group_key").agg(
        F.count_distinct("placement_key").alias("group_size"),
        F.count_distinct("adserver_placement_id").alias("adserver_ids"),
    )
    members_with_stats = skew_join(
        members.select("placement_key", "group_key").distinct(),
        group_stats,
        ["group_key"],
    )
    return members_with_stats.select(
        "placement_key", "group_key", "group_size", "adserver_ids"
    )
