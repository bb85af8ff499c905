"""Analytics on the bipartite graph of companies and the research units they have projects with."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators import graph
from quartermill.operators.similarity import find_similar_sets
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.plans import entities
from quartermill.sources.tables import read_tables
from quartermill.storage import stage

# A node key combines the node's kind with its tax ID or name, e.g. ``unit:Centro Norte``.
NODE_COLUMNS = (
    "substring_index(node, ':', 1) AS node_kind",
    "substring(node, instr(node, ':') + 1) AS node_id",
)


def _read_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    return entities.Links(links).collaborations(entities.projects(portfolio))


def _build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the undirected company-unit graph, with edges weighted by shared project count."""
    edges = _read_collaborations(spark, data_dir).selectExpr(
        "'company:' || cnpj AS node",
        "'unit:' || unidade AS neighbour",
        "projects AS weight",
    )
    return stage(graph.to_undirected(edges), "network")


def unit_overlap(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Find pairs of research units with overlapping sets of companies, using Jaccard similarity."""
    unit_companies = _read_collaborations(spark, data_dir).selectExpr(
        "unidade AS owner", "cnpj AS item"
    )
    pairs = find_similar_sets(unit_companies, min_shared, min_jaccard)
    return pairs.toDF(
        "unit_a", "unit_b", "shared_companies", "companies_a", "companies_b", "jaccard"
    )


def network_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score the centrality of companies and units using weighted PageRank."""
    return graph.page_rank(_build_graph(spark, data_dir), iterations).selectExpr(
        *NODE_COLUMNS, "node_weight", "score"
    )


def network_core(spark: SparkSession, data_dir: str, min_degree: int = 3) -> DataFrame:
    """Return the k-core: the companies and units with at least ``min_degree`` neighbours inside the core."""
    network = _build_graph(spark, data_dir)
    core_degrees = graph.node_weights(graph.k_core(network, min_degree)).selectExpr(
        "node", "degree AS core_degree"
    )
    return core_degrees.join(graph.node_weights(network), "node").selectExpr(
        *NODE_COLUMNS, "core_degree", "degree AS full_degree"
    )


def partner_communities(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-4
) -> DataFrame:
    """Detect communities in the network by modularity optimization.

    Each company is first assigned to its most strongly connected unit. The resulting clusters, far fewer than
    the companies, are contracted into single nodes, and Louvain runs on them until the combined gain of all
    remaining moves is at most ``tolerance``. Finally, each company is reassigned to its best community.
    A community is identified by its unit with the highest weighted degree.
    """
    network = _build_graph(spark, data_dir)
    total_weight = network.agg(F.sum("weight")).first()[0] or 1
    hot_nodes = HotKeys.of(network, "node")

    def assign_companies(members: DataFrame) -> DataFrame:
        assignments = graph.with_best_community(
            network.filter("node LIKE 'company:%'"), members, total_weight, hot_nodes
        )
        return stage(
            assignments.selectExpr("node", "node_weight", "best AS community"),
            "communities",
        )

    clusters = assign_companies(
        graph.node_weights(network).selectExpr(
            "node", "node_weight", "node AS community"
        )
    )
    cluster_graph = stage(graph.merge_nodes(network, clusters, hot_nodes), "clusters")
    merged = graph.detect_louvain_communities(
        cluster_graph, total_weight, tolerance
    ).toDF("community", "merged")
    regrouped = salted_join(
        clusters, merged, "community", HotKeys.of(clusters, "community")
    )
    refined = assign_companies(
        stage(
            regrouped.selectExpr("node", "node_weight", "merged AS community"), "merged"
        )
    )
    members = refined.selectExpr(*NODE_COLUMNS, "node_weight", "community")
    communities = members.groupBy("community").agg(
        F.expr(
            "max_by(node_id, struct(node_kind = 'unit', node_weight, node_id)) AS community_id"
        ),
        F.expr("count_if(node_kind = 'unit') AS unit_count"),
        F.expr("count_if(node_kind = 'company') AS company_count"),
    )
    return salted_join(
        members, communities, "community", HotKeys.of(refined, "community")
    ).drop("community")
