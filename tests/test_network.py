"""Test the network jobs against brute-force Python reference implementations."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from quartermill.definitions import build_job_sql
from quartermill.operators import connectivity, similarity
from quartermill.operators.graph import detect_louvain_communities, to_undirected
from quartermill.plans.network.collaboration import (
    network_centrality,
    network_core,
    partner_communities,
)
from quartermill.plans.network.partners import (
    company_groups,
    partner_components,
    partner_distance,
)
from quartermill.session import literal_table
from quartermill.storage import IterativeStager, stage
from tests.support import bag, records, sql_rows, write_inputs


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    if request.param == "messy_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def write_network_inputs(output_dir, pairs):
    """Write input tables with one project per (company, unit) pair."""
    rows = [
        {"codigo_projeto": str(code), "cnpj": cnpj, "unidade": unit}
        for code, (cnpj, unit) in enumerate(pairs)
    ]
    return write_inputs(output_dir, portfolio=rows, projetos_empresas=rows)


def build_adjacency_list(memberships):
    members_by_key = defaultdict(set)
    neighbours = defaultdict(set)
    for key, member in memberships:
        members_by_key[key].add(member)
    for key, member in memberships:
        neighbours[member] |= members_by_key[key]
    return neighbours


def compute_hop_distances(neighbours, source):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def build_weighted_graph(data_dir):
    graph = defaultdict(dict)
    for cnpj, unit, weight in sql_rows(data_dir, build_job_sql("collaborations")):
        graph["company", cnpj]["unit", unit] = graph["unit", unit]["company", cnpj] = (
            weight
        )
    return graph


def test_partner_components(spark, data_dir):
    links = sql_rows(data_dir, build_job_sql("links"))
    neighbours = build_adjacency_list(links)
    components = {cnpj: compute_hop_distances(neighbours, cnpj) for cnpj in neighbours}
    assert bag(partner_components(spark, data_dir)) == Counter(
        (
            cnpj,
            min(component),
            len(component),
            len({code for code, member in links if member in component}),
        )
        for cnpj, component in components.items()
    )


def test_connected_components_merges_long_chains_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(connectivity, "EDGES_PER_CHUNK", 100)
    chains_df = (
        spark.range(1_200)
        .filter("id != 599")
        .selectExpr("id AS key", "explode(array(id, id + 1)) AS number")
    )
    components_df = connectivity.find_connected_components(
        chains_df.selectExpr("key", "format_string('%04d', number) AS member")
    )
    assert bag(components_df, "group_id", "group_size", "key_count") == {
        ("0000", 600, 599): 600,
        ("0600", 601, 600): 601,
    }


def expected_distances(data_dir):
    links = sql_rows(data_dir, build_job_sql("links"))
    neighbours = build_adjacency_list(links)
    project_counts = Counter(cnpj for _, cnpj in links)
    hops = compute_hop_distances(
        neighbours, min(project_counts, key=lambda cnpj: (-project_counts[cnpj], cnpj))
    )
    return Counter(
        (
            cnpj,
            hops.get(cnpj),
            (
                min(n for n in neighbours[cnpj] if hops[n] < hops[cnpj])
                if hops.get(cnpj)
                else None
            ),
        )
        for cnpj in project_counts
    )


def test_partner_distance(spark, data_dir):
    assert bag(partner_distance(spark, data_dir)) == expected_distances(data_dir)


def test_partner_distance_with_multiple_paths_and_disconnected_component(
    spark, tmp_path
):
    chain = [
        (f"p{step}", f"c{step + offset:02d}{suffix}")
        for step in range(12)
        for offset in (0, 1)
        for suffix in "ab"
    ]
    links = records(
        "codigo_projeto cnpj", *chain, ("island", "x"), ("island", "y"), (None, "z")
    )
    data_dir = write_inputs(tmp_path, projetos_empresas=links)
    assert bag(partner_distance(spark, data_dir)) == expected_distances(data_dir)


def test_company_groups(spark, data_dir):
    memberships = []
    for cnpj, name, state in sql_rows(
        data_dir,
        "SELECT cnpj, empresa, uf FROM informacoes_empresas WHERE cnpj NOT NULL",
    ):
        digits = re.sub("[^0-9]", "", cnpj)
        name_key = re.sub(
            "[^A-Z0-9]", "", unicodedata.normalize("NFD", name or "").upper()
        )
        memberships.append((digits[:8] if len(digits) == 14 else (cnpj,), cnpj))
        if name_key and state is not None:
            memberships.append(((name_key, state), cnpj))
    neighbours = build_adjacency_list(memberships)
    groups = {cnpj: compute_hop_distances(neighbours, cnpj) for cnpj in neighbours}
    assert bag(company_groups(spark, data_dir)) == Counter(
        (cnpj, min(group), len(group)) for cnpj, group in groups.items()
    )


def test_network_centrality_matches_weighted_pagerank(spark, data_dir):
    graph = build_weighted_graph(data_dir)
    weighted_degrees = {node: sum(edges.values()) for node, edges in graph.items()}
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[neighbour] * weight / weighted_degrees[neighbour]
                for neighbour, weight in edges.items()
            )
            for node, edges in graph.items()
        }
    result = network_centrality(spark, data_dir).collect()
    assert {row[:2]: row.node_weight for row in result} == weighted_degrees
    assert {row[:2]: row.score for row in result} == pytest.approx(scores, rel=1e-10)


def test_network_core_matches_iterative_k_core_pruning(spark, tmp_path, as_if_large):
    rng = Random(3)
    data_dir = write_network_inputs(
        tmp_path, [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(150)]
    )
    graph = build_weighted_graph(data_dir)
    core, iterations = set(graph), 0
    while low_degree_nodes := {
        node for node in core if len(graph[node].keys() & core) < 3
    }:
        core, iterations = core - low_degree_nodes, iterations + 1
    assert core and iterations > 2
    assert bag(network_core(spark, data_dir)) == Counter(
        (*n, len(graph[n].keys() & core), len(graph[n])) for n in core
    )


def test_partner_communities_recovers_synthetic_clusters(spark, tmp_path):
    cluster_edges = [
        (f"{cluster}{company}", f"{cluster}{unit}")
        for cluster, company, unit in product("abc", range(8), range(3))
    ]
    result = partner_communities(
        spark,
        write_network_inputs(
            tmp_path, [*cluster_edges, ("a0", "b0"), ("b1", "c1"), (None, "a0")]
        ),
    ).collect()
    assert all(row.node_id[0] == row.community_id[0] for row in result)
    assert Counter((row.unit_count, row.company_count) for row in result) == {
        (3, 8): 33
    }


def test_louvain_converges_to_local_modularity_optimum(spark, monkeypatch):
    rng = Random(0)
    stage_calls = []
    original_stage = IterativeStager.stage
    edges = {
        tuple(sorted(rng.sample(range(200), 2))): rng.randrange(1, 1_000)
        for _ in range(1_500)
    }
    monkeypatch.setattr(
        IterativeStager,
        "stage",
        lambda *args: stage_calls.append(1) or original_stage(*args),
    )
    rows = [(*pair, weight) for pair, weight in edges.items()]
    edges_df = literal_table(spark, rows, "node int, neighbour int, weight long")
    total_volume = 2 * sum(edges.values())
    community = dict(
        detect_louvain_communities(
            stage(to_undirected(edges_df)), total_volume, tolerance=0
        ).collect()
    )
    community_weights_by_node = defaultdict(Counter)
    volumes = Counter()
    for pair, weight in edges.items():
        for node, neighbour in (pair, pair[::-1]):
            community_weights_by_node[node][community[neighbour]] += weight
            volumes[community[node]] += weight
    for node, weights in community_weights_by_node.items():
        volumes_without_node = volumes - Counter({community[node]: weights.total()})
        gains = {
            candidate: weights[candidate]
            - weights.total() * volumes_without_node[candidate] / total_volume
            for candidate in [*weights, community[node]]
        }
        assert gains[community[node]] == pytest.approx(max(gains.values()))
    assert len(stage_calls) > 8


def test_communities_have_high_modularity(spark, medium_dir):
    graph = build_weighted_graph(medium_dir)
    community = {
        row[:2]: row.community_id
        for row in partner_communities(spark, medium_dir).collect()
    }
    assert community.keys() == graph.keys()
    internal_weight, volumes = 0, Counter()
    for node, edges in graph.items():
        volumes[community[node]] += sum(edges.values())
        internal_weight += sum(
            weight
            for neighbour, weight in edges.items()
            if community[neighbour] == community[node]
        )
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.6
    )


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(1, Fraction(0)), (2, Fraction(0)), (3, Fraction(2, 5))]
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(similarity, "OWNERS_PER_TILE", 4)
    rng = Random(min_shared)
    sets = {
        owner: {int(rng.paretovariate(0.5)) for _ in range(rng.randrange(1, 30))}
        for owner in range(60)
    }
    members_df = literal_table(
        spark,
        [(owner, item) for owner in sets for item in [*sets[owner], None]] * 2,
        "owner int, item long",
    )
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    pairs_df = similarity.find_similar_sets(members_df, min_shared, min_jaccard)
    assert expected and bag(pairs_df, "owner_a", "owner_b", "shared") == Counter(
        expected
    )


def test_item_common_to_all_sets_yields_no_candidate_pairs(spark):
    """A self-join on the item shared by all 200,000 owners would take 20 billion comparisons."""
    members_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, id div 2)) AS item"
    )
    assert similarity.find_similar_sets(members_df, 2).count() == 100_000


def test_fuzzy_join_matches_brute_force_levenshtein(spark):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("a😀", repeat=length)
    ]
    rng = Random(0)
    words += list(
        {
            "".join(rng.sample("cdefg", 5) + rng.choices("cd", k=rng.randrange(5)))
            for _ in range(200)
        }
    )
    texts_df = literal_table(
        spark, [(word, 1) for word in words], "text string, state int"
    )
    entries_df = texts_df.toDF("entry", "state")
    expected_df = (
        texts_df.join(entries_df, "state")
        .withColumn("edits", F.levenshtein("text", "entry"))
        .filter("edits <= 2")
    )
    assert bag(
        similarity.fuzzy_join(texts_df, "text", entries_df, "entry", ["state"], 2)
    ) == bag(expected_df)
