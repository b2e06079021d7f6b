"""Test iterative graph algorithms against exact solutions and on worst-case graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from regionflow.filesystem import find_paths
from regionflow.network import areas, attraction, communities, graphs, hubs
from regionflow.queries import sql_for
from regionflow.workspace import materialize, get_shared_folder
from tests.support import records, rows

LINK_SCHEMA = pa.schema(
    dict.fromkeys(["origin_town_id", "dest_town_id", "migrants"], pa.int64())
)


def create_links_df(spark, links):
    link_records = [dict(zip(LINK_SCHEMA.names, link, strict=True)) for link in links]
    return spark.createDataFrame(pa.Table.from_pylist(link_records, LINK_SCHEMA))


def compute_exact_pagerank(links) -> dict[int, float]:
    """Compute weighted PageRank by solving its linear system."""
    towns = sorted({town for link in links for town in link[:2]})
    if not towns:
        return {}
    weights = np.zeros((len(towns), len(towns)))
    for origin, destination, migrants in links:
        weights[towns.index(destination), towns.index(origin)] = migrants
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(towns)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(towns), 0.15 / len(towns)))
    return dict(zip(towns, scores, strict=True))


def modularity(links, community_by_town: dict[int, int]) -> float:
    volumes, internal_weight = Counter(), 0
    for origin, destination, migrants in links:
        volumes[community_by_town[origin]] += migrants
        volumes[community_by_town[destination]] += migrants
        internal_weight += (
            2 * migrants * (community_by_town[origin] == community_by_town[destination])
        )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    return internal_weight / volumes.total() - expected_fraction


@pytest.mark.query("town_attraction_rank")
def test_attraction_scores_match_exact_pagerank(data, query):
    expected = compute_exact_pagerank(rows(data.sql(sql_for("town_links"))))
    assert dict(rows(query.result.drop("inflow"))) == pytest.approx(expected, rel=0.001)
    assert rows(query.result.drop("score")) == rows(data.sql(sql_for("linked_towns")))


def test_pagerank_converges_on_chain_downstream_of_hub(spark):
    links = [(town, 0, 1) for town in range(100, 900)] + [
        (town, town + 1, 1) for town in range(25)
    ]
    scores = attraction.attraction_rank(create_links_df(spark, links)).drop("inflow")
    assert dict(rows(scores)) == pytest.approx(compute_exact_pagerank(links), rel=0.001)


def test_connected_components_on_long_chains_and_star(spark):
    shuffled = random.Random(4).sample(range(-3000, -1000), 2000)
    chains = [list(range(2000)), shuffled]
    links = [
        (a, b, 1) for chain in chains for a, b in zip(chain, chain[1:], strict=False)
    ]
    links += [(2**62, 2**62 + leaf, 1) for leaf in range(1, 500)]

    members = defaultdict(set)
    edges = materialize(graphs.to_undirected(create_links_df(spark, links)))
    for node, component_id in rows(graphs.connected_components(edges)):
        members[component_id].add(node)
    expected = [set(shuffled), set(chains[0]), set(range(2**62, 2**62 + 500))]
    assert sorted(members.values(), key=min) == expected


def test_towns_in_deep_basin_resolve_to_root(spark):
    basins = areas.migration_basins(
        create_links_df(spark, [(n, n + 1, n + 1) for n in range(100)])
    )
    expected = [(100, None, 100, 0, 101)] + [
        (n, n + 1, 100, 100 - n, 101) for n in range(100)
    ]
    assert rows(basins) == expected


def test_hub_search_follows_edge_direction_and_breaks_ties_by_lowest_id(spark):
    links = create_links_df(
        spark, [(2, 1, 1), (2, 0, 1), (3, 99, 1), (99, 2, 1), (0, 4, 1)]
    )
    towns = spark.range(5).toDF("town_id")
    openings = towns.where("town_id < 2").selectExpr("*", "town_id + 1 AS job_openings")
    expected = [(4, None, None), (0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 3, 0)]
    assert rows(hubs.steps_to_hubs(links, towns, openings)) == expected


def test_long_hub_search_cleans_up_unused_intermediate_tables(spark):
    links = create_links_df(spark, [(town + 1, town, 1) for town in range(11)])
    towns = spark.range(12).toDF("town_id")
    table_glob = f"{get_shared_folder(spark)}/*/*"
    openings = towns.where("town_id = 0").selectExpr("*", "1 AS job_openings")
    paths_before = set(find_paths(spark, table_glob))
    assert rows(hubs.steps_to_hubs(links, towns, openings)) == [
        (n, n, 0) for n in range(12)
    ]
    # One compacted table for hops 0-9, one each for hops 10 and 11, and the final empty frontier.
    assert len(set(find_paths(spark, table_glob)) - paths_before) == 4


def test_detects_planted_communities(spark):
    rng = random.Random(5)
    pairs = [(a, b) for a in range(120) for b in range(120) if a != b]
    links = [(a, b, 10) for a, b in pairs if a // 20 == b // 20 and rng.random() < 0.4]
    links += [(a, b, 3) for a, b in pairs if a // 20 != b // 20 and rng.random() < 0.01]
    result = communities.migration_communities(create_links_df(spark, links))
    assert rows(result) == [(town, town // 20 * 20, 20) for town in range(120)]


@pytest.mark.query("migration_communities")
def test_every_linked_town_is_in_one_community(data, query):
    result = records(query.result)
    community_by_town = {town["town_id"]: town["community_id"] for town in result}
    links = rows(data.sql(sql_for("town_links")))
    assert len(result) == len(community_by_town) and set(community_by_town) == set(
        compute_exact_pagerank(links)
    )

    sizes = Counter(community_by_town.values())
    assert all(
        town["community_towns"] == sizes[town["community_id"]] for town in result
    )
    assert not links or modularity(links, community_by_town) > 0.4
