"""Tests comparing the spatial operators with brute-force pairwise implementations."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from chargegap.operators import entities, gap_cells, hubs, maps, nearest
from chargegap.operators.components import find_connected_components
from chargegap.operators.name_blocks import with_name_blocks
from chargegap.operators.proximity import build_proximity_edges
from chargegap.queries import maps as map_queries
from chargegap.schemas import DCFC, LEVEL2
from chargegap.session import temporary_settings
from tests.builders import make_clean_stations, make_station, create_df
from tests.comparing import assert_same_rows, table_to_tuples

DEGREES_PER_METRE = 1 / 111_195
COORDINATE_SCHEMA = "latitude double, longitude double"


def compute_distances_km(origins, targets):
    origins_rad = np.radians(origins)[:, None]
    targets_rad = np.radians(targets)[None]
    hav_deltas = np.sin((origins_rad - targets_rad) / 2) ** 2
    haversine = (
        hav_deltas[..., 0]
        + np.cos(origins_rad[..., 0]) * np.cos(targets_rad[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def groups_of(node_count, edges):
    components = {node: {node} for node in range(node_count)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def cluster_within_radius(coords, radius_km):
    return groups_of(
        len(coords),
        np.argwhere(compute_distances_km(coords, coords) <= radius_km).tolist(),
    )


def generate_coordinates(rng, count, latitude, longitude, extent_m):
    return [
        (
            latitude + rng.uniform(0, extent_m) * DEGREES_PER_METRE,
            longitude + rng.uniform(0, extent_m) * DEGREES_PER_METRE,
        )
        for _ in range(count)
    ]


def make_map_points(spark, rows):
    return maps.get_map_points(
        make_clean_stations(
            spark,
            [
                make_station(
                    station_id, level2, dcfc, latitude=latitude, longitude=longitude
                )
                for station_id, (latitude, longitude, level2, dcfc) in enumerate(rows)
            ],
        )
    )


@pytest.mark.parametrize("batch_links", ["1", "50", "10000"])
def test_connected_components_of_chain_star_and_sparse_graph(spark, batch_links):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 500)]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    graph = spark.range(800).toDF("node"), create_df(spark, "a long, b long", edges)
    nodes_by_component = defaultdict(set)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_links}
    ):
        for node, component in table_to_tuples(find_connected_components(*graph)):
            nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == groups_of(800, edges)


@pytest.mark.parametrize("max_comparisons", [4, 1024])
def test_proximity_edges_are_sparse_and_preserve_connectivity(spark, max_comparisons):
    rng = random.Random(2)
    coords = generate_coordinates(rng, 400, 41.9, -120, 600) + generate_coordinates(
        rng, 150, -0.001, -0.001, 400
    )
    coords += generate_coordinates(rng, 100, 70, 20, 600) + [(35.0, -120.0)] * 20
    for step in range(12):
        # Add two dense clusters whose closest points are about one radius apart.
        coords += generate_coordinates(rng, 25, 33 + step, -118, 2)
        coords += generate_coordinates(
            rng, 25, 33 + step + (31 + step / 8) * DEGREES_PER_METRE, -118, 2
        )
    rows = [(node, *coord) for node, coord in enumerate(coords)]
    points_df = create_df(spark, f"node long, {COORDINATE_SCHEMA}", rows)
    edges = table_to_tuples(
        build_proximity_edges(
            points_df, 0.03, max_comparisons=max_comparisons
        ).distinct()
    )
    assert groups_of(len(coords), edges) == cluster_within_radius(coords, 0.03)
    assert len(edges) < 2 * len(coords)


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_sites_are_connected_components_of_nearby_stations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = list(set(map_queries.map_points(spark, data_dir).collect()))
    coords = [(point.latitude, point.longitude) for point in points]
    expected = []
    for cluster in cluster_within_radius(coords, 0.03):
        level2, dcfc = (
            sum(points[n][port_column] for n in cluster)
            for port_column in (LEVEL2, DCFC)
        )
        anchor = min(coords[n] for n in cluster)
        expected.append(
            (*anchor, len(cluster), level2, dcfc, 1.5 * dcfc + 0.25 * level2)
        )
    assert_same_rows(map_queries.colocated_sites(spark, data_dir), expected)


@pytest.mark.parametrize("leaf_size", [2, 32])
def test_finds_nearest_target_at_any_distance(spark, leaf_size):
    rng = random.Random(3)
    targets = generate_coordinates(rng, 300, 34, -118, 50) + generate_coordinates(
        rng, 200, 32, -125, 900_000
    )
    targets += generate_coordinates(rng, 20, 40, -121, 0.01) + [
        (0.0, 179.99),
        (89.9, 10.0),
    ]
    origins = generate_coordinates(rng, 50, 34, -118, 100) + generate_coordinates(
        rng, 100, 32, -125, 1_000_000
    )
    origins += [targets[0], (0.0, -179.99), (89.9, -170.0), (-60.0, 20.0)]
    distances_df = nearest.compute_nearest_distances(
        create_df(spark, COORDINATE_SCHEMA, origins * 2),
        create_df(spark, COORDINATE_SCHEMA, targets * 2),
        leaf_size,
    )
    min_distances = compute_distances_km(origins, targets).min(axis=1).tolist()
    assert_same_rows(
        distances_df, [(*origin, km) for origin, km in zip(origins, min_distances)]
    )


def test_dcfc_distance_is_zero_when_colocated_and_null_without_dcfc(spark):
    candidate = (35.1, -120.1, 8, 0)
    no_dcfc_df = nearest.compute_nearest_dcfc_distances(
        make_map_points(spark, [candidate])
    )
    colocated_df = nearest.compute_nearest_dcfc_distances(
        make_map_points(spark, [candidate, (35.1, -120.1, 0, 1)])
    )
    assert (no_dcfc_df.first().distance_km, colocated_df.first().distance_km) == (
        None,
        0.0,
    )


def select_sites_greedily(points_df, max_sites):
    level2, dcfc = Counter(), Counter()
    for point in points_df.collect():
        cell = (math.floor(point.latitude * 100), math.floor(point.longitude * 100))
        level2[cell] += point[LEVEL2]
        dcfc[cell] += point[DCFC]
    offsets = range(-2, 3)
    neighbourhoods = {
        (y, x): {(y + dy, x + dx) for dy in offsets for dx in offsets}
        for y, x in sorted(level2)
    }
    unserved = {
        c
        for c in neighbourhoods
        if level2[c] > 0
        and all(dcfc[neighbour] <= 0 for neighbour in neighbourhoods[c])
    }
    for rank in range(1, max_sites + 1):
        gains = {
            cell: sum(
                level2[neighbour] for neighbour in neighbourhoods[cell] & unserved
            )
            for cell in neighbourhoods
        }
        best_cell = max(gains, key=gains.get)
        if gains[best_cell] > 0:
            yield rank, *best_cell, gains[best_cell], len(
                neighbourhoods[best_cell] & unserved
            )
            unserved -= neighbourhoods[best_cell]


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_gap_cells_match_brute_force_greedy_selection(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = select_sites_greedily(map_queries.map_points(spark, data_dir), 25)
    assert_same_rows(map_queries.dcfc_gap_cells(spark, data_dir), expected)


@pytest.mark.parametrize("picks", [3, 200])
def test_gap_cells_match_greedy_selection_on_dense_grid_with_ties(spark, picks):
    rng = random.Random(4)
    rows = [
        (
            35.005 + y / 100,
            -120.005 + x / 100,
            rng.choice((-1, 0, 2, 2, 2)),
            rng.random() < 0.01,
        )
        for y in range(30)
        for x in range(30)
    ]
    points_df = make_map_points(spark, [(*row[:3], int(row[3])) for row in rows])
    assert_same_rows(
        gap_cells.select_gap_cells(points_df, picks),
        select_sites_greedily(points_df, picks),
    )


def assert_valid_hubs(points_df, hub_rows):
    level2_only = [p for p in points_df.collect() if p[DCFC] == 0 and p[LEVEL2] > 0]
    coords = np.array([(point.latitude, point.longitude) for point in level2_only])
    scaled_coords = coords * [1, 0.8]
    weights = np.array([point[LEVEL2] for point in level2_only])

    def compute_inertia(labels):
        inertia = 0
        for label in set(labels):
            cluster = scaled_coords[labels == label]
            cluster_weights = weights[labels == label]
            inertia += cluster_weights @ (
                (cluster - np.average(cluster, axis=0, weights=cluster_weights)) ** 2
            ).sum(axis=1)
        return inertia

    centroids = [row[1:3] for row in hub_rows]
    assert [row[0] for row in hub_rows] == list(
        range(1, min(25, len(np.unique(coords, axis=0))) + 1)
    )
    assert centroids == sorted(centroids)
    squared_distances = (((coords[:, None] - np.array(centroids)) * [1, 0.8]) ** 2).sum(
        axis=2
    )
    labels = squared_distances.argmin(axis=1)
    cluster_sizes = [
        ((labels == n).sum(), weights[labels == n].sum()) for n in range(len(hub_rows))
    ]
    assert [row[3:] for row in hub_rows] == cluster_sizes and min(cluster_sizes)[0] > 0
    inertia = weights @ squared_distances.min(axis=1)
    grid_labels = np.minimum((coords - [32, -125]) // [2, 2.2], 4) @ [5, 1]
    assert compute_inertia(labels) >= 0.99 * inertia
    assert inertia <= compute_inertia(grid_labels) + 1e-12


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_hubs_converge_deterministically_and_beat_grid_baseline(spark, request, tables):
    points_df = map_queries.map_points(spark, request.getfixturevalue(tables))
    hub_rows = table_to_tuples(hubs.cluster_hubs(points_df))
    assert_valid_hubs(points_df, hub_rows)
    assert table_to_tuples(hubs.cluster_hubs(points_df.repartition(5))) == hub_rows


def test_hubs_converge_on_nearly_identical_coordinates(spark):
    rows = [
        (*coord, 1, 0)
        for coord in generate_coordinates(random.Random(6), 40, 35, -120, 0.001)
    ]
    cluster_sizes = [
        hub.station_rows
        for hub in hubs.cluster_hubs(make_map_points(spark, rows), 9).collect()
    ]
    assert len(cluster_sizes) == 9 and sum(cluster_sizes) == 40
    assert_valid_hubs(
        make_map_points(spark, rows),
        table_to_tuples(hubs.cluster_hubs(make_map_points(spark, rows))),
    )


def test_hub_clustering_raises_when_not_converged(spark):
    rows = [
        (*coord, 1, 0)
        for coord in generate_coordinates(random.Random(7), 200, 35, -120, 80)
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        hubs.cluster_hubs(make_map_points(spark, rows), max_passes=2)


@pytest.mark.parametrize("positions", [1, 25, 90])
def test_hubs_are_non_empty_for_densely_packed_points(spark, positions):
    rng = random.Random(5)
    rows = [
        (*coord, rng.randrange(1, 9), 0)
        for coord in generate_coordinates(rng, positions, 35, -120, 80) * 2
    ]
    points_df = make_map_points(spark, rows)
    assert_valid_hubs(points_df, table_to_tuples(hubs.cluster_hubs(points_df)))


def test_sample_is_stratified_and_weighted_by_cell(spark, medium_data):
    points_df = map_queries.map_points(spark, medium_data)
    population = set(
        table_to_tuples(points_df.select("id", "latitude", "longitude", LEVEL2, DCFC))
    )
    cell_counts = Counter(
        (math.floor(row[1]), math.floor(row[2])) for row in population
    )
    sample = table_to_tuples(map_queries.map_point_sample(spark, medium_data))

    assert len({row[2:7] for row in sample} & population) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        cell: min(n, 100) for cell, n in cell_counts.items()
    }
    assert all(
        row[7] == cell_counts[row[:2]] / min(cell_counts[row[:2]], 100)
        for row in sample
    )
    estimated_dcfc_count = sum(row[7] for row in sample if row[6] > 0)
    assert abs(
        estimated_dcfc_count - sum(row[4] > 0 for row in population)
    ) < 0.02 * len(population)


def test_sample_depends_on_seed_but_not_row_order(spark, small_data):
    points_df = map_queries.map_points(spark, small_data)
    sample_df = maps.sample_points(points_df, per_cell=3, seed=1)
    assert_same_rows(
        maps.sample_points(points_df.union(points_df).repartition(5), 3, seed=1),
        sample_df,
    )
    assert set(table_to_tuples(maps.sample_points(points_df, 3, seed=2))) != set(
        table_to_tuples(sample_df)
    )


def test_matches_duplicate_listings_but_not_neighbouring_stations(spark):
    def make_listing(station_id, name, offset_m=0, level2=2):
        return make_station(
            station_id,
            level2,
            station_name=name,
            latitude=35 + offset_m * DEGREES_PER_METRE,
        )

    rows = [
        make_listing("a1", "Fernby Plaza #2"),
        make_listing("a1", "Fernby Plaza #2"),
        make_listing("a2", " FERNBY  PLAZA, 2", 40, level2=6),
        make_listing("a3", "The Férby Plaza #2", 130),
        make_listing(None, "Fernby Plaza #2", 5),
        make_listing("next door", "Fernby Plaza #3", 5),
        make_listing("far away", "Fernby Plaza #2", 400),
        make_listing("other", "Millgate Hotel #2"),
        make_listing("b", "Mill Deck, Level B"),
        make_listing("c", "Mill Deck, Level C"),
        make_listing("d", "Lot 1 #12"),
        make_listing("e", "Lot 11 #2"),
        make_listing("nameless", None),
        make_listing("nameless too", None),
        make_station("lost", station_name="Depot", latitude=0, longitude=0),
        make_station("lost too", station_name="Depot", latitude=0, longitude=0),
    ]
    matched_df = entities.match_entities(make_clean_stations(spark, rows))
    expected = [
        (station_id, "a2", 4, 6 if station_id == "a2" else 0)
        for station_id in ("a1", "a2", "a3", None)
    ]
    expected += [(row["id"], row["id"], 1, 2) for row in rows[5:]]
    assert_same_rows(
        matched_df.select("id", "entity_id", "listings", "counted_ports"), expected
    )


def test_entities_match_brute_force_connected_components(spark):
    rng = random.Random(7)
    # These synthetic names differ by 1 to 4 letters; only a 1-letter difference counts as a typo.
    spellings = ["ferndale", "farndale", "farndile", "karndile", "karndilo"]
    coords = generate_coordinates(rng, 400, 41.98, -124.5, 1_500)
    name_parts = [(rng.randrange(5), rng.randrange(2)) for _ in coords]
    rows = [
        make_station(
            n,
            station_name=f"{spellings[spelling_index]} #{number}",
            latitude=lat,
            longitude=lon,
        )
        for n, ((spelling_index, number), (lat, lon)) in enumerate(
            zip(name_parts, coords)
        )
    ]
    edges = [
        (a, b)
        for a, b in np.argwhere(compute_distances_km(coords, coords) <= 0.1).tolist()
        if abs(name_parts[a][0] - name_parts[b][0]) <= 1
        and name_parts[a][1] == name_parts[b][1]
    ]
    ids_by_entity = defaultdict(set)
    for listing in entities.match_entities(make_clean_stations(spark, rows)).collect():
        ids_by_entity[listing.entity_id].add(int(listing.id))
    assert set(map(frozenset, ids_by_entity.values())) == groups_of(len(rows), edges)


@pytest.mark.parametrize("visits_per_task", [None, 20])
def test_fuzzy_matching_skips_neighbours_sharing_only_a_common_word(
    spark, monkeypatch, visits_per_task
):
    rng = random.Random(8)
    # Synthetic names; the first 19 are duplicated 90 metres away, each with a different letter deleted.
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) + "apartments"
        for _ in range(300)
    ]
    coords = generate_coordinates(rng, 300, 35, -120, 1_500)
    names += [names[n][:n] + names[n][n + 1 :] for n in range(19)]
    coords += [(lat + 90 * DEGREES_PER_METRE, lon) for lat, lon in coords[:19]]
    rows = [
        make_station(n, station_name=name, latitude=lat, longitude=lon)
        for n, (name, (lat, lon)) in enumerate(zip(names, coords))
    ]
    candidate_counts = []

    def spy_on_name_blocks(listings_df, *columns):
        candidate_counts.append(listings_df.count())
        return with_name_blocks(listings_df, *columns)

    monkeypatch.setattr(entities, "with_name_blocks", spy_on_name_blocks)
    if visits_per_task:
        monkeypatch.setattr(entities, "_VISITS_PER_TASK", visits_per_task)
    ids_by_entity = defaultdict(set)
    for listing in entities.match_entities(make_clean_stations(spark, rows)).collect():
        ids_by_entity[listing.entity_id].add(int(listing.id))
    edges = [(n, 300 + n) for n in range(19)]
    assert set(map(frozenset, ids_by_entity.values())) == groups_of(len(rows), edges)
    assert candidate_counts == [2 * len(edges)]


def test_nearby_listings_match_despite_interleaved_distant_listings_with_same_name(
    spark,
):
    def make_listing(id_prefix, lot, north_m, east_m):
        latitude = 35 + lot / 7 + north_m * DEGREES_PER_METRE
        longitude = -120 + lot / 7 + east_m * DEGREES_PER_METRE
        return make_station(
            f"{id_prefix}{lot}",
            station_name="Depot",
            latitude=latitude,
            longitude=longitude,
        )

    layout = {
        "a": (0, 0, "a"),
        "b": (30, 250, "b"),
        "c": (60, -250, "c"),
        "d": (90, 0, "a"),
    }
    rows = [
        make_listing(id_prefix, lot, *offset)
        for id_prefix, (*offset, _) in layout.items()
        for lot in range(20)
    ]
    expected = [
        (f"{id_prefix}{lot}", f"{layout[id_prefix][2]}{lot}")
        for id_prefix in layout
        for lot in range(20)
    ]
    matched_df = entities.match_entities(make_clean_stations(spark, rows))
    assert_same_rows(matched_df.select("id", "entity_id"), expected)
