"""Test DataFrame operators against brute-force results, including inputs that force slow paths."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array, spark_partition_id

from curbline.operators import components, lookup, nearest, timeline
from curbline.operators.clustering import fit_weighted_kmeans
from curbline.operators.frames import create_small_df
from curbline.operators.lookup import LookupTable
from curbline.operators.numbering import RowNumbering
from curbline.operators.ranking import min_row_per_key, row_sort_key, top_k
from tests.builders import physical_plan, rows
from tests.comparison import assert_same_rows

START = datetime(2023, 3, 10)


@pytest.fixture
def chance():
    return random.Random(7)


def test_min_row_sorts_by_code_point_with_nulls_last(spark):
    candidates = [
        ("k", None, "a"),
        ("k", "😀", "a"),
        ("k", "～", None),
        ("k", "～", "z"),
    ]
    df = create_small_df(spark, candidates, "key string, a string, b string")
    assert rows(min_row_per_key(df, "key")) == [("k", "～", "z")]
    min_row_df = df.agg(F.min(row_sort_key("a", "b")).alias("row"))
    assert rows(min_row_df, "row.a", "row.b") == [("～", "z")]


def test_top_k_breaks_ties_with_nulls_last(spark):
    df = create_small_df(
        spark, [(None, 5), ("b", 5), ("a", 5), ("z", 9)], "name string, n int"
    )
    assert [row.name for row in top_k(df, "n", 3, "name").collect()] == ["z", "a", "b"]


@pytest.mark.parametrize("count", [0, 1, 250])
def test_row_numbering_and_pagination_follow_id_order(spark, chance, count):
    extreme_ids = [-(2**63), 2**63 - 1, *range(2**60, 2**60 + 40)]
    ids = chance.sample([*extreme_ids, *range(0, 630, 3)], count)
    df = create_small_df(spark, [[i] for i in ids], "id bigint").repartition(4)
    numbering = RowNumbering(df, "id", rows_per_range=4)
    expected = list(enumerate(sorted(ids)))
    assert rows(numbering.numbered()) == expected
    pages = [numbering.page(page_index, 70).collect() for page_index in range(5)]
    assert [tuple(row) for page in pages for row in page] == expected


def test_range_count_scales_with_row_count(spark):
    ranges = RowNumbering(spark.range(0, 60_000, 3), "id", rows_per_range=100).ranges
    assert (
        len(ranges.starts) > 150
        and max(ranges.sizes) <= 200
        and sum(ranges.sizes) == 20_000
    )


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    join_keys = ["hot"] * 300 + [None] * 200 + ["unknown"] * 100 + list("abcdef")
    facts_df = create_small_df(
        spark, [(key, "copy") for key in join_keys], "key string, fact string"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = create_small_df(spark, lookup_rows, "key string, value int")
    lookup_table = LookupTable.measured(lookup_df, "key")
    assert not lookup_table.is_small
    assert rows(lookup.lookup(facts_df, lookup_table, how=how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(4000).select(lit("hot").alias("key"))
    lookup_table = LookupTable.measured(
        create_small_df(session, [("hot", 1)], "key string, value int"), "key"
    )
    partition_counts_df = (
        lookup.lookup(facts_df, lookup_table)
        .groupBy(spark_partition_id(), "value")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 1000


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_does_not_materialize_large_side(spark, monkeypatch):
    lookup_table = LookupTable.measured(spark.range(3).toDF("key"), "key")
    monkeypatch.delattr(lookup, "materialize")
    joined_df = lookup.lookup(
        spark.range(100).selectExpr("id % 2 AS key"), lookup_table, how="inner"
    )
    assert joined_df.count() == 100
    assert set(joined_df.inputFiles()) == set(lookup_table.rows.inputFiles())


def test_small_lookup_table_is_broadcast(spark):
    lookup_table = LookupTable.measured(spark.range(10), "id")
    assert "BroadcastHashJoin" in physical_plan(
        lookup.lookup(spark.range(100), lookup_table)
    )


@pytest.fixture
def series(chance):
    """Return a time series per key, with unique timestamps and some multi-day gaps."""
    hours = [*range(60), *range(200, 230), 500]
    return {
        key: [
            (START + timedelta(hours=hour), chance.choice(states))
            for hour in sorted(chance.sample(hours, count))
        ]
        for key, count, states in [
            ("busy", 80, ["a", "a", "b", None]),
            ("steady", 40, ["a"]),
            ("sparse", 8, ["a", None]),
            ("single", 1, ["b"]),
        ]
    }


@pytest.fixture
def events(spark, series):
    event_rows = [(key, *event) for key, history in series.items() for event in history]
    return create_small_df(
        spark, event_rows, "key string, time timestamp_ntz, value string"
    )


def test_with_next_time_crosses_day_boundaries(series, events):
    expected = {
        (key, time, next_event[0] if next_event else None)
        for key, history in series.items()
        for (time, _), next_event in itertools.zip_longest(history, history[1:])
    }
    result_df = timeline.with_next_time(events, "key", "time", "next")
    assert_same_rows(rows(result_df, "key", "time", "next"), list(expected))


def test_with_following_min_crosses_day_boundaries(series, events):
    expected = [
        (
            key,
            time,
            min((value for _, value in history[i + 1 :] if value), default=None),
        )
        for key, history in series.items()
        for i, (time, _) in enumerate(history)
    ]
    result_df = timeline.with_following_min(events, "key", "time", "value", "least")
    assert_same_rows(rows(result_df, "key", "time", "least"), expected)


def test_collapse_consecutive_values_crosses_day_boundaries(series, events):
    expected = []
    for key, history in series.items():
        periods = [
            list(group)
            for _, group in itertools.groupby(history, lambda event: event[1])
        ]
        end_times = [period[0][0] for period in periods[1:]] + [None]
        expected += [
            (key, *p[0], end, len(p)) for p, end in zip(periods, end_times, strict=True)
        ]
    result_df = timeline.collapse_consecutive_values(events, "key", "time", "value")
    assert_same_rows(
        rows(result_df, "key", "started_at", "value", "ended_at", "row_count"), expected
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_finds_closest_event_within_tolerance(
    spark, series, events, direction
):
    tolerance = timedelta(hours=4)
    probe_times = [START + timedelta(minutes=30 * step) for step in range(-12, 140)]
    probes = list(itertools.product([*series, "unknown"], probe_times))

    def find_closest_event(key, probe_time):
        history = series.get(key, [])
        if direction == "backward":
            candidates = [
                event
                for event in history[::-1]
                if probe_time - tolerance <= event[0] <= probe_time
            ]
        else:
            candidates = [
                event
                for event in history
                if probe_time < event[0] <= probe_time + tolerance
            ]
        return candidates[0] if candidates else (None, None)

    probes_df = create_small_df(spark, probes, "key string, moment timestamp_ntz")
    joined_df = timeline.as_of_join(
        probes_df, events, "key", "moment", "time", tolerance, direction
    )
    assert_same_rows(
        rows(joined_df), [(*probe, *find_closest_event(*probe)) for probe in probes]
    )


@pytest.mark.parametrize("edges_per_chunk", [40, 10_000])
def test_connected_components_handles_long_paths(
    spark, chance, monkeypatch, edges_per_chunk
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_chunk)
    monkeypatch.setattr(components, "CHUNK_BYTES", 1)
    monkeypatch.setattr(components, "FEW_EDGES", edges_per_chunk)
    ordered_path = range(300)
    shuffled_path = chance.sample(range(1000, 1200), 200)
    star, singleton = range(2000, 2200), [-5]
    edges = [
        *itertools.pairwise(ordered_path),
        *itertools.pairwise(shuffled_path),
        *((leaf, star[100]) for leaf in star),
        *[(-5, -5)] * 3,
    ]
    edges_df = create_small_df(session, edges, "source long, target long")
    labels_df = components.connected_components(edges_df)
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows(components_df, "nodes") == [
        (sorted(nodes),) for nodes in (singleton, ordered_path, shuffled_path, star)
    ]


def _haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize(("k", "sites_per_cube"), [(1, 256), (3, 256), (3, 12)])
def test_nearest_sites_are_exact_in_dense_clusters_and_near_pole_and_antimeridian(
    spark, chance, monkeypatch, k, sites_per_cube
):
    monkeypatch.setattr(nearest, "SITES_PER_CUBE", sites_per_cube)

    def generate_coordinates():
        def sample_near_centre(spread):
            return tuple(
                centre + chance.uniform(-spread, spread) for centre in (40.31, -107.41)
            )

        return [
            *(sample_near_centre(0.002) for _ in range(80)),
            *(sample_near_centre(0.000_000_05) for _ in range(40)),
            *((89.9998, chance.uniform(-180, 180)) for _ in range(6)),
            *((1 + chance.random() / 1e4, sign * 179.9999) for sign in (1, -1, -1)),
        ]

    points = generate_coordinates()
    site_coords = generate_coordinates() + [(40.3105, -107.41)] * 20
    sites = [
        (f"s{i:03}", *coords)
        for i, coords in enumerate(chance.sample(site_coords, len(site_coords)))
    ]
    expected = []
    for point in points:
        distances = (
            (_haversine_metres(point, coords), name) for name, *coords in sites
        )
        ranked = sorted(
            (round(distance_m, 2), name, distance_m)
            for distance_m, name in distances
            if distance_m <= 50
        )
        expected += [
            (*point, i + 1, name, distance_m)
            for i, (_, name, distance_m) in enumerate(ranked[:k])
        ]

    result_df = nearest.find_nearest_sites(
        create_small_df(spark, points, "latitude double, longitude double"),
        create_small_df(spark, sites, "name string, latitude double, longitude double"),
        "name",
        radius_m=50,
        k=k,
    )
    assert_same_rows(rows(result_df), expected)


def _make_points_df(spark, weighted_points):
    return create_small_df(spark, weighted_points, "x double, y double, weight bigint")


def test_kmeans_finds_clusters_despite_extreme_outlier(spark, chance):
    true_centres = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)]
    cluster_points = [
        (chance.gauss(x, 0.01), chance.gauss(y, 0.01), 2) for x, y in true_centres * 100
    ]
    centres = fit_weighted_kmeans(
        _make_points_df(spark, [*cluster_points, (500.0, 500.0, 1)]), 4
    )
    assert sorted(map(tuple, centres.round(1))) == [*true_centres, (500.0, 500.0)]


def test_kmeans_adds_centres_when_summary_has_fewer_than_k_cells(spark):
    dense_points = [(i * 1e-9, 0.0, 1) for i in range(20)]
    centres = fit_weighted_kmeans(
        _make_points_df(spark, [*dense_points, (100.0, 0.0, 1)]), 6
    )
    assert len(np.unique(centres, axis=0)) == 6


def test_kmeans_returns_input_points_when_fewer_than_k(spark):
    centres = fit_weighted_kmeans(
        _make_points_df(spark, [(3.0, 4.0, 1), (1.0, 2.0, 9)]), 12
    )
    assert centres.tolist() == [[1.0, 2.0], [3.0, 4.0]]
