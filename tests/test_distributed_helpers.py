"""The helpers that split large groups must match their single-task reference implementations."""

import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import at, make_borders_df, ride, rides, collect_sorted_rows
from tests.comparison import assert_same_rows
from tripflow.operators.graphs import connected_components, nearest_sources
from tripflow.operators.lookup import join_lookup
from tripflow.operators.ranking import (
    top_of_few_groups,
    top_per_group,
    top_per_task,
    with_global_row_number,
)
from tripflow.operators.series import over_trailing_rows, over_trailing_time
from tripflow.session import session_settings
from tripflow.sources.files import stream_files
from tripflow.streaming.live_tables import AppendOnlyTable
from tripflow.streaming.monitor import await_all
from tripflow.streaming.sinks import RunOptions


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(2)
    seconds_by_city = {
        "dense": range(200),
        "sparse": rng.sample(range(900), 60),
        "single": [5],
    }
    return rides(
        spark,
        *(
            ride(at("00:00") + timedelta(seconds=second), city=city, fare=rng.random())
            for city, seconds in seconds_by_city.items()
            for second in seconds
        ),
    )


def trailing(window):
    return {"total": F.sum("fare").over(window), "rows": F.count("*").over(window)}


@pytest.mark.parametrize("length", [1, 2, 5, 60])
def test_trailing_row_window_spans_blocks(series, length):
    block = F.floor(F.unix_seconds("event_time") / 20)
    reference_window = (
        Window.partitionBy("city").orderBy("event_time").rowsBetween(1 - length, 0)
    )
    assert_same_rows(
        over_trailing_rows(series, ["city"], "event_time", block, length, trailing),
        series.withColumns(trailing(reference_window)),
    )


@pytest.mark.parametrize("seconds", [1, 20, 45])
def test_trailing_time_window_spans_blocks(series, seconds):
    window_duration = timedelta(seconds=seconds)
    block_duration = timedelta(seconds=20)
    reference_window = Window.partitionBy("city").orderBy(F.unix_seconds("event_time"))
    assert_same_rows(
        over_trailing_time(
            series, ["city"], "event_time", window_duration, trailing, block_duration
        ),
        series.withColumns(trailing(reference_window.rangeBetween(1 - seconds, 0))),
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).withColumn("group", F.col("id") % 3)
    order_by = [F.desc("group"), "id"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = with_global_row_number(df, order_by)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df, df.withColumn("sort_position", row_number))


@pytest.mark.parametrize("limit", [1, 7, 40, 1000])
@pytest.mark.parametrize(
    ("way", "sorted_by"), [("ascending", F.asc), ("descending", F.desc)]
)
def test_top_of_few_groups_matches_window_ranking_for_ties_nulls_and_nan(
    spark, way, sorted_by, limit
):
    rng = Random(3)
    scores = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5]
    choices = (
        [None, 2**62, 2**62 + 1],
        scores,
        [None, "", "a", "a ", "B", "Ł", "ｚ", "😀"],
    )
    records = [(row_id, *map(rng.choice, choices)) for row_id in range(900)]
    df = spark.createDataFrame(records, "id long, key long, score double, city string")
    order_by = {"score": way, "city": "ascending", "id": "descending"}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        actual_rows = collect_sorted_rows(
            top_of_few_groups(df.coalesce(2), "key", order_by, limit, "n"), "id", "n"
        )
    expected_df = top_per_group(
        df, ["key"], [sorted_by("score"), "city", F.desc("id")], limit, "n"
    )
    assert actual_rows == collect_sorted_rows(expected_df, "id", "n")


def test_top_per_task_emits_only_top_rows_per_group(spark):
    id_col = F.col("id")
    df = spark.range(150_000, numPartitions=3).filter(id_col < 100_000)
    top_df = top_per_task(
        df.withColumn("key", id_col % 3), "key", {"id": "descending"}, 2
    )
    assert collect_sorted_rows(top_df, "id") == [
        (n,) for end in (50_000, 100_000) for n in range(end - 6, end)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [3, 1000])
def test_lookup_join_matches_standard_join_above_and_below_broadcast_threshold(
    spark, how, broadcast_rows
):
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 7).when(id_col % 5 > 0, id_col % 40)
    facts_df = spark.range(600).withColumn("key", join_key)
    lookup_df = facts_df.filter(F.col("key") < 30).groupBy("key").count()
    joined_df = join_lookup(facts_df, lookup_df, "key", "count", how, broadcast_rows)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_stream_joins_lookup_too_large_to_broadcast(spark, tmp_path):
    facts_df = spark.range(50).withColumn("key", F.col("id") % 7)
    facts_df.write.parquet(f"{tmp_path}/in")
    lookup_df = facts_df.groupBy("key").count()
    stream_df = stream_files(spark, f"{tmp_path}/in", facts_df.schema)
    table = AppendOnlyTable(
        join_lookup(stream_df, lookup_df, "key", "count", "inner", 2), f"{tmp_path}/out"
    )
    await_all([table.start(f"{tmp_path}/checkpoint", RunOptions(trigger=None))])
    assert_same_rows(table.read(), facts_df.join(lookup_df, "key"))


def compute_shortest_distances(origin, edges):
    distances, frontier = {}, {origin}
    for hops in range(len(edges) + 1):
        distances.update(dict.fromkeys(frontier, hops))
        frontier = {
            node for edge in edges if frontier.intersection(edge) for node in edge
        } - distances.keys()
        if not frontier:
            break
    return distances


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_connected_components_handles_long_chains_and_stars(spark, batch_rows):
    rng = Random(3)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, n) for n in range(1001, 1100)]
    random_edges = [tuple(rng.sample(range(2000, 2150), 2)) for _ in range(100)]
    edges = chain_edges + star_edges + random_edges
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        components_df = connected_components(
            make_borders_df(spark, *edges, *chain_edges[:5], (5, 5))
        )
    groups = collect_sorted_rows(
        components_df.groupBy("component").agg(F.collect_list("node").alias("nodes"))
    )
    assert sum(len(nodes) for _, nodes in groups) == len(
        {node for edge in edges for node in edge}
    )
    for _, nodes in groups:
        assert set(nodes) == compute_shortest_distances(nodes[0], edges).keys()


@pytest.mark.parametrize("broadcast_edges", [0, 1000])
def test_nearest_sources_matches_bfs_above_and_below_broadcast_threshold(
    spark, broadcast_edges
):
    rng = Random(4)
    edges = [(n, n + 1) for n in range(13)] + [
        (20, 21),
        (21, 22),
        (22, 20),
        (22, 23),
        (3, 3),
    ]
    layers = [
        {0: True, 13: False, 4: False, 20: False, 99: False},
        {2: True, 6: True, 4: False},
    ]
    layers += [
        {n: rng.random() < 0.3 for n in rng.sample(range(25), 9)} for _ in range(12)
    ]
    node_rows = [
        (n, *entry) for n, layer in enumerate(layers) for entry in layer.items()
    ]
    nodes_df = spark.createDataFrame(
        node_rows, "layer long, node long, is_source boolean"
    )

    def find_nearest_source(layer, node):
        distances = compute_shortest_distances(node, edges).items()
        return min(
            ((hops, n) for n, hops in distances if layers[layer].get(n)),
            default=(None, None),
        )

    result_df = nearest_sources(
        nodes_df, make_borders_df(spark, *edges), broadcast_edges
    )
    assert collect_sorted_rows(result_df, "layer", "node", "hops", "source") == sorted(
        (layer, node, *find_nearest_source(layer, node))
        for layer, node, is_source in node_rows
        if not is_source
    )
