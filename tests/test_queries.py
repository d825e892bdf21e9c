"""Tests for every catalog query, against its SQL definition and on empty tables."""

import math
from importlib.resources import files

import pytest

from tests.awkward_dataset import generate_edge_case_tables, write_dataset
from tests.comparison import assert_same_rows, run_sql
from tripflow.plans.catalog import all_queries
from tripflow.plans.definitions import load_sql_definition
from tripflow.session import session_settings

QUERIES = all_queries()
SQL_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in (files("tripflow.plans") / "sql").iterdir()
}
DEFINITIONS = {name: name for name in QUERIES if name in SQL_QUERY_NAMES}
DEFINITIONS["ride_stream_job"] = "window_metrics"
DEFINITIONS["serving_database_upsert"] = "keyed_upsert"
DEFINITIONS["stream_quarantine"] = "quarantine_bad_messages"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, request, name, tables):
    dataset_dir = request.getfixturevalue(tables)
    expected = run_sql(load_sql_definition(DEFINITIONS[name]), dataset_dir)
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(QUERIES[name](spark, dataset_dir), expected)


def test_parse_events_matches_sql_definition_in_utc_session(spark, data_dir):
    expected = run_sql(load_sql_definition("parse_events"), data_dir)
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert_same_rows(QUERIES["parse_events"](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name, values",
    [
        (
            "wait_time_percentiles",
            f"SELECT city, wait FROM ({load_sql_definition('request_waits')})",
        ),
        (
            "arrival_lag_percentiles",
            "SELECT city, (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6"
            f" FROM ({load_sql_definition('topic_rides')})",
        ),
    ],
    ids=["waits", "lags"],
)
def test_large_group_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_root, name, values
):
    dataset_dir = str(data_root / "sf0.1")
    statement = (
        f"SELECT city, list(x ORDER BY x) FROM ({values}) AS t (city, x) GROUP BY city"
    )
    values_by_city = dict(
        zip(*run_sql(statement, dataset_dir).to_pydict().values(), strict=True)
    )
    for row in QUERIES[name](spark, dataset_dir).toArrow().to_pylist():
        sorted_values = values_by_city[row["city"]]
        tolerance = len(sorted_values) // 1000
        for column in (column for column in row if column.startswith("p")):
            exact_index = math.ceil(len(sorted_values) * int(column[1:3]) / 100) - 1
            assert (
                row[column]
                in sorted_values[exact_index - tolerance : exact_index + tolerance + 1]
            )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_queries_without_sql_definition_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_df = (
        QUERIES[name](spark, dataset_dir) for dataset_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.toArrow().num_rows > 0
    assert empty_df.toArrow().num_rows == 0
    assert empty_df.dtypes == edge_case_df.dtypes
