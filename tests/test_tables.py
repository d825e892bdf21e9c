"""Tests for table storage. Database tests use an embedded Derby instance in the test JVM."""

import uuid
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, make_df, make_metric, metrics, ride, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql
from tripflow import schemas
from tripflow.jobs.retention import RetentionJob
from tripflow.plans import streams
from tripflow.plans.definitions import load_sql_definition
from tripflow.scratch import CHECKPOINT_DIR_KEY, materialize, workspace
from tripflow.session import session_settings, shared_settings
from tripflow.sources.commits import CommitFolder
from tripflow.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseTable,
    get_session_database,
)
from tripflow.sources.files import StoragePath
from tripflow.sources.folder_tables import (
    DatePartitionedTable,
    HistoryFolderTable,
    KeyedFolder,
)
from tripflow.sources.keyed import (
    METRICS_HISTORY_SPEC,
    METRICS_SPEC,
    VERSIONED_METRICS_SPEC,
    TableSpec,
)


def create_database_table(spark, spec, name=None):
    name = name or f"t_{uuid.uuid4().hex[:8]}"
    return DatabaseTable(
        spark, get_session_database(spark), name, spec
    ).create_if_missing()


@pytest.fixture(params=["folder", "database"])
def new_table(request, spark, tmp_path):
    if request.param == "folder":
        return lambda spec: KeyedFolder(spark, str(tmp_path), spec, fold_after=3)
    return lambda spec: create_database_table(spark, spec)


def counts(spark, **events):
    return metrics(
        spark, *(make_metric("00:00", city, count) for city, count in events.items())
    )


def test_upsert_inserts_updates_and_is_idempotent(spark, new_table):
    table = new_table(METRICS_SPEC)
    assert table.read().isEmpty()
    assert table.upsert(counts(spark, a=1, b=1)) == 2
    assert table.upsert(counts(spark)) == 0
    for _ in range(2):
        table.upsert(counts(spark, b=None, c=3))
        assert collect_sorted_rows(table.read(), "city", "events") == [
            ("a", 1),
            ("b", None),
            ("c", 3),
        ]


def test_older_version_never_overwrites_newer_version(spark, new_table):
    table = new_table(VERSIONED_METRICS_SPEC)
    for batch in (
        [(None, 90)],
        [(2, 20), (7, 5), (7, 5)],
        [(3, 30)],
        [(None, 80)],
        [(6, 60)],
    ):
        rows = [
            make_metric("00:00", events=events, batch_id=version)
            for version, events in batch
        ]
        table.upsert(make_df(spark, schemas.METRIC_UPDATE_SCHEMA, rows))
    assert collect_sorted_rows(table.read(), "batch_id", "events") == [(7, 5)]


@pytest.mark.parametrize("join_hint", ["broadcast", "merge"])
def test_changes_apply_unless_stored_version_is_higher(spark, join_hint):
    version_pairs = {
        f"{old} {new}": (old, new) for old in (None, 1, 2) for new in (None, 1, 2)
    }
    stored, changes = (
        [
            make_metric("00:00", city, side, batch_id=versions[side])
            for city, versions in version_pairs.items()
        ]
        for side in (0, 1)
    )
    merged_df = VERSIONED_METRICS_SPEC.apply_changes(
        *(
            make_df(spark, schemas.METRIC_UPDATE_SCHEMA, rows)
            for rows in (stored, changes)
        ),
        join_hint,
    )
    assert collect_sorted_rows(merged_df, "city", "events") == sorted(
        (city, int((new or 0) >= (old or 0)))
        for city, (old, new) in version_pairs.items()
    )


def test_upsert_matches_null_keys(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path), METRICS_SPEC)
    table.replace(metrics(spark, make_metric("00:00", None, 1)))
    table.upsert(metrics(spark, make_metric("00:00", None, 2)))
    assert collect_sorted_rows(table.read(), "city", "events") == [(None, 2)]


def test_replace_removes_all_existing_rows(spark, new_table):
    table = new_table(METRICS_SPEC)
    table.upsert(counts(spark, a=1))
    table.replace(counts(spark, b=2))
    assert collect_sorted_rows(table.read(), "city") == [("b",)]
    assert table.replace(counts(spark)) == 0
    assert table.read().isEmpty()


def test_refreshed_table_supports_time_filter_upsert_and_delete(spark, new_table):
    table = new_table(METRICS_SPEC)
    table.replace(metrics(spark, make_metric("07:00", events=7)))
    assert (
        table.refresh(
            metrics(spark, *(make_metric(f"0{n}:00", events=n) for n in range(3)))
        )
        == 3
    )
    assert collect_sorted_rows(table.read(since=at("01:00")), "events") == [(1,), (2,)]
    table.upsert(metrics(spark, make_metric("01:00", events=9)))
    table.delete(metrics(spark, make_metric("00:00", events=0)))
    assert collect_sorted_rows(table.read(), "events") == [(2,), (9,)]


def test_refresh_skips_hourly_partitioning_and_deletes_previous_snapshot(
    spark, tmp_path
):
    table = KeyedFolder(spark, str(tmp_path), METRICS_SPEC, reader_grace=timedelta(0))
    for _ in range(2):
        table.refresh(
            metrics(spark, *(make_metric(f"0{n}:00") for n in range(9))).coalesce(1)
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_failed_write_leaves_table_unchanged(spark, new_table):
    table = new_table(METRICS_SPEC)
    table.upsert(counts(spark, a=1))
    failing_expr = F.when(F.col("city") == "c", F.raise_error("lost")).otherwise(
        F.col("events")
    )
    failing_df = (
        counts(spark, a=2, b=2, c=2).repartition(3).withColumn("events", failing_expr)
    )
    for write in (table.replace, table.refresh, table.upsert):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
        assert collect_sorted_rows(table.read(), "city", "events") == [("a", 1)]


def test_strings_and_timestamps_round_trip_exactly(spark, new_table):
    cities = ["a", "a ", "A", "", " ", "a|", "é", "é", 'O\'Hara, "x"', "霧" * 600]
    times = [
        "2024-03-10T02:30:00.000001",
        "2024-11-03T04:00:00",
        "1969-12-31T23:59:59.999999",
    ]
    records = [
        ride(time, city=city, status=city or None) for city in cities for time in times
    ]
    table = new_table(
        TableSpec(schemas.RIDE_SCHEMA, ("event_time", "city"), time="event_time")
    )
    table.replace(make_df(spark, schemas.RIDE_SCHEMA, records))
    assert_same_rows(table.read(), make_df(spark, schemas.RIDE_SCHEMA, records))


def test_read_filters_by_time_and_delete_removes_only_exact_matches(spark, new_table):
    table = new_table(METRICS_SPEC)
    table.replace(
        metrics(spark, *(make_metric(f"00:0{n}", events=n) for n in range(4)))
    )
    assert collect_sorted_rows(table.read(since=at("00:02")), "events") == [(2,), (3,)]
    assert table.read(since=at("09:00")).isEmpty()
    table.delete(
        metrics(spark, make_metric("00:00", events=0), make_metric("00:01", events=99))
    )
    assert collect_sorted_rows(table.read(), "events") == [(1,), (2,), (3,)]


def test_rows_written_during_retention_end_in_exactly_one_store(
    spark, new_table, tmp_path_factory, monkeypatch
):
    hot_table = new_table(METRICS_SPEC)
    hot_table.replace(counts(spark, a=1, b=1))
    job = RetentionJob(spark, hot_table, str(tmp_path_factory.mktemp("cold")))

    def replace_days_with_concurrent_backfill(df):
        monkeypatch.undo()
        job.cold.replace_days(df)
        hot_table.upsert(counts(spark, b=2, c=3))

    def read_stores():
        return [
            collect_sorted_rows(store.read(), "city", "events")
            for store in (hot_table, job.cold)
        ]

    monkeypatch.setattr(job.cold, "replace_days", replace_days_with_concurrent_backfill)
    job.run(at("09:00"))
    assert read_stores() == [[("b", 2), ("c", 3)], [("a", 1), ("b", 1)]]
    job.run(at("09:00"))
    assert read_stores() == [[], [("a", 1), ("b", 2), ("c", 3)]]


def test_empty_batch_skips_database_write(spark):
    # The JDBC URL is invalid, so any statement would fail.
    table = DatabaseTable(spark, Database("jdbc:nowhere:"), "metrics", METRICS_SPEC)
    assert table.upsert(counts(spark)) == table.append(counts(spark)) == 0


def test_upserts_do_not_rewrite_other_hourly_partitions(spark, tmp_path):
    table = KeyedFolder(
        spark, str(tmp_path), METRICS_SPEC, 2, reader_grace=timedelta(0)
    )
    table.replace(
        metrics(spark, make_metric("1969-12-30T00:00"), make_metric("2023-12-31T23:59"))
    )
    old_files = set(table.read().inputFiles())
    for count in range(9):
        table.upsert(counts(spark, a=count))
    assert len(set(table.read().inputFiles()) - old_files) == 1
    assert old_files < set(table.read().inputFiles())
    assert old_files.isdisjoint(table.read(since=at("00:00")).inputFiles())
    assert len(list(tmp_path.glob("commit=*"))) == 2
    assert collect_sorted_rows(table.read(), "events") == [(1,), (1,), (8,)]


def test_unbucketed_base_is_readable_and_compacted_into_buckets(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    folder.write(base_commit := folder.begin("base"), counts(spark, a=1, b=1))
    folder.finish(base_commit)
    table = KeyedFolder(spark, str(tmp_path), METRICS_SPEC, fold_after=2)
    for count in (2, 3):
        table.upsert(counts(spark, b=count))
        assert collect_sorted_rows(table.read(), "city", "events") == [
            ("a", 1),
            ("b", count),
        ]
    assert folder.path_of(base_commit) in table.obsolete_paths()


def test_history_compaction_merges_commits_and_preserves_batch_ids(spark, tmp_path):
    history = HistoryFolderTable(
        spark, str(tmp_path), schemas.METRICS_SCHEMA, 3, reader_grace=timedelta(0)
    )
    for batch_id in [*range(10), 4]:
        history.append_batch(counts(spark, a=batch_id), batch_id)
    assert len(list(tmp_path.glob("commit=*"))) == 2
    assert collect_sorted_rows(history.read(), "batch_id", "events") == [
        (n, n) for n in range(10)
    ]


def test_database_upsert_runs_in_multiple_batches_and_resumes_from_checkpoint(
    spark, data_root, tmp_path, caplog
):
    dataset_dir = str(data_root / "sf0.001")
    batch_counts = []
    settings = {
        streams.UPSERT_TABLE_SETTING: "resumed",
        streams.UPSERT_CHECKPOINT_SETTING: str(tmp_path),
    }
    with shared_settings(spark, settings), caplog.at_level(
        "INFO", "tripflow.streaming.sinks"
    ):
        for _ in range(2):
            result = streams.serving_database_upsert(spark, dataset_dir)
            batch_counts.append(caplog.text.count("rows written"))
    assert batch_counts[0] == batch_counts[1] > 1
    assert_same_rows(result, run_sql(load_sql_definition("keyed_upsert"), dataset_dir))


def test_replace_preserves_primary_key_and_drops_staging_table(spark):
    database = get_session_database(spark)
    create_database_table(spark, METRICS_SPEC, "kept").replace(counts(spark, a=1))
    assert create_database_table(spark, METRICS_SPEC, "kept").read().count() == 1
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(spark, ["INSERT INTO kept SELECT * FROM kept"])
    table_names_df = spark.read.jdbc(
        database.url, "(SELECT tablename FROM sys.systables) AS names"
    )
    assert table_names_df.filter(F.col("tablename").contains("STAGE")).isEmpty()


def test_rows_from_retried_task_are_deduplicated(spark):
    table = create_database_table(spark, METRICS_SPEC)
    df = counts(spark, a=1, b=2)
    for write in (table.append, table.upsert, table.replace):
        assert write(df.union(df)) == 2


def test_connection_is_read_from_session_config(spark):
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/rides",
        "user": "app",
        "password": "made-up",
    }
    with session_settings(
        spark, {f"{SETTINGS_PREFIX}.{k}": v for k, v in settings.items()}
    ):
        database = get_session_database(spark)
    assert {"url": database.url, **database.credentials()} == settings
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="table name"):
        DatabaseTable(spark, database, "x; DROP TABLE y", METRICS_SPEC)


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_history_append_is_idempotent_per_batch(spark, tmp_path, kind):
    def open_table():
        if kind == "folder":
            return HistoryFolderTable(spark, str(tmp_path), schemas.METRICS_SCHEMA)
        return create_database_table(spark, METRICS_HISTORY_SPEC, "history")

    batches = [(0, {"a": 1}), (1, {}), (2, {"a": 4}), (2, {"a": 4})]
    appended_counts = [
        open_table().append_batch(counts(spark, **events), batch_id)
        for batch_id, events in batches
    ]
    assert appended_counts == [1, 0, 1, 0]
    assert collect_sorted_rows(open_table().read(), "batch_id", "events") == [
        (0, 1),
        (2, 4),
    ]


def test_folder_table_cleans_up_only_its_own_commits(spark, tmp_path):
    KeyedFolder(spark, str(tmp_path), METRICS_SPEC).replace(counts(spark, a=0))
    previous_commits = set(tmp_path.glob("commit=*"))
    table = KeyedFolder(spark, str(tmp_path), METRICS_SPEC, reader_grace=timedelta(0))
    for count in (1, 2, 3):
        table.replace(counts(spark, a=count))
    remaining_commits = set(tmp_path.glob("commit=*"))
    assert previous_commits < remaining_commits and len(remaining_commits) == 2
    assert table.obsolete_paths() == list(map(str, previous_commits))
    assert collect_sorted_rows(table.read(), "events") == [(3,)]


def test_slow_upsert_survives_concurrent_compaction(spark, tmp_path, monkeypatch):
    backfill_table, stream_table = (
        KeyedFolder(spark, str(tmp_path), METRICS_SPEC, 1) for _ in range(2)
    )

    def write_after_concurrent_upserts(*args):
        monkeypatch.undo()
        for count in (1, 2):
            stream_table.upsert(counts(spark, live=count))
        return CommitFolder.write(*args)

    monkeypatch.setattr(CommitFolder, "write", write_after_concurrent_upserts)
    backfill_table.upsert(counts(spark, old=9))
    assert collect_sorted_rows(stream_table.read(), "city", "events") == [
        ("live", 2),
        ("old", 9),
    ]


def test_replace_days_overwrites_only_partitions_in_input(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), schemas.DATED_RIDE_SCHEMA, "event_date"
    )
    for fare, days in ((1.0, [1, 2, 2]), (2.0, [2, 3]), (3.0, [])):
        records = [ride(fare=fare, event_date=date(2024, 1, day)) for day in days]
        table.replace_days(make_df(spark, schemas.DATED_RIDE_SCHEMA, records))
    assert collect_sorted_rows(table.read(), F.day("event_date"), "fare") == [
        (1, 1.0),
        (2, 2.0),
        (3, 2.0),
    ]
    assert table.read([date(2024, 1, 3), date(2024, 1, 9)]).count() == 1
    assert table.obsolete_paths() == [
        str(min(tmp_path.glob("*/event_date=2024-01-02")))
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_workspace_cleans_up_only_its_own_tables(spark):
    original_settings = spark.conf.getAll
    with workspace(spark, "test") as materialize_temp:
        intermediate_df = materialize_temp(spark.range(3))
        result = materialize(intermediate_df)
        temp_files = intermediate_df.inputFiles()
    assert temp_files and not any(
        StoragePath(spark, path).exists() for path in temp_files
    )
    assert result.count() == 3 and spark.conf.getAll == original_settings
