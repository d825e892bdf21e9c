import logging

import pytest

from tests.builders import AppendableTopic, message, ride, collect_sorted_rows
from tripflow.cli import main
from tripflow.jobs.dashboard import read_dashboard
from tripflow.operators.outcomes import split_by_outcome
from tripflow.sources.archive import read_archive
from tripflow.sources.database import DatabaseTable, get_session_database
from tripflow.sources.folder_tables import KeyedFolder
from tripflow.sources.keyed import METRICS_HISTORY_SPEC, METRICS_SPEC


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding each `@name` to a path under `tmp_path`."""
    yield lambda command: main(command.replace("@", f"{tmp_path}/").split())
    logging.getLogger("tripflow").setLevel(logging.NOTSET)


def test_jobs_run_end_to_end_from_topic_to_cold_storage(spark, run, tmp_path, capsys):
    source = AppendableTopic(tmp_path / "topic")
    serving_table = KeyedFolder(spark, f"{tmp_path}/serving", METRICS_SPEC)
    source.send(
        ride(), ride(), ride("2024-01-02T00:00:10", city="Norby"), message(None)
    )
    storage_args = "--archive @archive --serving-folder @serving"
    run(
        f"stream --recording @topic {storage_args} --checkpoints @checkpoints --trigger none"
    )
    assert collect_sorted_rows(serving_table.read(), "city", "events") == [
        ("Aster", 2),
        ("Norby", 1),
    ]

    source.send(ride(fare=40.0))
    run("load-backlog --recording @topic --archive @archive")
    run(f"backfill {storage_args} --first-day 2024-01-01 --last-day 2024-01-01")
    assert collect_sorted_rows(serving_table.read(), "city", "events") == [
        ("Aster", 3),
        ("Norby", 1),
    ]

    run(
        "dashboard --serving-folder @serving --output @panels --now 2024-01-02T00:05 --city Norby"
    )
    assert collect_sorted_rows(read_dashboard(spark, f"{tmp_path}/panels").heatmap) == [
        ("00:00", "Norby", 1)
    ]

    run("embed --serving-folder @serving --index @index")
    run("ask Tuesday? --index @index")
    assert capsys.readouterr().out.startswith("Norby on Tuesday night")

    run("retention --serving-folder @serving --output @cold --now 2024-01-02T03:00")
    assert collect_sorted_rows(serving_table.read(), "city") == [("Norby",)]

    run("compact --archive @archive --output @compacted --catch-up")
    run("dedup --archive @archive --compacted @compacted --output @distinct")
    for output_dir, expected_count in {
        "cold": 1,
        "compacted": 4,
        "distinct": 3,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/{output_dir}").count() == expected_count

    run("quarantine --recording @topic --output @sorted")
    accepted_df, quarantined_df = split_by_outcome(
        spark.read.parquet(f"{tmp_path}/sorted")
    )
    assert (accepted_df.count(), quarantined_df.count()) == (4, 1)

    database = get_session_database(spark)
    run("republish --archive @archive --json-lines @lines")
    run(
        f"stream --json-lines @lines --archive @second --jdbc-url {database.url} --table logged"
        " --strategy history --checkpoints @second-checkpoints --trigger none"
    )
    history_df = DatabaseTable(spark, database, "logged", METRICS_HISTORY_SPEC).read()
    assert collect_sorted_rows(history_df, "batch_id", "city", "events") == [
        (0, "Aster", 3),
        (0, "Norby", 1),
    ]
    assert read_archive(spark, f"{tmp_path}/second").count() == 4


def test_live_tables_are_selected_by_name(spark, run, tmp_path):
    AppendableTopic(tmp_path / "topic").send(ride())
    path_args = "--recording @topic --output @live --checkpoints @checkpoints"
    run(f"live rides_by_status sliding_ride_counts {path_args} --trigger none")
    assert spark.read.parquet(f"{tmp_path}/live/rides_by_status").count() == 1
    assert spark.read.parquet(f"{tmp_path}/live/sliding_ride_counts").count() == 5


def test_queries_are_listed_and_run_by_name(spark, run, data_dir, tmp_path, capsys):
    run("list")
    assert "recent_rows" in capsys.readouterr().out
    run(f"query recent_rows --data {data_dir} --output @recent")
    assert spark.read.parquet(f"{tmp_path}/recent").count() == 500


def test_live_tables_count_rides_arriving_a_week_late_by_default(spark, run, tmp_path):
    source = AppendableTopic(tmp_path / "topic")
    for event_time in ("2024-01-09T00:00", "2024-01-09T00:01", "2024-01-01T00:00"):
        source.send(ride(event_time))
        run(
            "live rides_by_status --recording @topic --output @out --checkpoints @c --trigger none"
        )
    assert spark.read.parquet(f"{tmp_path}/out/rides_by_status").count() == 3
