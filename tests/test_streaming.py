"""Streaming results must not depend on arrival order, batch boundaries or restarts."""

import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from lanecast.catalog import jobs
from lanecast.sources.tables import FEED_LINES, READINGS
from lanecast.sources.workspace import Workspace
from lanecast.streaming.cleaning import IncrementalCleaner
from lanecast.streaming.errors import stream_forecast_errors
from lanecast.streaming.feed import FeedLoader
from lanecast.streaming.history import refresh_late_features
from lanecast.streaming.monitor import QualityMonitor
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    BASE_MONDAY,
    HOUR,
    assert_same_rows,
    run_reference_sql,
    to_pandas,
    add_row_numbers,
    make_reading,
    write_tables,
)

STREAMS = [
    "stream_ingest_feed",
    "stream_clean_readings",
    "stream_history_features",
    "stream_quality_monitor",
    "stream_forecast_errors",
]


def split_into_batches(tables):
    """Shuffle the tables into three batches, keeping the last small so it affects only some stations and weeks."""
    shuffled = {
        name: random.Random(1).sample(rows, len(rows)) for name, rows in tables.items()
    }
    return [
        {name: rows[: len(rows) // 2] for name, rows in shuffled.items()},
        {name: rows[len(rows) // 2 : -4] for name, rows in shuffled.items()},
        {name: rows[-4:] for name, rows in shuffled.items()},
    ]


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash after the write but before the commit."""
    for commit_file in output_dir.glob("checkpoints/*/commits/*"):
        if commit_file.name in (str(batch_id), f".{batch_id}.crc"):
            commit_file.unlink()


@pytest.fixture(scope="module")
def restarted(spark, pool, tmp_path_factory):
    """Return a future for each job's result after three batches, restarting for each and replaying the second."""

    def run_with_restarts(job, base_dir):
        for batch_id, tables in enumerate(
            split_into_batches(generate_edge_case_tables())
        ):
            result_df = job(
                spark, write_tables(base_dir / "in", **tables), str(base_dir / "out")
            )
            if batch_id == 1:
                delete_checkpoint_commit(base_dir / "out", batch_id)
        return to_pandas(result_df)

    return {
        name: pool.submit(
            run_with_restarts, jobs()[name], tmp_path_factory.mktemp(name)
        )
        for name in STREAMS
    }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    restarted, odd_dir, name
):
    assert_same_rows(restarted[name].result(), run_reference_sql(name, odd_dir))


def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    loader = FeedLoader(Workspace(spark, str(tmp_path)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loader.ledger, "upsert", raise_storage_error)
        loader.run(FEED_LINES.stream(spark, odd_dir))

    assert_same_rows(
        to_pandas(loader.run(FEED_LINES.stream(spark, odd_dir))),
        run_reference_sql("stream_ingest_feed", odd_dir),
    )
    assert_same_rows(
        to_pandas(loader.readings.read().drop("revision")),
        run_reference_sql("ingest_csv_feed", odd_dir),
    )
    assert_same_rows(
        to_pandas(loader.rejected.read().drop("revision")),
        run_reference_sql("quarantine_feed_lines", odd_dir),
    )


def test_late_temperature_reinterpolates_distant_dropouts_and_rewrites_only_affected_rows(
    spark, tmp_path
):
    temps_by_hour = {0: 265.0, 1: 270.0, 1000: 0.0, 2000: 0.0, 3000: 300.0}
    *initial_rows, late_row = add_row_numbers(
        [
            make_reading(date_time=None),
            *(make_reading(hour, temp=temp) for hour, temp in temps_by_hour.items()),
        ]
    )
    cleaner = IncrementalCleaner(Workspace(spark, str(tmp_path / "out")))

    def process_batch(rows):
        cleaned_df = cleaner.run(
            READINGS.stream(spark, write_tables(tmp_path / "in", readings=rows))
        )
        return [row.temp for row in cleaned_df.orderBy("date_time").collect()]

    assert process_batch(initial_rows) == [265, 270, 270, 270]
    assert process_batch([late_row]) == [265, 270, 280, 290, 300]
    assert cleaner.cleaned.written_by(1).count() == 3
    assert [row.ingest_seq for row in cleaner.untimed.read().collect()] == [1]


def test_daily_error_row_is_removed_when_more_severe_reading_has_null_volume(
    spark, tmp_path
):
    initial_row, severe_weather_row = add_row_numbers(
        [make_reading(), make_reading(weather_main="Snow", traffic_volume=None)]
    )
    forecast = {
        "forecast_id": 1,
        "station_id": 1,
        "model_name": "rf",
        "prediction": 900.0,
    }
    forecast |= {"date_time": BASE_MONDAY, "issued_at": BASE_MONDAY}

    def process_batch(**tables):
        return stream_forecast_errors(
            spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
        ).collect()

    assert process_batch(readings=[initial_row], forecast_log=[forecast]) == [
        ("rf", BASE_MONDAY.date(), 1, 100, 100)
    ]
    assert process_batch(readings=[severe_weather_row]) == []


def test_running_stream_picks_up_new_files(spark, tmp_path):
    on_time_row, late_row = add_row_numbers(
        [make_reading(), make_reading(1, received_at=datetime(2018, 1, 1))]
    )
    data_dir = write_tables(tmp_path / "in", readings=[on_time_row])
    monitor = QualityMonitor(Workspace(spark, str(tmp_path / "out")))
    query = monitor.start(READINGS.stream(spark, data_dir), every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert monitor.result().select("n_rows", "n_late").collect() == [(1, 0)]
        write_tables(data_dir, readings=[late_row])
        query.processAllAvailable()
        assert monitor.result().select("n_rows", "n_late").collect() == [(2, 1)]
    finally:
        query.stop()


def test_refresh_returns_exactly_the_rows_changed_by_late_readings(
    spark, odd_dir, tmp_path
):
    timestamped_rows = [
        row for row in generate_edge_case_tables()["readings"] if row["date_time"]
    ]
    on_time_rows = [
        row
        for row in timestamped_rows
        if row["received_at"] <= row["date_time"] + 24 * HOUR
    ]
    baseline = run_reference_sql(
        "gap_aware_history", write_tables(tmp_path / "in", readings=on_time_rows)
    )
    baseline_by_key = {row[:2]: row for row in baseline.itertuples(index=False)}
    expected = [
        (*row[:2], "update" if row[:2] in baseline_by_key else "insert", *row[2:])
        for row in run_reference_sql("gap_aware_history", odd_dir).itertuples(
            index=False
        )
        if baseline_by_key.get(row[:2]) != row
    ]

    changes = to_pandas(refresh_late_features(spark, odd_dir, str(tmp_path / "out")))
    assert set(changes["change_type"]) == {"insert", "update"}
    assert_same_rows(
        changes, pd.DataFrame(expected, columns=changes.columns, dtype=object)
    )
    assert refresh_late_features(spark, odd_dir, str(tmp_path / "out")).isEmpty()
