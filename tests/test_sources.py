from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from lanecast.errors import JobError, SchemaError
from lanecast.plans.ingest import REJECTED_LINES, ingest_csv_feed, upsert_feed_readings
from lanecast.session import create_small_dataframe
from lanecast.sources import csv_feed
from lanecast.sources.tables import READINGS, SOURCE_COLUMNS
from lanecast.sources.workspace import Workspace
from lanecast.streaming.feed import stream_ingest_feed
from tests.odd_tables import csv_line
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    to_pandas,
    add_row_numbers,
    make_reading,
    write_tables,
)


def make_csv_line(**fields):
    return csv_line(make_reading() | fields)


# The malformed lines are synthetic test data.
LINES_BY_VERDICT = {
    "skipped": [
        None,
        "",
        "   ",
        ",".join(SOURCE_COLUMNS),
        ",".join([*SOURCE_COLUMNS, "extra"]),
        ',,,,,,,"date_time",',
    ],
    "accepted": [
        make_csv_line(),
        make_csv_line(holiday="#1 day"),
        make_csv_line(traffic_volume=""),
        make_csv_line(temp="NaN", rain_1h="NA", clouds_all="None"),
        make_csv_line(
            temp="-.5", rain_1h="1e3", clouds_all=2**31 - 1, traffic_volume=-(2**63)
        ),
    ],
    "field_count": [
        "# restarted",
        make_csv_line() + ",",
        make_csv_line().rpartition(",")[0],
        "a,b",
        "x" * 70_000,
    ],
    "bad_time": [
        make_csv_line(date_time=text, temp="err")
        for text in (
            "",
            "NA",
            "2017-02-30 01:00:00",
            "2017-05-01",
            "2017-5-1 01:00:00",
            "2017-05-01 24:00:00",
        )
    ],
    "bad_number": [
        *(
            make_csv_line(temp=text)
            for text in ("9,5", "12f", "Infinity", "nan", "1e999", "--", "0x10")
        ),
        *(make_csv_line(clouds_all=text) for text in ("12.5", "12.0", "40%", 2**31)),
        *(make_csv_line(traffic_volume=text) for text in ("1 200", 2**63)),
    ],
}


def parse_and_collect(spark, lines):
    return csv_feed.parse_lines(
        create_small_dataframe(
            spark, [{"raw_line": line} for line in lines], "raw_line string"
        )
    ).collect()


@pytest.mark.parametrize("verdict", LINES_BY_VERDICT)
def test_parse_lines_assigns_first_matching_verdict(spark, verdict):
    actual = {
        row.raw_line: row.verdict
        for row in parse_and_collect(spark, LINES_BY_VERDICT[verdict])
    }
    assert actual == dict.fromkeys(LINES_BY_VERDICT[verdict], verdict)


def test_text_fields_preserve_quotes_commas_backslashes_and_whitespace(spark):
    descriptions = [
        ' mast shows "no picture", again ',
        "a\\",
        'a\\",b',
        "\tRain ",
        "long, " * 3000,
    ]
    parsed_rows = parse_and_collect(
        spark, [make_csv_line(weather_description=text) for text in descriptions]
    )
    assert [row.weather_description for row in parsed_rows] == descriptions


@pytest.mark.parametrize("job", [ingest_csv_feed, stream_ingest_feed])
def test_ingest_validates_very_wide_lines(spark, tmp_path, job):
    commas = "," * 21_000
    description = f'say "{commas}"'
    malformed_lines = [
        commas,
        make_csv_line() + commas,
        f'"x,"y{commas}",',
        f'"{commas}',
    ]
    lines = [
        *malformed_lines,
        ",".join(SOURCE_COLUMNS) + commas,
        make_csv_line(holiday="", weather_description=description),
    ]
    feed_rows = [
        {"file_name": "wide.csv", "station_id": 1, "raw_line": line} for line in lines
    ]
    job(
        spark,
        write_tables(tmp_path / "in", feed_lines=add_row_numbers(feed_rows, "line_id")),
        str(tmp_path / "out"),
    )

    def read_output_rows(subdir, non_null_column):
        df = spark.read.parquet(
            str(tmp_path / "out" / subdir), recursiveFileLookup=True, mergeSchema=True
        )
        return df.dropna(subset=[non_null_column]).orderBy("line_id").collect()

    assert [
        (row.raw_line, row.reason) for row in read_output_rows("quarantine", "reason")
    ] == [(line, "field_count") for line in malformed_lines]
    (row,) = read_output_rows("processed", "weather_description")
    assert (row.holiday, row.weather_description, row.traffic_volume) == (
        None,
        description,
        1000,
    )


def test_line_numbers_preserve_order_across_file_splits(
    spark, tmp_path, with_settings, many_partitions
):
    with_settings({"spark.sql.files.maxPartitionBytes": "700"})
    for station_id in (4, 5_000_000_000):
        (tmp_path / f"station_id={station_id}").mkdir()
        (tmp_path / f"station_id={station_id}" / "export.csv").write_text(
            "".join(f"{n}\r\n" for n in range(1, 801))
        )
    lines = csv_feed.read_csv_folder(spark, str(tmp_path)).collect()
    assert sorted(line.line_id for line in lines) == list(range(1, 1601))
    assert all(
        line.raw_line == str(line.line_no) and f"={line.station_id}/" in line.file_name
        for line in lines
    )


def test_ingest_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        ingested_df = ingest_csv_feed(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        to_pandas(ingested_df), run_reference_sql("ingest_csv_feed", odd_dir)
    )
    quarantine_df = Workspace(spark, str(tmp_path)).load(REJECTED_LINES)
    assert_same_rows(
        to_pandas(quarantine_df), run_reference_sql("quarantine_feed_lines", odd_dir)
    )


def test_upsert_recovers_from_incomplete_write_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    expected = run_reference_sql("upsert_feed_readings", odd_dir)
    upsert_feed_readings(spark, odd_dir, str(tmp_path))
    (success_marker,) = tmp_path.rglob("revision-1/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(
        to_pandas(upsert_feed_readings(spark, odd_dir, str(tmp_path))), expected
    )
    rerun_result = to_pandas(upsert_feed_readings(spark, odd_dir, str(tmp_path)))
    assert_same_rows(rerun_result, expected.assign(line_id=None, merge_action="keep"))


def test_conform_reports_all_schema_mismatches(spark, odd_dir):
    readings_df = READINGS.read(spark, odd_dir)
    with pytest.raises(
        SchemaError,
        match="temp should be double but is string.*traffic_volume .* missing",
    ):
        READINGS.conform(
            readings_df.drop("traffic_volume").withColumn("temp", lit("warm"))
        )
    assert (
        READINGS.conform(readings_df.withColumn("traffic_volume", lit(1))).dtypes
        == readings_df.dtypes
    )


def test_save_overwrites_all_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    workspace = Workspace(spark, str(tmp_path))
    for split in ("train", "test"):
        workspace.save(
            "table",
            spark.range(1).withColumn("split", lit(split)),
            partition_by="split",
        )
    assert workspace.load("table").collect() == [(0, "test")]

    (tmp_path / "table" / "_SUCCESS").unlink()
    with pytest.raises(JobError, match="no complete table"):
        workspace.load("table")


def test_save_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    source_df = spark.range(0, 300_000, 1, 1).withColumn("note", lit("a\nb"))
    workspace.save_csv("export", source_df)
    loaded_df = workspace.load_csv("export", source_df.schema)
    assert len(loaded_df.inputFiles()) == 2
    assert (
        loaded_df.exceptAll(source_df).isEmpty()
        and source_df.exceptAll(loaded_df).isEmpty()
    )
