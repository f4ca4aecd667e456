import pandas as pd
import pytest

from lanecast.cli import main
from lanecast.plans.feature_lists import TARGET, FeatureLists
from lanecast.sources.tables import SOURCE_COLUMNS
from lanecast.sources.workspace import Workspace
from tests.odd_tables import STEADY, csv_line, generate_edge_case_tables
from tests.support import assert_same_rows, run_reference_sql, to_pandas


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("lanecast.cli.build_session", lambda: spark)
    monkeypatch.setattr("lanecast.cli.end_session", lambda _: None)


def test_ingests_csv_and_exports_audited_feature_sets(spark, tmp_path, capsys):
    rows = [
        row
        for row in generate_edge_case_tables()["readings"]
        if row["station_id"] == STEADY
    ]
    raw_dir, data_dir, output_dir = (tmp_path / name for name in ("raw", "data", "out"))
    raw_dir.mkdir()
    (raw_dir / "export.csv").write_text(
        "\n".join([",".join(SOURCE_COLUMNS), *map(csv_line, rows)]), encoding="utf-8"
    )

    assert (
        main(
            ["ingest", f"--input={raw_dir}", f"--output={data_dir}", "--station-id=94"]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                f"--input={data_dir}",
                f"--output={output_dir}",
                "--stop-after=clean_readings",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                f"--input={data_dir}",
                f"--output={output_dir}",
                "--only=build_feature_sets",
                "--test-year=2017",
            ]
        )
        == 0
    )
    assert main(["audit", f"--output={output_dir}", "--test-year=2017"]) == 0
    assert main(["export", f"--output={output_dir}"]) == 0

    train_pdf = pd.concat(
        map(pd.read_csv, (output_dir / "processed" / "train_tree_csv").glob("*.csv"))
    )
    tree_features = FeatureLists.load(Workspace(spark, str(output_dir))).tree
    assert list(train_pdf.columns) == [
        "station_id",
        "date_time",
        *tree_features,
        TARGET,
    ]
    assert set(train_pdf["station_id"]) == {94}
    assert len(train_pdf) == len(
        {row["date_time"] for row in rows if row["date_time"].year < 2017}
    )

    assert main(["audit", f"--output={output_dir}"]) == 1
    assert "year_overlap" in capsys.readouterr().err


def test_runs_job_by_name_and_saves_result(spark, odd_dir, tmp_path):
    assert (
        main(["job", "series_gaps", f"--input={odd_dir}", f"--output={tmp_path}"]) == 0
    )
    result_df = Workspace(spark, str(tmp_path)).load("results/series_gaps")
    assert_same_rows(to_pandas(result_df), run_reference_sql("series_gaps", odd_dir))
    assert (
        main(
            [
                "job",
                "series_gaps",
                f"--input={odd_dir}",
                f"--output={tmp_path}",
                "--every=1 minute",
            ]
        )
        == 1
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "List every outage" in capsys.readouterr().out
