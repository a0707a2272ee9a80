"""End-to-end CLI tests, from raw input files to reports."""

from datetime import date

import pytest

from tests.comparing import sorted_rows
from tests.networks import district_files
from voltfare.cli import main
from voltfare.plans import runs


def test_district_pipeline_builds_reports_from_csv_files(spark, tmp_path, capsys):
    for folder_id, grids in {7: [1, 2, 3], 8: [4, 5]}.items():
        (tmp_path / "folders" / str(folder_id)).mkdir(parents=True)
        for name, text in district_files(grids, 2.0).items():
            (tmp_path / "folders" / str(folder_id) / name).write_text(text)
    (tmp_path / "sessions.csv").write_text(
        "sessionID,stationID,connectionTime,disconnectTime,doneChargingTime,kWhDelivered\n"
        "s1,A,2024-03-09 01:00:00,2024-03-09 02:00:00,,7.5\n"
    )
    input_args = f"--folders {tmp_path}/folders --sessions {tmp_path}/sessions.csv"
    main(
        f"districts {input_args} --output {tmp_path}/results --set boosting.trees=1 --set policy.flat_tariff=20.0".split()
    )
    tariffs_df = runs.read_district_results(spark, f"{tmp_path}/results", 7).tariffs
    flat_tariff_df = tariffs_df.selectExpr(
        "dynamic_tariff_rupee_per_kwh / tariff_multiplier"
    )
    assert sorted_rows(flat_tariff_df) == [pytest.approx((20,))] * 3 * 5
    part_files = sorted(
        (tmp_path / "results" / "tariffs" / "folder_id=7").glob("*.csv")
    )
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert lines == sorted(lines)

    capsys.readouterr()
    main(
        f"report --results {tmp_path}/results --district 8 --output {tmp_path}/reports".split()
    )
    assert "Revenue Gain %" in capsys.readouterr().out
    assert sorted_rows(
        spark.read.csv(f"{tmp_path}/reports/top_zones", header=True), "grid"
    ) == [("4",), ("5",)]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("validate", "late_rows"),
        ("stream --job status", "last_seen"),
        ("query --name reading_gaps", "whole_span"),
    ],
)
def test_feed_commands_print_results(seasonal_folder, tmp_path, capsys, command, shown):
    main(f"{command} --inputs {seasonal_folder} --output {tmp_path}".split())
    assert shown in capsys.readouterr().out


def test_unknown_setting_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main("run --inputs nowhere --output nowhere --set policy.flat=1".split())
    assert "there is no setting policy.flat" in capsys.readouterr().err
