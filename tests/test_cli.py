import inspect
import os

import pytest
from tests.odd_inputs import xml_files as xml
from tests.support import collect_tuples
from wattloom import cli
from wattloom.sources.inputs import SCHEMAS


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS])
def test_cli_supports_every_job_parameter(command):
    inputs = {
        *SCHEMAS,
        "xml_files",
        "json_files",
        "flat_files",
        "file_tables",
        "inputs",
    }
    parameters = inspect.getfullargspec((cli.JOBS | cli.STREAMS)[command]).args
    assert set(parameters) <= {"warehouse", "database", "days", *inputs, *cli.OPTIONS}


def test_raw_downloads_are_loaded_and_queryable(spark, tmp_path, capsys):
    downloads = {
        "20241027/BE/A65_new.xml": 2,
        "20241027/BE/A65_old.xml": 1,
        "20241027/FR/A65_a.xml": 3,
        "20241028/A65_a.xml": 4,
    }
    for name, mtime in downloads.items():
        path = tmp_path / "loose files/demand" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            xml.document(
                xml.demand_series(xml.period((1, mtime))),
                xml.demand_series(xml.period((1, 0)), zone=""),
            )
        )
        os.utime(path, (mtime, mtime))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output_path = str(tmp_path / "out")

    cli.main(
        [
            "entsoe-demand",
            "--downloads",
            str(tmp_path / "loose files"),
            "--regions",
            "BE",
            "--last-day",
            "2024-10-27",
            *warehouse_args,
        ]
    )
    assert "null key" in capsys.readouterr().out
    cli.main(
        [
            "sql",
            "SELECT load_mw FROM IDENTIFIER(:t)",
            "--parameters",
            '{"t": "entsoe_demand"}',
            "--out",
            output_path,
            *warehouse_args,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [(2.0,)]


def test_cli_builds_models_and_prints_query_results(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "build-models",
            "--data",
            odd_dir,
            "--warehouse",
            str(tmp_path),
            "--selection",
            "hourly_prices",
        ]
    )
    assert "hourly_prices" in capsys.readouterr().out
    cli.main(["query", "demand_by_zone", "--data", odd_dir])
    assert "DE_LU" in capsys.readouterr().out
