"""The command-line runner."""

import datetime as dt
import os

import pytest

from stockyard import __main__ as cli
from stockyard.schemas import RAW_COMPANIES, RAW_LOCALS, RAW_STOCKS
from stockyard.session import run_folder


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"build_warehouse", "daily_returns", "check_suite", "tracked_daily_closes"} <= names


def test_failed_gate_gives_a_nonzero_status(spark, sf001):
    assert cli.main(["check_suite_sources", sf001, "--show", "2"]) == 0
    assert cli.main(["check_suite_transform", sf001, "--show", "2"]) == 1


@pytest.mark.parametrize("job,broken", [("build_star_schema", "locations"), ("build_reports", "profiles")])
def test_failed_gate_of_a_single_layer_gives_a_nonzero_status(spark, tmp_path, job, broken):
    # Tables made up for the test: good ones, then one row that a check of the layer rejects.
    tables = {
        "bars": ([(dt.datetime(2024, 6, 3, 4), 1.0, 2.0, "AAA")], RAW_STOCKS),
        "profiles": ([("Alpha", "X", "Y", "1", "Z", "Banks", 5, "AAA")], RAW_COMPANIES),
        "locations": ([("AAA", 1.0, 2.0)], RAW_LOCALS),
    }
    bad = {"locations": ("AAA", None, 2.0), "profiles": ("Beta", "X", "Y", "1", "Z", "Banks", -5, "BBB")}
    for folder, extra in (("good", None), ("bad", broken)):
        for name, (rows, schema) in tables.items():
            rows = rows + [bad[name]] if name == extra else rows
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    assert cli.main([job, f"{tmp_path}/good"]) == 0
    assert cli.main([job, f"{tmp_path}/bad"]) == 1


def test_out_writes_a_new_path(spark, sf001):
    out = os.path.join(run_folder(spark, "cli-test"), "returns")
    assert cli.main(["daily_returns", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
