"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.made_up import at, to_multiset, day
from wardhouse import cli
from wardhouse.jobs import JOBS
from wardhouse.sources.schemas import ADMISSIONS


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_passes_options_to_jobs_that_accept_them(
    spark, hospital, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    admission = {
        "admission_type": "inpatient",
        "payplan_id": 8,
        "admitted_at": at("02-01"),
    }
    hospital.deliver(ADMISSIONS, admission, patient_id=1, admission_id=1)
    path_args = [
        "--source",
        str(hospital.source_dir),
        "--warehouse",
        str(hospital.warehouse_dir),
        "--output",
        str(tmp_path),
    ]
    cli.main(
        [
            "run",
            "inpatient_census",
            "dim_drug",
            *path_args,
            "--run-time",
            "2024-04-01",
            "--days",
            "2024-03-01",
            "2024-03-02",
        ]
    )
    census = spark.read.parquet(str(tmp_path / "inpatient_census"))
    assert to_multiset(census, "report_date") == to_multiset(
        [(day("03-01"),), (day("03-02"),)]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["audit_replica_table_counts"], "replica_dir"),
        (["dim_drug", "--slice-days", "5"], "none of the jobs takes slice_days"),
        (["dim_drug", "--all-roles"], "none of the jobs takes all_roles"),
        (["dim_drug", "--run-time", "2024-04-01T02:00+07:00"], "without a zone"),
    ],
)
def test_rejects_invalid_arguments_before_running_jobs(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "--source",
                "in",
                "--warehouse",
                "out",
                "--run-time",
                "2024-04-01",
                *arguments,
            ]
        )
    assert complaint in capsys.readouterr().err
