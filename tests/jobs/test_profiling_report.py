"""End-to-end tests for the profiling report, using files of synthetic valid and invalid lines."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import Stop, inject_failure_once, read_output_lines, write_files
from wardtally.jobs import profiling_report as job
from wardtally.jobs.profiling_report import profiling_report
from wardtally.workspace import shared_root

FEEDS = {
    "patients.csv": [
        "subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod",
        *[
            "1,F,20,,,",
            "2,f,31,,,2150-01-01",
            "3,F,40,,,",
            "4,F,50,,,",
            "5,X,60,,,",
            "",
        ],
    ],
    "diagnoses_icd.csv": [
        "subject_id,hadm_id,seq_num,icd_code,icd_version",
        *["7,,,A1,9", "007,,,A1,10", "7,,,LONGER123,10", *["7,,,B2,9"] * 10_000],
    ],
    "d_icd_diagnoses.csv": [
        "icd_code,icd_version,long_title",
        *['B2,9,"Cough, dry"', "A1,10,Sprain", "A1,10,Bruise {left}", ' A1, 9,"x"'],
    ],
}

EXPECTED_REPORT = """\
============================================================
        DATA PROFILING REPORT
============================================================

1. DATASET OVERVIEW
  Total patients                 : 4
  Total diagnosis records        : 10003
  Unique ICD code/version pairs  : 4

2. GENDER DISTRIBUTION
  Female  : 4

3. AGE DISTRIBUTION
  Minimum age : 20
  Maximum age : 50
  Average age : 35.2

4. TOP 10 DIAGNOSES
        Code  |  Version  |  Freq       |  Description
    ------------------------------------------------------------------------
          B2  |  ICD-9   |  10000 times  |  Cough, dry
    LONGER123  |  ICD-10  |     1 times  |  Unknown
          A1  |  ICD-9   |     1 times  |  Unknown
          A1  |  ICD-10  |     1 times  |  Bruise {left}

5. DIAGNOSES PER PATIENT
  Average diagnoses per patient: 5001.5

6. MORTALITY INSIGHT
  Alive    : 3
  Deceased : 1
  Mortality rate: 25.0%

============================================================
"""


def test_writes_and_prints_report_and_saves_dead_letters(spark, tmp_path, capsys):
    output_dir = tmp_path / "output"
    staging_root = Path(urlparse(shared_root(spark)).path)
    staged_before = set(staging_root.iterdir())
    profiling_report(spark, write_files(tmp_path / "inbox", FEEDS), str(output_dir))
    assert set(staging_root.iterdir()) <= staged_before

    assert (
        (output_dir / "profiling_report.txt").read_text()
        == capsys.readouterr().out
        == EXPECTED_REPORT
    )
    assert read_output_lines(output_dir / "dead_letters" / "patients") == [
        "Error: Expected 6 columns, got 0 | Line: ",
        "Error: Invalid gender: X | Line: 5,X,60,,,",
    ]
    assert read_output_lines(output_dir / "dead_letters" / "lookup") == [
        'Error: Invalid icd_version:  9 | Line:  A1, 9,"x"'
    ]
    assert read_output_lines(output_dir / "dead_letters" / "diagnoses") == []


def test_rerun_after_failure_overwrites_outputs_and_preserves_other_files(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    write_files(output_dir, {"mine.txt": ["keep me"]})
    inject_failure_once(monkeypatch, job, "write_note", after=True)
    with pytest.raises(Stop):
        profiling_report(spark, write_files(tmp_path / "inbox", FEEDS), str(output_dir))
    write_files(
        output_dir / "dead_letters" / "patients" / "_temporary" / "0",
        {"half": ["written"]},
    )

    header_only_feeds = {name: lines[:1] for name, lines in FEEDS.items()}
    profiling_report(
        spark, write_files(tmp_path / "inbox", header_only_feeds), str(output_dir)
    )

    assert "  Minimum age : n/a\n" in (output_dir / "profiling_report.txt").read_text()
    assert read_output_lines(output_dir / "dead_letters" / "patients") == []
    assert not list(output_dir.rglob("_temporary"))
    assert {path.name for path in output_dir.iterdir()} == {
        "dead_letters",
        "mine.txt",
        "profiling_report.txt",
        "report_figures",
    }
