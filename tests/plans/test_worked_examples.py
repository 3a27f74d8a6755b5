"""Check queries on small synthetic datasets against manually calculated results."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, create_data_dir, to_line_rows
from wardtally.catalog import get_commands

DEATH_DATE = date(2150, 3, 1)


def march_timestamp(day, hour=0, minute=0):
    return datetime(2150, 3, day, hour, minute)


def result(labevent_id, subject_id, hadm_id, itemid, charttime, storetime=None):
    return (
        labevent_id,
        subject_id,
        hadm_id,
        labevent_id,
        itemid,
        None,
        charttime,
        storetime,
    )


TABLES = {
    "patients": [
        (1, "F", 45, None, None, date(2150, 2, 1)),
        (1, "F", 52, None, None, DEATH_DATE),
        *[(2, "M", 40, None, None, None)] * 2,
        (3, "f", 121, None, None, None),
        (4, "M", 44, None, None, DEATH_DATE),
    ],
    "diagnoses_icd": [
        *[(1, 10, 1, "A", "9")] * 2,
        (2, 20, 1, "A", "10"),
        (2, 20, 1, "A", "9"),
        (9, 20, 2, " a", "9"),
        (1, None, 1, "B", "9"),
        (None, 30, 1, "B", "10"),
        (3, 30, 2, None, "9"),
    ],
    "d_icd_diagnoses": [
        *[("A", "9", "beta"), ("A", "9", "Zeta"), ("A", "9", "Zeta")],
        *[("A", "10", None), ("B", "10", "Bee"), ("C", "9", "Unused")],
    ],
    "labevents": [
        result(1, 1, 10, 7, march_timestamp(1, 23), march_timestamp(1, 23, 10)),
        result(1, 1, 10, 7, march_timestamp(2), march_timestamp(2, 0, 30)),
        result(2, 1, None, 8, march_timestamp(5), march_timestamp(5, 0, 20)),
        result(3, 2, 20, 7, None),
    ],
    "d_labitems": [(7, "Sodium"), (6, "Unused")],
    "drgcodes": [(1, 10, "GRADED", "1", None, 2), (1, 10, "FLAT", "1", None, None)],
    "procedures_icd": [(4, 40, 1, DEATH_DATE)],
    "services": [
        *[
            (1, 10, march_timestamp(1), None, "SURG"),
            (1, 10, march_timestamp(1), None, "MED"),
        ],
        (1, 10, None, None, "ENT"),
    ],
    "patient_lines": to_line_rows(
        {
            "p1.csv": ["h", "1,F,40,,,", "1,F,40,,,", "2,X,40,,,", "", "h"],
            "p2.csv": ["h", "3,,40,,,", "x,X,40,,,", "4,M,50,,,"],
            "p3.csv": ["h"],
        }
    ),
    "lookup_lines": to_line_rows({"l.csv": ["h", "A,8,t"]}),
    "folder_lines": to_line_rows(
        {
            "orders_1.csv": ["order_id,subject_id,fluid", "1,7,x", "2,7,x"],
            "orders_2.csv": ["order_id,subject_id,fluid", "3,NA,x", "4,8,x"],
            "doses.csv": ["order_id,order_id", "1,9", "1,9", "4,9"],
            "notes.csv": ["order_id", "2", "3"],
            "stray.csv": ["subject_id,order_id", "5,4", "6,99"],
            "wide.csv": ["order_id", "1,2"],
        }
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_commands()[name](
        spark, create_data_dir(tmp_path, **tables)
    )


def test_patient_at_iqr_upper_bound_is_not_an_outlier(run):
    # Q1 is 2 and Q3 is 4, so the upper bound (Q3 + 1.5 * IQR) is 7.
    counts = [1, 2, 2, 3, 3, 3, 4, 7, 8]
    diagnoses = [
        (subject_id, subject_id, n)
        for subject_id, count in enumerate(counts)
        for n in range(count)
    ]
    outliers_df = run(
        "burden_outlier_patients", patients=zip(range(10)), diagnoses_icd=diagnoses
    )
    assert_rows_equal(outliers_df, [(8, "total_diagnoses", False, 8, "high")])


def test_arrival_delays(run):
    delays_df = run("lab_arrival_delays", labevents=TABLES["labevents"])
    actual_df = delays_df.select(
        "month_start", "median_minutes", "p99_minutes", "max_minutes"
    )
    assert_rows_equal(actual_df, [(date(2150, 3, 1), 20.0, 29.8, 30.0)])


def test_lab_results_at_bounds_are_not_outliers(run):
    # Five numeric results give one quantile level, bounded by the second and fourth values.
    values = ["-1", "2", "3", "4", "9", "high"]
    results = [
        {"labevent_id": n, "itemid": 7, "valuenum": v} for n, v in enumerate(values)
    ]
    df = run("lab_outlying_results", labevents=results, d_labitems=TABLES["d_labitems"])
    assert_rows_equal(
        df["labevent_id", "side", "bound"], [(0, "low", 2.0), (4, "high", 4.0)]
    )


def test_drift_compares_only_earlier_deliveries_with_same_schema(run):
    files = {
        "a1.csv": ["x", "1", "NA", "1", "2"],
        "a2.csv": ['\ufeff"x"', "2", "2.5,ignored"],
        "a3.csv": ["x", ""],
        "b.csv": ["y", "2"],
        "headless.csv": ["", "2"],
    }
    assert_rows_equal(
        run("delivery_drift", folder_lines=to_line_rows(files)).drop(
            "source", "position"
        ),
        [
            ("a1.csv", "x", 25.0, None, "integer", None, 2, 2),
            ("a2.csv", "x", 0.0, 25.0, "decimal", "integer", 2, 1),
            ("a3.csv", "x", None, 100 / 6, None, "decimal", 0, 0),
            ("b.csv", "y", 0.0, None, "integer", None, 1, 1),
        ],
    )
